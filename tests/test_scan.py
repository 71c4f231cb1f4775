import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.operators.scan import Prefix, keyed_prefix, order_width, seq_bucket


def test_prefix_matches_plain_window(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["hot"] * 8 + ["a", "b"]), i, rnd.choice([None, rnd.randint(-5, 9)]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "k string, o bigint, v int")
    got = keyed_prefix(df, ["k"], [F.col("o")], seq_bucket("o", 7), [
        Prefix("s", "sum", F.col("v")), Prefix("mx", "max", F.col("v"), include_current=False),
        Prefix("mn", "min", F.col("v"))])
    w = Window.partitionBy("k").orderBy("o")
    ref = df.select("k", "o",
                    F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                    F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"),
                    F.min("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("mn"))
    a = sorted(tuple(r) for r in got.select("k", "o", "s", "mx", "mn").collect())
    b = sorted(tuple(r) for r in ref.collect())
    assert a == b


def test_prefix_without_key(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(50)], "o bigint, v int")
    got = keyed_prefix(df, [], [F.col("o")], seq_bucket("o", 4), [Prefix("s", "sum", F.col("v"))])
    vals = [r.s for r in got.orderBy("o").collect()]
    expect, acc = [], 0
    for i in range(50):
        acc += i % 3
        expect.append(acc)
    assert vals == expect


def test_width_follows_the_rows(spark):
    sparse = spark.range(1000).select((F.col("id") * 1_000_000_007).alias("seq"))
    width = order_width(sparse, "seq", rows=250)
    assert sparse.select(seq_bucket("seq", width)).distinct().count() == 4
    assert order_width(sparse.where("false"), "seq") == 1
