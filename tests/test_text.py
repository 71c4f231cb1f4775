"""Text fields with line ends and many separators."""

import time

from pyspark.sql import functions as F

from kestrel.functions.text import parse_int, split_tokens
from kestrel.operators.graph import parse_edge_lines


def test_line_ends_are_no_digits(spark):
    df = spark.createDataFrame([("4\r",), ("4\n",), (" 4 ",), ("+04",)], "c string")
    assert [r.v for r in df.select(parse_int("c").alias("v")).collect()] == [None, None, 4, 4]


def test_trailing_separators(spark):
    df = spark.createDataFrame([("a,,\r",), ("a,,",), (",,",), ("",)], "c string")
    assert [r.v for r in df.select(split_tokens("c").alias("v")).collect()] == [["a", "", "\r"], ["a"], [], [""]]


def test_many_empty_cells_take_linear_time(spark):
    line = "t" + "," * 200_000 + "1"
    start = time.time()
    df = spark.createDataFrame([(line,)], "c string")
    assert df.select(F.size(split_tokens("c")).alias("n")).head().n == 200_001
    assert time.time() - start < 20


def test_edge_lines_with_odd_white_space(spark):
    lines = ["1 2\r", "1 2\r\r", " \r ", "\x0b", "3\t4", "5 6\n"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id int, line string")
    got = [r.status for r in parse_edge_lines(df).orderBy("line_id").collect()]
    assert got == ["edge", "invalid", "blank", "blank", "edge", "invalid"]
