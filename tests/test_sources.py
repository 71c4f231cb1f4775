import os
import tempfile

from kestrel.sources import sinks, text
from kestrel.operators import ratings


def test_text_round_trip_and_readers(spark):
    tmp = tempfile.mkdtemp(prefix="kestrel-src-")
    with open(os.path.join(tmp, "m.txt"), "w") as f:
        f.write("Apocalypto,3,5,4,,5,4\nApollo 13,,,4,5,,5\nThe Lord of The Rings,5,4,4,,3,2")
    wide = text.read_rating_matrix(spark, os.path.join(tmp, "m.txt"))
    top = ratings.top_rater_lines(ratings.top_raters(wide))
    sinks.write_delimited(top.select("line"), os.path.join(tmp, "out"))
    back = sorted(r.value for r in spark.read.text(os.path.join(tmp, "out")).collect())
    assert back == ["Apocalypto,2,5", "Apollo 13,4,6", "The Lord of The Rings,1"]
    with open(os.path.join(tmp, "e.txt"), "w") as f:
        f.write("1 2\r\n\n2\t3\n x y\n9 9")
    parsed = text.read_edge_list(spark, os.path.join(tmp, "e.txt"))
    assert sorted((r.src, r.dst) for r in parsed.where("status = 'edge'").collect()) == [(1, 2), (2, 3), (9, 9)]
    labels = text.read_labels(spark, os.path.join(tmp, "e.txt"))
    assert labels.count() == 3


def test_changelog_lines_and_sink(spark):
    tmp = tempfile.mkdtemp(prefix="kestrel-src-")
    os.makedirs(os.path.join(tmp, "in"))
    with open(os.path.join(tmp, "in", "a.txt"), "w") as f:
        f.write("room-1,12\nroom-2,abc\nroom-3,\nnocomma\n")
    table = text.read_changelog(spark, os.path.join(tmp, "in"), "bigint", stream=False)
    got = sorted((r.key, r.raw, r.value) for r in table.collect())
    assert got == [("room-1", "12", 12), ("room-2", "abc", None), ("room-3", "", None)]
    stream = text.read_changelog(spark, os.path.join(tmp, "in"), "bigint")
    sinks.write_changelog(stream.select("key", "raw"), os.path.join(tmp, "out"), os.path.join(tmp, "ck"))
    assert spark.read.parquet(os.path.join(tmp, "out")).count() == 3


def test_kafka_record_projection(spark):
    import datetime as dt
    from kestrel.sources.streams import changelog_records
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(b"room-1", b"12", t, 5), (b"room-2", None, t, 6), (b"room-3", b"4O", t + dt.timedelta(seconds=1), 0),
            (b"room-4", b"", t, (1 << 20) + 1), (None, b"7", t - dt.timedelta(milliseconds=1), 9)]
    df = spark.createDataFrame(rows, "key binary, value binary, timestamp timestamp, offset bigint")
    got = changelog_records(df).orderBy("seq", "offset").collect()
    assert [(r.key, r.value, r.offset) for r in got] == [
        (None, "7", 9), ("room-1", "12", 5), ("room-2", None, 6), ("room-4", "", (1 << 20) + 1), ("room-3", "4O", 0)]
    assert got[1].seq == got[3].seq == int(t.timestamp()) * 1_000_000


def test_count_report_writes_one_line(spark, data_root, out_dir):
    from kestrel.plans import ratings_jobs
    result = ratings_jobs.rating_count_report(spark, os.path.join(data_root, "sf0.001"), out_dir=out_dir)
    n = result.collect()[0].n_ratings
    lines = [r.value for r in spark.read.text(os.path.join(out_dir, "lines")).collect()]
    assert lines == [str(n)]
    parts = [f for f in os.listdir(os.path.join(out_dir, "lines")) if f.startswith("part-")]
    assert len(parts) == 1


def test_jobs_read_text_folders(spark, data_root, tmp_path):
    from kestrel.plans import graph_jobs, ratings_jobs
    tables = os.path.join(data_root, "sf0.001")
    for name in ("rating_lines", "edge_lines"):
        table = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
        table.select("line").repartition(3).write.text(f"{tmp_path}/{name}")
    for job in (ratings_jobs.top_raters_report, ratings_jobs.ratings_per_user_report, graph_jobs.edge_list_components):
        expected, got = job(spark, tables), job(spark, str(tmp_path))
        assert expected.count() > 0
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty(), job.__name__
