import datetime as dt

from kestrel.operators import changelog

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def snap(spark, rows):
    return spark.createDataFrame(rows, "key string, value string, epoch int, seq bigint")


def changes(spark, rows):
    return spark.createDataFrame(
        [(i, k, v, e, s, T0 + dt.timedelta(seconds=t)) for i, (k, v, e, s, t) in enumerate(rows)],
        "change_id bigint, key string, value string, epoch int, seq bigint, received_at timestamp")


def as_map(df):
    return {r.key: (r.value, r.epoch, r.seq) for r in df.collect()}


def test_apply_changes_fixture(spark):
    s = snap(spark, [("a", "a5", 1, 5), ("b", "b2", 1, 2), ("c", "c0", None, None)])
    c = changes(spark, [("a", "a4", 1, 4, 1), ("b", "bX", 1, 2, 2), ("c", "c1", 1, 1, 3), ("d", "d1", 1, 1, 4)])
    got = as_map(changelog.apply_changes(s, c))
    assert got == {"a": ("a5", 1, 5), "b": ("bX", 1, 2), "c": ("c1", 1, 1), "d": ("d1", 1, 1)}


def test_snapshot_rows_without_a_full_write_number_are_oldest(spark):
    s = snap(spark, [("a", "old", 1, None), ("b", "old", None, 9), ("c", "old", None, None), ("d", "kept", 3, None)])
    c = changes(spark, [("a", "new", 0, 1, 1), ("b", "new", 0, 1, 1), ("c", "new", 0, 1, 1)])
    assert as_map(changelog.apply_changes(s, c)) == {
        "a": ("new", 0, 1), "b": ("new", 0, 1), "c": ("new", 0, 1), "d": ("kept", 3, None)}
    assert changelog.ignored_changes(s, c).isEmpty()


def test_version_history(spark):
    s = snap(spark, [("a", "a5", 1, 5), ("b", "b0", 1, None), ("z", "z1", 1, 1)])
    c = changes(spark, [
        ("a", "stale", 1, 4, 1), ("a", "a6", 1, 6, 2), ("a", "a6'", 1, 6, 70), ("a", "late", 1, 5, 80), ("a", "a9", 2, 1, 200),
        ("b", "b1", 0, 1, 5), ("b", "lost", 0, 2, 9), ("b", "b3", 0, 3, 9), ("n", "n1", 1, 1, 3), ("n", "n1", 1, 1, 3)])
    history = changelog.version_history(s, c, bucket_seconds=30)
    seconds = lambda t: t and int(t.replace(tzinfo=dt.timezone.utc).timestamp() - T0.timestamp())
    rows = [(r.key, r.value, seconds(r.valid_from), seconds(r.valid_to)) for r in history.collect()]
    assert sorted(rows, key=lambda r: (r[0], r[2] or 0)) == [
        ("a", "a5", None, 2), ("a", "a6", 2, 70), ("a", "a6'", 70, 200), ("a", "a9", 200, None),
        ("b", "b0", None, 5), ("b", "b1", 5, 9), ("b", "b3", 9, None), ("n", "n1", 3, None), ("z", "z1", None, None)]
    now = history.where("valid_to is null").select("key", "value", "epoch", "seq")
    assert as_map(now) == as_map(changelog.apply_changes(s, c))


def test_backfill_and_lookup(spark):
    s = snap(spark, [("a", "a5", 1, 5), ("b", "b2", 1, 2), ("c", "c0", None, None)])
    bulk = spark.createDataFrame([(1, "a", "old"), (2, "e", "e1"), (3, "e", "e2")],
                                 "pos bigint, key string, value string")
    got = as_map(changelog.backfill_missing(s, bulk))
    assert got == {"a": ("a5", 1, 5), "b": ("b2", 1, 2), "c": ("c0", None, None), "e": ("e1", None, None)}
    again = as_map(changelog.backfill_missing(changelog.backfill_missing(s, bulk), bulk))
    assert again == got
    keys = spark.createDataFrame([("a",), ("z",), ("a",)], "key string")
    assert {r.key: r.value for r in changelog.lookup_keys(keys, s).collect()} == {"a": "a5", "z": ""}


def test_compaction_ties_and_epochs(spark):
    c = changes(spark, [("k", "x", 1, 9, 1), ("k", "y", 2, 1, 2), ("k", "z", 2, 1, 5),
                        ("k", "w", 2, 1, 5), ("j", "q", 1, 1, 1), ("j", "q", 1, 1, 1)])
    got = as_map(changelog.latest_by_key(c))
    assert got == {"k": ("z", 2, 1), "j": ("q", 1, 1)}
    # Arrival order does not matter.
    rev = as_map(changelog.latest_by_key(c.orderBy("change_id", ascending=False)))
    assert rev == got


def test_ignored_changes(spark):
    s = snap(spark, [("a", "a5", 1, 5)])
    c = changes(spark, [("a", "a4", 1, 4, 1), ("b", "b3", 1, 3, 1), ("b", "b2", 1, 2, 2),
                        ("b", "b1", 1, 1, 2), ("b", "b9", 1, 9, 3), ("c", "c2", 1, 2, 4),
                        ("c", "c1", 1, 1, 4)])
    got = sorted((r.key, r.seq) for r in changelog.ignored_changes(s, c, bucket_seconds=1).collect())
    assert got == [("a", 4), ("b", 1), ("b", 2)]


def test_divergence_and_hot_keys(spark):
    s = snap(spark, [("a", "1", 1, 1), ("b", "2", 1, 1), ("c", "3", 1, 1)])
    c = changes(spark, [("a", "1", 1, 1, 1), ("b", "9", 1, 2, 1), ("d", "4", 1, 1, 1), ("d", "5", 1, 2, 2)])
    d = {r.key: (r.snapshot_value, r.log_value)
         for r in changelog.divergence(s, changelog.latest_by_key(c)).collect()}
    assert d == {"b": ("2", "9"), "c": ("3", None), "d": (None, "5")}
    top = [tuple(r) for r in changelog.hot_keys(c, 2).collect()]
    assert top == [(1, "d", 2), (2, "a", 1)]


def test_delivery_report(spark):
    c = changes(spark, [("a", "1", 1, 1, 1), ("a", "2", 1, 3, 2), ("b", "3", 1, 2, 3), ("b", "4", 1, 2, 3),
                        ("c", "5", 2, 1, 4)])
    # A repeated delivery of the first change (same change_id, same row).
    c = c.unionByName(c.where("change_id = 0"))
    got = {r.epoch: (r.n_deliveries, r.n_changes, r.n_keys, r.n_out_of_order)
           for r in changelog.delivery_report(c, bucket_seconds=1).collect()}
    assert got == {1: (5, 4, 2, 2), 2: (1, 1, 1, 0)}
