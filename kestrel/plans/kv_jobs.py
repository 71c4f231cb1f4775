"""Key-value replica jobs over ``kv_snapshot``, ``kv_changes`` and ``kv_transfer``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import changelog
from kestrel.session import work_dir
from kestrel.sources.sinks import save_table
from kestrel.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 3, 2, 20, 0, 0, tzinfo=dt.timezone.utc)


def _snapshot(spark, data_dir):
    return read_table(spark, data_dir, "kv_snapshot", ["key", "value", "epoch", "seq"])


def _changes(spark, data_dir):
    return read_table(spark, data_dir, "kv_changes",
                      ["change_id", "key", "value", "epoch", "seq", "received_at"])


def _transfer(spark, data_dir):
    return read_table(spark, data_dir, "kv_transfer", ["pos", "key", "value"])


def kv_compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest replicated write of every key."""
    return changelog.latest_by_key(_changes(spark, data_dir))


# The winning change per key, in the order of the merge rules.
_LATEST_SQL = """
latest AS (
  SELECT key, arg_max(value, (epoch, seq, received_at, value)) AS value,
         max((epoch, seq, received_at, value)) AS w
  FROM kv_changes GROUP BY key)
"""

KV_COMPACT_LOG_SQL = "WITH " + _LATEST_SQL + """
SELECT key, value, w[1] AS epoch, w[2] AS seq FROM latest
"""


def _apply_sql(changes_filter: str = "TRUE") -> str:
    return f"""
WITH ch AS (SELECT * FROM kv_changes WHERE {changes_filter}),
latest AS (SELECT key, max((epoch, seq, received_at, value)) AS w FROM ch GROUP BY key)
SELECT coalesce(s.key, l.key) AS key,
       CASE WHEN l.key IS NULL THEN s.value
            WHEN s.key IS NULL OR s.epoch IS NULL OR s.seq IS NULL OR (l.w[1], l.w[2]) >= (s.epoch, s.seq) THEN l.w[4]
            ELSE s.value END AS value,
       CASE WHEN l.key IS NULL THEN s.epoch
            WHEN s.key IS NULL OR s.epoch IS NULL OR s.seq IS NULL OR (l.w[1], l.w[2]) >= (s.epoch, s.seq) THEN l.w[1]
            ELSE s.epoch END AS epoch,
       CASE WHEN l.key IS NULL THEN s.seq
            WHEN s.key IS NULL OR s.epoch IS NULL OR s.seq IS NULL OR (l.w[1], l.w[2]) >= (s.epoch, s.seq) THEN l.w[2]
            ELSE s.seq END AS seq
FROM kv_snapshot s FULL OUTER JOIN latest l ON s.key = l.key
"""


def kv_apply_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the replicated changes into the snapshot, written as a new table version."""
    merged = changelog.apply_changes(_snapshot(spark, data_dir), _changes(spark, data_dir))
    out = out_dir or work_dir(spark, "kv_apply_changes")
    return save_table(merged, f"{out}/snapshot")


KV_APPLY_CHANGES_SQL = _apply_sql()


def kv_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored value of every key the clients read; '' for absent keys."""
    ops = read_table(spark, data_dir, "op_events", ["kind", "op", "key"])
    keys = ops.where((F.col("kind") == "invoke") & (F.col("op") == "get"))
    return changelog.lookup_keys(keys, _snapshot(spark, data_dir))


KV_LOOKUP_SQL = """
WITH k AS (SELECT DISTINCT key FROM op_events WHERE kind = 'invoke' AND op = 'get')
SELECT k.key, coalesce(s.value, '') AS value FROM k LEFT JOIN kv_snapshot s ON s.key = k.key
"""


def kv_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the bulk transfer into the snapshot without overwriting stored keys."""
    merged = changelog.backfill_missing(_snapshot(spark, data_dir), _transfer(spark, data_dir))
    out = out_dir or work_dir(spark, "kv_backfill")
    return save_table(merged, f"{out}/snapshot")


_BACKFILL_SQL = """
first_t AS (SELECT key, arg_min(value, pos) AS value FROM kv_transfer GROUP BY key),
filled AS (
  SELECT key, value, epoch, seq FROM kv_snapshot
  UNION ALL
  SELECT key, value, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT) FROM first_t
  WHERE key NOT IN (SELECT key FROM kv_snapshot))
"""

KV_BACKFILL_SQL = "WITH " + _BACKFILL_SQL + "SELECT key, value, epoch, seq FROM filled"


def kv_resync(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild a replica: backfill from the bulk transfer, then apply the changes."""
    filled = changelog.backfill_missing(_snapshot(spark, data_dir), _transfer(spark, data_dir))
    merged = changelog.apply_changes(filled, _changes(spark, data_dir))
    out = out_dir or work_dir(spark, "kv_resync")
    return save_table(merged, f"{out}/snapshot")


KV_RESYNC_SQL = "WITH " + _BACKFILL_SQL + """,
latest AS (SELECT key, max((epoch, seq, received_at, value)) AS w FROM kv_changes GROUP BY key),
j AS (SELECT s.key AS skey, s.value AS svalue, s.epoch AS sepoch, s.seq AS sseq, l.key AS lkey, l.w
      FROM filled s FULL OUTER JOIN latest l ON s.key = l.key),
t AS (SELECT *, (lkey IS NOT NULL AND (skey IS NULL OR sepoch IS NULL OR sseq IS NULL OR (w[1], w[2]) >= (sepoch, sseq))) AS take
      FROM j)
SELECT coalesce(skey, lkey) AS key, CASE WHEN take THEN w[4] ELSE svalue END AS value,
       CASE WHEN take THEN w[1] ELSE sepoch END AS epoch, CASE WHEN take THEN w[2] ELSE sseq END AS seq
FROM t
"""


def kv_ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes rejected on arrival because a newer write was already stored."""
    return changelog.ignored_changes(_snapshot(spark, data_dir), _changes(spark, data_dir))


KV_IGNORED_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT change_id, key, epoch, seq, received_at FROM kv_changes)
SELECT c.change_id, c.key, c.epoch, c.seq FROM ch c
LEFT JOIN kv_snapshot s ON s.key = c.key
WHERE (s.epoch IS NOT NULL AND s.seq IS NOT NULL AND (s.epoch, s.seq) > (c.epoch, c.seq))
   OR EXISTS (SELECT 1 FROM ch e WHERE e.key = c.key AND e.received_at < c.received_at
              AND (e.epoch, e.seq) > (c.epoch, c.seq))
"""


def kv_snapshot_as_of(spark: SparkSession, data_dir: str,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The snapshot with only the changes received up to ``as_of`` applied."""
    changes = _changes(spark, data_dir).where(F.col("received_at") <= F.lit(as_of))
    return changelog.apply_changes(_snapshot(spark, data_dir), changes)


KV_SNAPSHOT_AS_OF_SQL = _apply_sql("received_at <= TIMESTAMPTZ '2026-03-02 20:00:00+00'")


def kv_hot_keys(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most replicated changes."""
    return changelog.hot_keys(_changes(spark, data_dir), k)


KV_HOT_KEYS_SQL = """
WITH c AS (SELECT key, count(*) AS n FROM (SELECT DISTINCT change_id, key FROM kv_changes) GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY n DESC, key) AS INTEGER) AS rank, key, CAST(n AS BIGINT) AS n_changes
FROM c ORDER BY n DESC, key LIMIT 20
"""


def kv_replica_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose snapshot value and compacted-log value differ."""
    return changelog.divergence(_snapshot(spark, data_dir),
                                changelog.latest_by_key(_changes(spark, data_dir)))


KV_REPLICA_DIVERGENCE_SQL = """
WITH latest AS (SELECT key, max((epoch, seq, received_at, value)) AS w FROM kv_changes GROUP BY key)
SELECT coalesce(s.key, l.key) AS key, s.value AS snapshot_value, l.w[4] AS log_value
FROM kv_snapshot s FULL OUTER JOIN latest l ON s.key = l.key
WHERE s.value IS DISTINCT FROM l.w[4]
"""


def kv_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch: deliveries, distinct changes and keys, out-of-order arrivals, time span."""
    return changelog.delivery_report(_changes(spark, data_dir))


KV_DELIVERY_REPORT_SQL = """
WITH ch AS (SELECT DISTINCT change_id, key, epoch, seq, received_at FROM kv_changes),
inst AS (SELECT epoch, received_at, max(seq) AS top FROM ch GROUP BY epoch, received_at),
pre AS (SELECT epoch, received_at,
               max(top) OVER (PARTITION BY epoch ORDER BY received_at
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM inst),
late AS (SELECT c.epoch, count(*) AS n FROM ch c JOIN pre p ON p.epoch = c.epoch AND p.received_at = c.received_at
         WHERE c.seq < p.earlier GROUP BY c.epoch),
base AS (SELECT epoch, count(*) AS n, count(DISTINCT key) AS k, min(received_at) AS f, max(received_at) AS l
         FROM ch GROUP BY epoch),
dl AS (SELECT epoch, count(*) AS n FROM kv_changes GROUP BY epoch)
SELECT b.epoch, CAST(dl.n AS BIGINT) AS n_deliveries, CAST(b.n AS BIGINT) AS n_changes, CAST(b.k AS BIGINT) AS n_keys,
       CAST(coalesce(late.n, 0) AS BIGINT) AS n_out_of_order, b.f AS first_received, b.l AS last_received
FROM base b JOIN dl USING (epoch) LEFT JOIN late USING (epoch)
"""


def kv_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of sequence numbers that are missing from each primary's change log."""
    return changelog.sequence_gaps(_changes(spark, data_dir))


KV_SEQUENCE_GAPS_SQL = """
WITH seen AS (SELECT DISTINCT epoch, seq FROM kv_changes WHERE seq > 0 AND epoch IS NOT NULL),
     pairs AS (SELECT epoch, seq, coalesce(lag(seq) OVER (PARTITION BY epoch ORDER BY seq), 0) AS before FROM seen)
SELECT epoch, before + 1 AS first_seq, seq - 1 AS last_seq, seq - before - 1 AS n_missing
FROM pairs WHERE seq > before + 1
"""


def kv_version_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every value a key ever held with the time it held it, written as a history table."""
    history = changelog.version_history(_snapshot(spark, data_dir), _changes(spark, data_dir))
    return save_table(history, f"{out_dir or work_dir(spark, 'kv_version_history')}/history")


KV_VERSION_HISTORY_SQL = """
WITH newest AS (SELECT key, received_at, max((epoch, seq, value)) AS w FROM kv_changes GROUP BY key, received_at),
kept AS (
  SELECT n.key, n.received_at, n.w FROM newest n LEFT JOIN kv_snapshot s ON s.key = n.key
  WHERE NOT (s.epoch IS NOT NULL AND s.seq IS NOT NULL AND (s.epoch, s.seq) > (n.w[1], n.w[2]))
    AND NOT EXISTS (SELECT 1 FROM newest e WHERE e.key = n.key AND e.received_at < n.received_at
                    AND (e.w[1], e.w[2]) > (n.w[1], n.w[2]))),
held AS (SELECT key, w, received_at, lead(received_at) OVER (PARTITION BY key ORDER BY received_at) AS valid_to FROM kept)
SELECT key, w[3] AS value, w[1] AS epoch, w[2] AS seq, received_at AS valid_from, valid_to FROM held
UNION ALL
SELECT s.key, s.value, s.epoch, s.seq, NULL, (SELECT min(received_at) FROM kept k WHERE k.key = s.key) FROM kv_snapshot s
"""
