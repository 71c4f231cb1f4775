"""Operation-history jobs over the client log ``op_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import history
from kestrel.session import materialize, shuffles_for, work_dir
from kestrel.sources.sinks import save_table
from kestrel.sources.tables import read_table


def _events(spark, data_dir):
    return read_table(spark, data_dir, "op_events",
                      ["event_id", "client", "thread_id", "ts", "kind", "op", "key", "value"])


def history_pair_operations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair invocations with responses and save the operation table.

    Responses that answer no invocation are written to a quarantine folder.
    """
    events = _events(spark, data_dir)
    out = out_dir or work_dir(spark, "history_pair_operations")
    with shuffles_for(spark, events.count()):
        saved = save_table(history.pair_operations_with_responses(events), f"{out}/operations")
        # The quarantine reads the saved operations instead of pairing again.
        history.orphan_responses(events, saved).write.mode("overwrite").parquet(f"{out}/quarantine")
    return saved.select(*history.OP_COLUMNS)


def _ops(spark, data_dir):
    # Pairing is a full shuffle of the log. It runs once, with tasks sized by the log,
    # and its result is written to the shared folder.
    events = _events(spark, data_dir)
    return materialize(history.pair_operations(events)[0], "history-ops", events.count())[0]


def _result(find, ops, name):
    """What ``find`` makes of the operations; its shuffles move up to two rows for each of them."""
    return materialize(find(ops), name, 2 * ops.count())[0]


def history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throughput and mean latency of the answered operations."""
    return history.operation_stats(_ops(spark, data_dir))


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, junk reads and linearizability violations."""
    return _result(history.audit_history, _ops(spark, data_dir), "history-audit")


def history_audit_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of each ten-minute window, one every five minutes."""
    return _result(history.audit_windows, _ops(spark, data_dir), "history-audit-windows")


def history_junk_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered reads of values never written to their key."""
    return _result(history.junk_reads, _ops(spark, data_dir), "junk-reads")


def history_stale_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads of values already overwritten before the read began."""
    return _result(history.stale_reads, _ops(spark, data_dir), "stale-reads")


def history_unanswered_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invocations that never received a response."""
    return history.unanswered(_ops(spark, data_dir))


def history_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency percentiles per operation type."""
    return history.latency_percentiles(_ops(spark, data_dir))


def history_throughput_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered operations per second of response time, by operation type."""
    return history.throughput_per_second(_ops(spark, data_dir))


def history_per_thread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered and unanswered operations and mean latency per client thread."""
    return history.per_thread_stats(_ops(spark, data_dir))


def history_key_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the most operations in flight at once and when that was first reached."""
    return _result(history.key_concurrency, _ops(spark, data_dir), "key-concurrency")


_OPS_SQL = """
ev AS (SELECT DISTINCT event_id, client, thread_id, ts, kind, op, key, value FROM op_events),
nx AS (SELECT *, lead(kind) OVER w AS nk, lead(op) OVER w AS nop, lead(key) OVER w AS nkey,
              lead(value) OVER w AS nval, lead(ts) OVER w AS nts
       FROM ev WINDOW w AS (PARTITION BY client, thread_id ORDER BY ts, event_id)),
an AS (SELECT *, coalesce(nk = 'respond' AND nop = op AND nkey = key, FALSE) AS ans FROM nx),
ops AS (SELECT event_id AS op_id, client, thread_id, op, key,
               CASE WHEN op = 'put' THEN value WHEN ans THEN nval END AS value,
               ts AS invoked_at, CASE WHEN ans THEN nts END AS responded_at
        FROM an WHERE kind = 'invoke')
"""

HISTORY_PAIR_OPERATIONS_SQL = "WITH " + _OPS_SQL + "SELECT * FROM ops"

HISTORY_STATS_SQL = "WITH " + _OPS_SQL + """,
d AS (SELECT * FROM ops WHERE responded_at IS NOT NULL),
a AS (SELECT count(*) AS n, min(invoked_at) AS t0, max(responded_at) AS t1,
             avg((epoch_us(responded_at) - epoch_us(invoked_at)) / 1000.0) AS lat FROM d)
SELECT CAST(n AS BIGINT) AS n_ops,
       CASE WHEN epoch_us(t1) > epoch_us(t0) THEN CAST(floor(n / ((epoch_us(t1) - epoch_us(t0)) / 1000000.0)) AS BIGINT) END AS ops_per_s,
       round(lat, 2) AS avg_latency_ms
FROM a
"""

HISTORY_UNANSWERED_OPS_SQL = "WITH " + _OPS_SQL + """
SELECT op_id, client, thread_id, op, key, invoked_at FROM ops WHERE responded_at IS NULL
"""

HISTORY_THROUGHPUT_PER_SECOND_SQL = "WITH " + _OPS_SQL + """
SELECT date_trunc('second', responded_at) AS second, op, CAST(count(*) AS BIGINT) AS n_ops,
       avg(CAST(epoch_us(responded_at) - epoch_us(invoked_at) AS DOUBLE)) AS mean_latency_us
FROM ops WHERE responded_at IS NOT NULL GROUP BY 1, 2
"""

HISTORY_PER_THREAD_STATS_SQL = "WITH " + _OPS_SQL + """
SELECT client, thread_id, CAST(count(responded_at) AS BIGINT) AS n_answered,
       CAST(count(*) - count(responded_at) AS BIGINT) AS n_unanswered,
       avg(CASE WHEN responded_at IS NOT NULL THEN (epoch_us(responded_at) - epoch_us(invoked_at)) / 1000.0 END) AS avg_latency_ms
FROM ops GROUP BY client, thread_id
"""

HISTORY_JUNK_READS_SQL = "WITH " + _OPS_SQL + """
SELECT g.op_id, g.key, g.value FROM ops g
WHERE g.op = 'get' AND g.responded_at IS NOT NULL AND g.value IS DISTINCT FROM ''
  AND NOT EXISTS (SELECT 1 FROM ops p WHERE p.op = 'put' AND p.key = g.key AND p.value = g.value)
"""

HISTORY_STALE_READS_SQL = "WITH " + _OPS_SQL + """,
p AS (SELECT * FROM ops WHERE op = 'put'),
g AS (SELECT * FROM ops WHERE op = 'get' AND responded_at IS NOT NULL)
SELECT DISTINCT g.op_id, g.key FROM g
WHERE (g.value <> '' AND EXISTS (
         SELECT 1 FROM p w JOIN p w2 ON w2.key = w.key
         WHERE w.key = g.key AND w.value = g.value AND w.responded_at IS NOT NULL
           AND w2.invoked_at > w.responded_at AND w2.responded_at < g.invoked_at))
   OR (g.value = '' AND EXISTS (SELECT 1 FROM p WHERE p.key = g.key AND p.responded_at < g.invoked_at))
"""

HISTORY_AUDIT_SQL = "WITH " + _OPS_SQL + """,
puts AS (SELECT key, value, op_id AS gid, epoch_us(invoked_at) AS inv, epoch_us(responded_at) AS resp FROM ops WHERE op = 'put'),
gets AS (SELECT key, value, epoch_us(invoked_at) AS inv, epoch_us(responded_at) AS resp
         FROM ops WHERE op = 'get' AND responded_at IS NOT NULL),
nops AS (SELECT key, count(*) AS n FROM ops GROUP BY key),
junk AS (SELECT key, count(*) AS n FROM gets g WHERE value IS DISTINCT FROM ''
         AND NOT EXISTS (SELECT 1 FROM puts p WHERE p.key = g.key AND p.value = g.value) GROUP BY key),
wput AS (SELECT key, value, gid, min(inv) AS w_inv, coalesce(min(resp), 9000000000000000000) AS w_resp, max(inv) AS w_s
         FROM puts GROUP BY key, value, gid),
wget AS (SELECT w.gid, min(g.resp) AS g_f, max(g.inv) AS g_s,
                count(*) FILTER (WHERE g.resp < w.w_inv) AS early
         FROM gets g JOIN wput w ON g.key = w.key AND g.value = w.value GROUP BY w.gid),
grp AS (SELECT w.key, w.value, w.gid, least(w.w_resp, coalesce(g.g_f, w.w_resp)) AS f,
               greatest(w.w_s, coalesce(g.g_s, w.w_s)) AS s, coalesce(g.early, 0) AS early
        FROM wput w LEFT JOIN wget g ON g.gid = w.gid),
init AS (SELECT key, CAST(NULL AS VARCHAR) AS value, CAST(NULL AS BIGINT) AS gid, -9000000000000000000 AS f, max(inv) AS s, 0 AS early
         FROM gets WHERE value = '' GROUP BY key),
allg AS (SELECT *, row_number() OVER () AS rid FROM (SELECT * FROM grp UNION ALL SELECT * FROM init)),
prs AS (SELECT a.key, count(*) AS n FROM allg a JOIN allg b ON a.key = b.key AND a.rid < b.rid
        WHERE a.f < b.s AND b.f < a.s GROUP BY a.key),
ea AS (SELECT key, sum(early) AS n FROM grp GROUP BY key)
SELECT o.key, CAST(o.n AS BIGINT) AS n_ops, CAST(coalesce(j.n, 0) AS BIGINT) AS n_junk_reads,
       CAST(coalesce(ea.n, 0) + coalesce(prs.n, 0) AS BIGINT) AS n_violations
FROM nops o LEFT JOIN junk j USING (key) LEFT JOIN ea USING (key) LEFT JOIN prs USING (key)
"""

HISTORY_KEY_CONCURRENCY_SQL = "WITH " + _OPS_SQL + """,
marks AS (SELECT key, invoked_at AS t, 1 AS kind, op_id AS id, 1 AS d FROM ops
       UNION ALL
       SELECT key, responded_at, 0, op_id, -1 FROM ops WHERE responded_at IS NOT NULL),
sw AS (SELECT *, sum(d) OVER (PARTITION BY key ORDER BY t, kind, id ROWS UNBOUNDED PRECEDING) AS f FROM marks),
st AS (SELECT * FROM sw WHERE kind = 1),
mx AS (SELECT key, count(*) AS n, max(f) AS m FROM st GROUP BY key)
SELECT mx.key, CAST(mx.n AS BIGINT) AS n_ops, CAST(mx.m AS BIGINT) AS max_in_flight, min(st.t) AS first_peak_at
FROM mx JOIN st ON st.key = mx.key AND st.f = mx.m GROUP BY mx.key, mx.n, mx.m
"""
