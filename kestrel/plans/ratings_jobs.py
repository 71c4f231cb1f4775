"""Rating-matrix jobs over ``rating_lines``: a table (line_id, line) or a folder of text files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import pairs, predict, ratings
from kestrel.operators.compare import diff_results
from kestrel.session import work_dir
from kestrel.sources.sinks import save_table, write_delimited
from kestrel.sources.text import read_line_table, read_lines

# DuckDB views of the wide and long forms, shared by the SQL statements below.
_CELLS_SQL = """
WITH wide AS (
  SELECT line_id, line, string_split(line, ',')[1] AS title,
         string_split(line, ',')[2:] AS cells
  FROM rating_lines),
cells AS (
  SELECT line_id, title, CAST(unnest(generate_series(1, len(cells))) AS INTEGER) AS user_idx,
         unnest(cells) AS cell
  FROM wide),
rated AS (
  SELECT line_id, title, user_idx, cell,
         CASE WHEN regexp_matches(trim(cell), '^[+-]?[0-9]+$')
              THEN try_cast(trim(cell) AS INTEGER) END AS rating
  FROM cells)
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, data_dir, "rating_lines")


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.parse_rating_lines(_lines(spark, data_dir))


def _publish(spark, name, result, out_dir, lines=None, quarantine=None, compression="none") -> DataFrame:
    out = out_dir or work_dir(spark, name)
    if quarantine is not None:
        quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    saved = save_table(result, f"{out}/table")
    write_delimited(saved if lines is None else saved.select(*lines), f"{out}/lines", compression=compression)
    return saved


def top_raters_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per title, every user who gave its highest rating, written as comma lines."""
    wide = _wide(spark, data_dir)
    result = ratings.top_rater_lines(ratings.top_raters(wide))
    return _publish(spark, "top_raters_report", result, out_dir, lines=["line"],
                    quarantine=ratings.malformed_cells(wide))


TOP_RATERS_SQL = _CELLS_SQL + """,
valid AS (SELECT * FROM rated WHERE rating IS NOT NULL),
top AS (SELECT title, max(rating) AS max_rating FROM valid GROUP BY title)
SELECT t.title, t.max_rating, list_sort(list(v.user_idx)) AS users,
       t.title || ',' || array_to_string(list_sort(list(v.user_idx)), ',') AS line
FROM top t JOIN valid v ON v.title = t.title AND v.rating = t.max_rating
GROUP BY t.title, t.max_rating
"""

# The streamed result has the report's columns without the written line.
TOP_RATERS_STREAM_SQL = "SELECT title, max_rating, users FROM (" + TOP_RATERS_SQL + ")"


def rating_count_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total number of non-empty rating cells, written as one line."""
    result = ratings.count_ratings(_wide(spark, data_dir))
    out = out_dir or work_dir(spark, "rating_count_report")
    saved = save_table(result.coalesce(1), f"{out}/table")
    write_delimited(saved, f"{out}/lines", single_file=True)
    return saved


RATING_COUNT_SQL = _CELLS_SQL + """
SELECT CAST(count(*) AS BIGINT) AS n_ratings FROM cells WHERE cell <> ''
"""


def ratings_per_user_report(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Non-empty cells per user position, written as ``user_idx,n_ratings`` lines."""
    result = ratings.ratings_per_user(_wide(spark, data_dir))
    return _publish(spark, "ratings_per_user_report", result, out_dir)


RATINGS_PER_USER_SQL = _CELLS_SQL + """
SELECT user_idx, CAST(count(*) AS BIGINT) AS n_ratings FROM cells WHERE cell <> '' GROUP BY user_idx
"""


def ratings_per_user_with_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per user 1..W (W the widest line), 0 for users without one."""
    return ratings.ratings_per_user(_wide(spark, data_dir), include_zero=True)


RATINGS_PER_USER_WITH_ZERO_SQL = _CELLS_SQL + """,
w AS (SELECT max(len(string_split(line, ',')) - 1) AS w FROM rating_lines),
users AS (SELECT CAST(unnest(generate_series(1, w)) AS INTEGER) AS user_idx FROM w WHERE w > 0),
counts AS (SELECT user_idx, count(*) AS n FROM cells WHERE cell <> '' GROUP BY user_idx)
SELECT u.user_idx, CAST(coalesce(c.n, 0) AS BIGINT) AS n_ratings
FROM users u LEFT JOIN counts c USING (user_idx)
"""


def title_pair_agreement_report(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Agreement of every pair of distinct titles, zero pairs included, as lines.

    The lines repeat each title once for every other one, so they are compressed.
    """
    result = pairs.pair_agreement(_wide(spark, data_dir), include_zero=True)
    return _publish(spark, "title_pair_agreement_report", result, out_dir, compression="gzip")


_PAIR_SQL = _CELLS_SQL + """,
y AS (SELECT title, user_idx, cell, count(*) AS cnt FROM cells WHERE cell <> ''
      GROUP BY title, user_idx, cell),
agree AS (SELECT a.title AS title_a, b.title AS title_b, sum(a.cnt * b.cnt) AS n
          FROM y a JOIN y b ON a.user_idx = b.user_idx AND a.cell = b.cell
          WHERE a.title < b.title GROUP BY a.title, b.title)
"""

TITLE_PAIR_AGREEMENT_SQL = _PAIR_SQL + """,
titles AS (SELECT DISTINCT title FROM wide)
SELECT a.title AS title_a, b.title AS title_b, CAST(coalesce(g.n, 0) AS BIGINT) AS n_agree
FROM titles a JOIN titles b ON a.title < b.title
LEFT JOIN agree g ON g.title_a = a.title AND g.title_b = b.title
"""

NONZERO_PAIR_AGREEMENT_SQL = _PAIR_SQL + """
SELECT title_a, title_b, CAST(n AS BIGINT) AS n_agree FROM agree WHERE n > 0
"""

TOP_AGREEING_PAIRS_SQL = _PAIR_SQL + """,
titles AS (SELECT DISTINCT title FROM wide),
allp AS (SELECT a.title AS title_a, b.title AS title_b, CAST(coalesce(g.n, 0) AS BIGINT) AS n_agree
         FROM titles a JOIN titles b ON a.title < b.title
         LEFT JOIN agree g ON g.title_a = a.title AND g.title_b = b.title)
SELECT CAST(row_number() OVER (ORDER BY n_agree DESC, title_a, title_b) AS INTEGER) AS rank,
       title_a, title_b, n_agree
FROM allp ORDER BY n_agree DESC, title_a, title_b LIMIT 100
"""


def nonzero_pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title pairs that agree on at least one user's cell."""
    return pairs.pair_agreement(_wide(spark, data_dir), include_zero=False)


def top_agreeing_title_pairs(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` title pairs with the most agreeing users, ranked.

    Pairs that agree nowhere rank where fewer than ``k`` others do.
    """
    return pairs.top_agreeing_pairs(_wide(spark, data_dir), k)


def rating_token_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frequency of every comma-delimited token, titles included, as lines."""
    result = ratings.token_counts(_lines(spark, data_dir))
    return _publish(spark, "rating_token_count", result, out_dir)


_TOKENS_SQL = """
WITH toks AS (
  SELECT unnest(CASE WHEN regexp_matches(line, '^,+$') THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END) AS token
  FROM rating_lines)
"""

RATING_TOKEN_COUNT_SQL = _TOKENS_SQL + """
SELECT token, CAST(count(*) AS BIGINT) AS n FROM toks GROUP BY token
"""


def unpivot_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every valid rating cell as one long row, saved; invalid cells quarantined."""
    wide = _wide(spark, data_dir)
    out = out_dir or work_dir(spark, "unpivot_ratings")
    ratings.malformed_cells(wide).write.mode("overwrite").parquet(f"{out}/quarantine")
    return save_table(ratings.unpivot_ratings(wide), f"{out}/table")


UNPIVOT_RATINGS_SQL = _CELLS_SQL + """
SELECT line_id, title, user_idx, rating FROM rated WHERE rating IS NOT NULL
"""


def top_raters_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line on its own: its highest rating and the users who gave it."""
    return ratings.top_raters_per_row(_wide(spark, data_dir))


TOP_RATERS_PER_LINE_SQL = _CELLS_SQL + """,
valid AS (SELECT * FROM rated WHERE rating IS NOT NULL),
top AS (SELECT line_id, max(rating) AS max_rating FROM valid GROUP BY line_id)
SELECT t.line_id, any_value(v.title) AS title, t.max_rating, list_sort(list(v.user_idx)) AS users
FROM top t JOIN valid v ON v.line_id = t.line_id AND v.rating = t.max_rating
GROUP BY t.line_id, t.max_rating
"""


def top_raters_merge_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiset difference of merged and per-line top-rater lines."""
    wide = _wide(spark, data_dir)
    merged = ratings.top_rater_lines(ratings.top_raters(wide)).select("line")
    per_line = ratings.top_rater_lines(ratings.top_raters_per_row(wide)).select("line")
    return diff_results(merged, per_line)


TOP_RATERS_MERGE_DIFF_SQL = _CELLS_SQL + """,
valid AS (SELECT * FROM rated WHERE rating IS NOT NULL),
tt AS (SELECT title, max(rating) AS m FROM valid GROUP BY title),
a AS (SELECT t.title || ',' || array_to_string(list_sort(list(v.user_idx)), ',') AS line
      FROM tt t JOIN valid v ON v.title = t.title AND v.rating = t.m GROUP BY t.title),
tl AS (SELECT line_id, max(rating) AS m FROM valid GROUP BY line_id),
b AS (SELECT any_value(v.title) || ',' || array_to_string(list_sort(list(v.user_idx)), ',') AS line
      FROM tl t JOIN valid v ON v.line_id = t.line_id AND v.rating = t.m GROUP BY t.line_id),
ca AS (SELECT line, count(*) AS n FROM a GROUP BY line),
cb AS (SELECT line, count(*) AS n FROM b GROUP BY line),
d AS (SELECT coalesce(ca.line, cb.line) AS line, coalesce(ca.n, 0) - coalesce(cb.n, 0) AS d
      FROM ca FULL OUTER JOIN cb ON ca.line = cb.line)
SELECT CASE WHEN d > 0 THEN 'left' ELSE 'right' END AS side, line, CAST(abs(d) AS BIGINT) AS n
FROM d WHERE d <> 0
"""


def title_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: lines, ratings, distinct raters, mean, minimum and maximum."""
    return ratings.title_rating_summary(_wide(spark, data_dir))


TITLE_RATING_SUMMARY_SQL = _CELLS_SQL + """,
per_title AS (SELECT title, count(*) AS n_lines FROM wide GROUP BY title),
v AS (SELECT title, count(rating) AS n_ratings, count(DISTINCT CASE WHEN rating IS NOT NULL THEN user_idx END) AS n_raters,
             avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
      FROM rated GROUP BY title)
SELECT p.title, CAST(p.n_lines AS BIGINT) AS n_lines, CAST(coalesce(v.n_ratings, 0) AS BIGINT) AS n_ratings,
       CAST(coalesce(v.n_raters, 0) AS BIGINT) AS n_raters, CAST(v.mean_rating AS DOUBLE) AS mean_rating,
       CAST(v.min_rating AS INTEGER) AS min_rating, CAST(v.max_rating AS INTEGER) AS max_rating
FROM per_title p LEFT JOIN v USING (title)
"""


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each valid rating value occurs."""
    return ratings.rating_value_histogram(_wide(spark, data_dir))


RATING_VALUE_HISTOGRAM_SQL = _CELLS_SQL + """
SELECT rating, CAST(count(*) AS BIGINT) AS n FROM rated WHERE rating IS NOT NULL GROUP BY rating
"""


def malformed_rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list of non-empty cells that are not integers."""
    return ratings.malformed_cells(_wide(spark, data_dir))


MALFORMED_RATING_CELLS_SQL = _CELLS_SQL + """
SELECT line_id, user_idx, cell FROM rated WHERE cell <> '' AND rating IS NULL
"""


def duplicate_title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles on more than one line, with line and distinct-text counts."""
    return ratings.duplicate_titles(ratings.parse_rating_lines(_lines(spark, data_dir), keep=("line",)))


DUPLICATE_TITLE_LINES_SQL = _CELLS_SQL + """
SELECT title, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT line) AS BIGINT) AS n_distinct
FROM wide GROUP BY title HAVING count(*) > 1
"""


def merge_rating_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All rating files merged into one matrix with a single line per title.

    The matrix is written as text lines, and invalid cells to a quarantine folder.
    """
    out = out_dir or work_dir(spark, "merge_rating_files")
    wide = _wide(spark, data_dir)
    save_table(ratings.malformed_cells(wide), f"{out}/quarantine")
    merged = save_table(ratings.merged_lines(wide), f"{out}/merged")
    write_delimited(merged.select("line"), f"{out}/matrix")
    return merged


def rating_folder_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Four reports on a folder of rating text files, each written to a text folder: ``report, line``.

    Cells that are neither empty nor a rating are written to a quarantine folder.
    """
    out = out_dir or work_dir(spark, "rating_folder_reports")
    lines = read_lines(spark, folder)
    wide = ratings.parse_rating_lines(lines)
    save_table(ratings.malformed_cells(wide), f"{out}/quarantine")
    reports = {"top_raters": ratings.top_rater_lines(ratings.top_raters(wide)).select("line"),
               "rating_count": ratings.count_ratings(wide),
               "ratings_per_user": ratings.ratings_per_user(wide),
               "token_counts": ratings.token_counts(lines)}
    for name, report in reports.items():
        write_delimited(report, f"{out}/{name}")
    written = [spark.read.text(f"{out}/{name}").select(F.lit(name).alias("report"), F.col("value").alias("line"))
               for name in reports]
    return reduce(DataFrame.unionByName, written)


def approx_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter tokens with their counts."""
    return ratings.heavy_tokens(_lines(spark, data_dir))


def approx_distinct_raters_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title, the number of distinct users with a valid rating."""
    return ratings.distinct_raters(_wide(spark, data_dir))


APPROX_DISTINCT_RATERS_SQL = _CELLS_SQL + """
SELECT title, CAST(count(DISTINCT user_idx) AS BIGINT) AS n_raters_est
FROM rated WHERE rating IS NOT NULL GROUP BY title
"""


def predict_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A predicted rating for every unrated title-user cell (baseline predictor)."""
    wide = _wide(spark, data_dir)
    return predict.predict_missing(wide, ratings.unpivot_ratings(wide))
