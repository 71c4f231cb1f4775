"""Rating-matrix analytics.

A rating line is ``title,c1,...,cN``: the title ends at the first comma
whatever the quoting, and cell k belongs to user k (users number from 1). An
empty cell is unrated but still holds its position. The wide form keeps one
row per line (``line_id, title, cells``); the long form has one row per
valid rating (``line_id, title, user_idx, rating``).

Per-line work uses higher-order array functions and needs no shuffle; work
across lines uses aggregations with map-side partial aggregation, so a title
or user that holds a large share of the rows does not land in one task
before its partial results are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import is_integer_text, parse_int, split_all, split_tokens


def parse_rating_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines ``line_id, line`` to the wide form ``line_id, title, cells``, with the columns to keep.

    An empty line is the title '' with no cells. Trailing empty cells are
    kept, because they still hold user positions.
    """
    fields = split_all(line_col)
    return lines.select(
        "line_id",
        F.get(fields, 0).alias("title"),
        F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))).alias("cells"), *keep)


def _valid_ratings(cells) -> "F.Column":
    return F.transform(cells, lambda c: parse_int(c))


def unpivot_ratings(wide: DataFrame, keep_invalid: bool = False, keep_empty: bool = False,
                    as_text: bool = False) -> DataFrame:
    """One row per valid rating cell: ``line_id, title, user_idx, rating``.

    A rating is a non-empty cell that, trimmed, is an optional sign and
    digits ('05' is 5). Empty and invalid cells give no row unless
    ``keep_empty`` / ``keep_invalid`` (their rating is null);
    ``malformed_cells`` lists the invalid ones. ``as_text`` keeps every
    non-empty cell's text as ``rating`` instead of parsing it.
    """
    exploded = wide.select("line_id", "title", F.posexplode("cells").alias("pos", "cell"))
    value = F.col("cell") if as_text else parse_int("cell")
    out = exploded.select("line_id", "title", (F.col("pos") + 1).alias("user_idx"),
                          value.alias("rating"), (F.col("cell") == "").alias("_empty"))
    if as_text:
        keep = F.lit(True) if keep_empty else ~F.col("_empty")
    else:
        keep = F.col("rating").isNotNull()
        if keep_invalid:
            keep = keep | ~F.col("_empty")
        if keep_empty:
            keep = keep | F.col("_empty")
    return out.where(keep).drop("_empty")


def malformed_cells(wide: DataFrame) -> DataFrame:
    """Quarantine: ``line_id, user_idx, cell`` of every non-empty invalid cell."""
    exploded = wide.select("line_id", F.posexplode("cells").alias("pos", "cell"))
    return (exploded.where((F.col("cell") != "") & ~is_integer_text("cell"))
            .select("line_id", (F.col("pos") + 1).alias("user_idx"), "cell"))


def top_raters_per_row(wide: DataFrame) -> DataFrame:
    """Per line: ``line_id, title, max_rating, users`` (ascending user numbers).

    Map-only: no shuffle. Lines without a valid rating give no row, and the
    true maximum is kept even when it is 0 or negative.
    """
    ratings = _valid_ratings(F.col("cells"))
    with_max = wide.select("line_id", "title", ratings.alias("r")).select(
        "line_id", "title", "r", F.array_max("r").alias("max_rating"))
    users = F.filter(
        F.transform("r", lambda r, i: F.when(r == F.col("max_rating"), (i + 1).cast("int"))),
        lambda u: u.isNotNull())
    return (with_max.where(F.col("max_rating").isNotNull())
            .select("line_id", "title", F.col("max_rating").cast("int").alias("max_rating"),
                    users.alias("users")))


def top_raters(wide: DataFrame) -> DataFrame:
    """Per title, lines merged: ``title, max_rating, users``.

    ``users`` lists, ascending, every user whose rating equals the title's
    highest rating; a user rated on two lines of the title appears twice.
    Each line is reduced to its own maximum first (no shuffle); the title
    maximum is a partial aggregate; only the lines at that maximum are joined
    back and gathered, so the gathered users are exactly the output.
    """
    per_line = top_raters_per_row(wide).select("title", "max_rating", "users")
    title_max = per_line.groupBy("title").agg(F.max("max_rating").alias("title_max"))
    at_max = (per_line.join(title_max, "title")
              .where(F.col("max_rating") == F.col("title_max")))
    return (at_max.groupBy("title")
            .agg(F.max("max_rating").alias("max_rating"),
                 F.array_sort(F.flatten(F.collect_list("users"))).alias("users")))


def top_rater_lines(top: DataFrame) -> DataFrame:
    """Adds ``line``: the title, then the users, joined by commas."""
    users_text = F.array_join(F.transform("users", lambda u: u.cast("string")), ",")
    return top.withColumn(
        "line", F.when(F.size("users") > 0, F.concat_ws(",", "title", users_text))
        .otherwise(F.col("title")))


def count_ratings(wide: DataFrame) -> DataFrame:
    """One row: ``n_ratings``, the number of non-empty cells (0 when none)."""
    per_line = F.size(F.filter("cells", lambda c: c != ""))
    return wide.agg(F.coalesce(F.sum(per_line), F.lit(0)).cast("bigint").alias("n_ratings"))


def ratings_per_user(wide: DataFrame, include_zero: bool = False) -> DataFrame:
    """Non-empty cells per user position: ``user_idx, n_ratings``.

    With ``include_zero`` every user 1..W is listed, W being the widest line,
    with 0 for users without a non-empty cell.
    """
    exploded = wide.select(F.posexplode("cells").alias("pos", "cell"))
    counts = (exploded.where(F.col("cell") != "")
              .groupBy((F.col("pos") + 1).cast("int").alias("user_idx"))
              .agg(F.count(F.lit(1)).alias("n_ratings")))
    if not include_zero:
        return counts
    # The user numbers 1..W come from one aggregate row, so they are generated
    # rather than joined: W is the width of a line, not the size of the data.
    users = (wide.agg(F.max(F.size("cells")).alias("w"))
             .where(F.col("w") > 0)
             .select(F.explode(F.sequence(F.lit(1), F.col("w").cast("int"))).alias("user_idx")))
    return (users.join(counts, "user_idx", "left")
            .select("user_idx", F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings")))


def token_counts(lines: DataFrame, line_col: str = "line", sep: str = ",") -> DataFrame:
    """Frequency of every delimited token: ``token, n``.

    Tokens follow the JVM split rule (trailing empty tokens dropped).
    """
    return (lines.select(F.explode(split_tokens(line_col, sep)).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n")))


def heavy_tokens(lines: DataFrame, support: float = 0.0015, tracked: int = 1 << 14, line_col: str = "line",
                 sep: str = ",") -> DataFrame:
    """Tokens holding about ``support`` of all tokens or more: ``token, n_est``.

    Each task keeps a summary of at most ``tracked`` tokens, and the summaries are merged, so
    neither memory nor shuffle grows with the number of different tokens. An estimate is never
    too low, and too high by at most ``3.5 / tracked`` of all tokens. With the defaults, every token above
    0.002 of all is reported and none below 0.001.
    """
    tokens = lines.select(F.explode(split_tokens(line_col, sep)).alias("token"))
    most = int(1 / support) + 1  # no more tokens can hold so large a share
    found = tokens.agg(F.expr(f"approx_top_k(token, {2 * most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return found.select(F.explode("top").alias("t"), "n").where(F.col("t.count") >= F.col("n") * support).select(
        F.col("t.item").alias("token"), F.col("t.count").alias("n_est"))


def rating_value_histogram(wide: DataFrame) -> DataFrame:
    """How often each valid rating value occurs: ``rating, n``."""
    return (unpivot_ratings(wide).groupBy("rating")
            .agg(F.count(F.lit(1)).alias("n")))


def title_rating_summary(wide: DataFrame) -> DataFrame:
    """Per title: lines, valid ratings, distinct raters, mean, min and max.

    Line-level counts and sums are computed per line (no shuffle) and then
    combined per title; distinct raters come from a (title, user) partial
    aggregate, which is bounded by the line width per title.
    """
    r = _valid_ratings(F.col("cells"))
    valid = F.filter(r, lambda x: x.isNotNull())
    per_line = wide.select(
        "title",
        F.size(valid).alias("k"),
        F.aggregate(valid, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("s"),
        F.array_min(r).alias("lo"), F.array_max(r).alias("hi"))
    per_title = per_line.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("k").cast("bigint").alias("n_ratings"),
        F.sum("s").alias("total"),
        F.min("lo").cast("int").alias("min_rating"),
        F.max("hi").cast("int").alias("max_rating"))
    raters = (unpivot_ratings(wide).select("title", "user_idx").distinct()
              .groupBy("title").agg(F.count(F.lit(1)).alias("n_raters")))
    return (per_title.join(raters, "title", "left").select(
        "title", "n_lines", "n_ratings",
        F.coalesce("n_raters", F.lit(0)).cast("bigint").alias("n_raters"),
        F.when(F.col("n_ratings") > 0, F.col("total") / F.col("n_ratings")).alias("mean_rating"),
        "min_rating", "max_rating"))


def distinct_raters(wide: DataFrame) -> DataFrame:
    """Per title with a valid rating: ``title, n_raters_est``.

    User numbers are line positions, so a title has at most as many distinct
    raters as its widest line has cells; the exact count is cheap and is
    returned as the estimate.
    """
    return (unpivot_ratings(wide).select("title", "user_idx").distinct()
            .groupBy("title").agg(F.count(F.lit(1)).alias("n_raters_est")))


def duplicate_titles(wide_with_line: DataFrame) -> DataFrame:
    """Titles on two or more lines: ``title, n_lines, n_distinct`` line texts."""
    return (wide_with_line.groupBy("title")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("line").alias("n_distinct"))
            .where(F.col("n_lines") > 1))


def merged_lines(wide: DataFrame) -> DataFrame:
    """One clean line per title: ``title, line``.

    A user's rating of a title is the one on the title's last line (by
    ``line_id``) that rates it for that user. Every line has as many cells as the
    longest input line; ratings are plain integers, and all other cells are empty.
    """
    width = wide.agg(F.coalesce(F.max(F.size("cells")), F.lit(0)).alias("n")).head().n
    cells = wide.select("line_id", "title", F.posexplode("cells").alias("pos", "cell"))
    digits = F.regexp_replace(F.trim("cell"), r"\A[+-]?0*(?=[0-9])", "")
    number = F.when(F.trim("cell").startswith("-") & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)
    rated = (cells.where(is_integer_text("cell")).groupBy("title", "pos")
             .agg(F.max_by(number, "line_id").alias("rating")))
    by_title = rated.groupBy("title").agg(F.array_sort(F.collect_list(F.struct("pos", "rating"))).alias("r"))
    commas = lambda n: F.repeat(F.lit(","), n)
    # Each rating stands after as many commas as there are users since the rating before it.
    text = F.array_join(F.transform("r", lambda r, i: F.concat(
        commas(r["pos"] - F.coalesce(F.get("r", i - 1)["pos"], F.lit(-1))), r["rating"])), "")
    rest = commas(F.lit(width - 1) - F.coalesce(F.element_at("r", -1)["pos"], F.lit(-1)))
    return (wide.select("title").distinct().join(by_title, "title", "left")
            .select("title", F.concat("title", F.coalesce(text, F.lit("")), rest).alias("line")))
