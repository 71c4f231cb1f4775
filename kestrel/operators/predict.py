"""Filling unrated cells of a rating matrix with a learned prediction.

The model is the regularised baseline predictor of collaborative filtering:
``r(t, u) = mu + b_t + b_u``, where ``mu`` is the mean rating, ``b_t`` a
shrunken per-title offset and ``b_u`` a shrunken per-user offset fitted on
what is left after the title offset (Koren, "Factorization Meets the
Neighborhood", KDD 2008, section 2.1). Every step is an aggregation or a
keyed join, so it scales with the ratings; the output has one row per
unrated cell, which is inherent in the task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_baseline(long: DataFrame, reg_title: float = 10.0, reg_user: float = 15.0) -> tuple:
    """Fit on ``title, user_idx, rating``; returns (mu, title offsets, user offsets).

    ``mu`` is a one-row DataFrame; offsets are DataFrames keyed by title and
    by user.
    """
    cells = long.groupBy("title", "user_idx").agg(F.avg("rating").alias("r"))
    mu = cells.agg(F.avg("r").alias("mu"), F.min("r").alias("lo"), F.max("r").alias("hi"))
    one = F.lit(1).alias("_one")
    mu1 = mu.select("*", one)
    c1 = cells.select("*", one).join(F.broadcast(mu1), "_one")
    bt = c1.groupBy("title").agg(
        (F.sum(F.col("r") - F.col("mu")) / (F.count(F.lit(1)) + F.lit(reg_title))).alias("b_t"))
    bu = (c1.join(bt, "title")
          .groupBy("user_idx").agg(
              (F.sum(F.col("r") - F.col("mu") - F.col("b_t")) / (F.count(F.lit(1)) + F.lit(reg_user)))
              .alias("b_u")))
    return mu, bt, bu


def predict_missing(wide: DataFrame, long: DataFrame, reg_title: float = 10.0,
                    reg_user: float = 15.0) -> DataFrame:
    """``title, user_idx, predicted_rating`` for every unrated cell.

    Cells are every title (lines merged) times users 1..W, W being the widest
    line, minus the cells holding a valid rating. Predictions are clipped to
    the observed rating range.
    """
    mu, bt, bu = fit_baseline(long, reg_title, reg_user)
    width = wide.agg(F.max(F.size("cells")).alias("w")).select("w", F.lit(1).alias("_one"))
    titles = wide.select("title").distinct().select("title", F.lit(1).alias("_one"))
    grid = (titles.join(F.broadcast(width), "_one")
            .where(F.col("w") > 0)
            .select("title", F.explode(F.sequence(F.lit(1), F.col("w").cast("int"))).alias("user_idx")))
    rated = long.select("title", "user_idx").distinct()
    missing = grid.join(rated, ["title", "user_idx"], "left_anti")
    scored = (missing.withColumn("_one", F.lit(1))
              .join(F.broadcast(mu.withColumn("_one", F.lit(1))), "_one")
              .join(bt, "title", "left").join(bu, "user_idx", "left"))
    raw = F.col("mu") + F.coalesce("b_t", F.lit(0.0)) + F.coalesce("b_u", F.lit(0.0))
    return scored.select("title", "user_idx",
                         F.least(F.greatest(raw, F.col("lo")), F.col("hi")).alias("predicted_rating"))
