"""Physical plans: map-only operators stay map-only, and Python runs only where needed."""

import os

from kestrel.operators import ratings
from kestrel.plans import  ratings_jobs
from tests.conftest import lines_df


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_line_top_raters_has_no_shuffle(spark):
    w = ratings.parse_rating_lines(lines_df(spark, ["A,5,,3", "B,1,2"]))
    text = plan_text(ratings.top_raters_per_row(w))
    assert "Exchange" not in text and "Python" not in text


def test_pair_lines_are_compressed(spark, tmp_path):
    lines_df(spark, ["a,1,2", "b,1", "c,,2"]).write.parquet(str(tmp_path / "rating_lines.parquet"))
    ratings_jobs.title_pair_agreement_report(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "out" / "lines")).collect()) == [
        "a,b,1", "a,c,1", "b,c,0"]
    parts = [f for f in os.listdir(tmp_path / "out" / "lines") if f.startswith("part-")]
    assert parts and all(f.endswith(".gz") for f in parts)
