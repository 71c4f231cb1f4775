import itertools
import random

from kestrel.operators import ratings
from kestrel.sources.sinks import delimited_lines
from tests.conftest import lines_df

GOLDEN = ["Apocalypto,3,5,4,,5,4", "Apollo 13,,,4,5,,5", "The Lord of The Rings,5,4,4,,3,2"]
EDGE = ["A,5,,3,", "A,,5,3,", "B,,,,", "C,05,5", "D,0,,0,"]


def wide(spark, lines):
    return ratings.parse_rating_lines(lines_df(spark, lines))


def test_top_raters_golden(spark):
    out = ratings.top_rater_lines(ratings.top_raters(wide(spark, GOLDEN)))
    assert sorted(r.line for r in out.collect()) == [
        "Apocalypto,2,5", "Apollo 13,4,6", "The Lord of The Rings,1"]
    per_line = ratings.top_rater_lines(ratings.top_raters_per_row(wide(spark, GOLDEN)))
    assert sorted(r.line for r in per_line.collect()) == [
        "Apocalypto,2,5", "Apollo 13,4,6", "The Lord of The Rings,1"]


def test_count_and_per_user_golden(spark):
    w = wide(spark, GOLDEN)
    assert ratings.count_ratings(w).collect()[0].n_ratings == 13
    got = sorted(tuple(r) for r in ratings.ratings_per_user(w).collect())
    assert got == [(1, 2), (2, 2), (3, 3), (4, 1), (5, 2), (6, 3)]


def test_tokens_golden(spark):
    got = dict((r.token, r.n) for r in ratings.token_counts(lines_df(spark, GOLDEN)).collect())
    assert got[""] == 5 and got["2"] == 1 and got["3"] == 2 and got["4"] == 5 and got["5"] == 5
    assert got["Apocalypto"] == 1


def test_tokens_split_rule(spark):
    got = sorted((r.token, r.n) for r in ratings.token_counts(lines_df(spark, ["", ",,,", "a,,b,,"])).collect())
    assert got == [("", 2), ("a", 1), ("b", 1)]


def test_empty_table_counts_zero(spark):
    w = wide(spark, [])
    assert ratings.count_ratings(w).collect()[0].n_ratings == 0
    assert ratings.ratings_per_user(w, include_zero=True).count() == 0


def test_malformed_cells_and_unpivot(spark):
    w = wide(spark, ["T, 4,x,05,,N/A,-1,4.5"])
    bad = sorted((r.user_idx, r.cell) for r in ratings.malformed_cells(w).collect())
    assert bad == [(2, "x"), (5, "N/A"), (7, "4.5")]
    long = sorted((r.user_idx, r.rating) for r in ratings.unpivot_ratings(w).collect())
    assert long == [(1, 4), (3, 5), (6, -1)]


def brute_pairs(lines):
    rows = [(l.split(",")[0], l.split(",")[1:]) for l in lines]
    titles = sorted({t for t, _ in rows})
    out = {}
    for a, b in itertools.combinations(titles, 2):
        n = 0
        for ta, ca in rows:
            for tb, cb in rows:
                if ta == a and tb == b:
                    n += sum(1 for x, y in zip(ca, cb) if x != "" and x == y)
        out[(a, b)] = n
    return out


def test_title_summary_and_duplicates(spark):
    lines = ["A,5,,3,", "A,,5,3,", "B,,,,"]
    w = wide(spark, lines)
    s = {r.title: r for r in ratings.title_rating_summary(w).collect()}
    assert (s["A"].n_lines, s["A"].n_ratings, s["A"].n_raters) == (2, 4, 3)
    assert s["A"].mean_rating == 4.0 and s["A"].min_rating == 3 and s["A"].max_rating == 5
    assert s["B"].n_ratings == 0 and s["B"].mean_rating is None
    ldf = lines_df(spark, lines + ["A,5,,3,"])
    d = ratings.duplicate_titles(ratings.parse_rating_lines(ldf).join(ldf, "line_id"))
    assert [(r.title, r.n_lines, r.n_distinct) for r in d.collect()] == [("A", 3, 2)]


def test_delimited_lines_keeps_positions(spark):
    df = spark.createDataFrame([("a", None, [1, 2])], "x string, y string, z array<int>")
    assert delimited_lines(df).collect()[0].value == "a,,1,2"


def test_heavy_tokens_bounds(spark):
    lines = ["a,b"] * 500 + ["c"] * 3 + [f"u{i}" for i in range(997)]
    got = {r.token: r.n_est for r in ratings.heavy_tokens(lines_df(spark, lines)).collect()}
    assert got == {"a": 500, "b": 500, "c": 3}
    total = 500 * 2 + 3 + 997
    assert all(n >= 0.001 * total for n in got.values())


def test_baseline_prediction_beats_global_mean_on_held_out(spark):
    from kestrel.operators import predict
    rnd = random.Random(11)
    # Made-up ratings with title and user effects, for the test.
    t_eff = {f"t{i}": rnd.uniform(-1.2, 1.2) for i in range(60)}
    u_eff = {u: rnd.uniform(-1.0, 1.0) for u in range(1, 41)}
    cells = []
    for t, bt in t_eff.items():
        for u, bu in u_eff.items():
            if rnd.random() < 0.5:
                r = min(5, max(1, round(3 + bt + bu + rnd.gauss(0, 0.4))))
                cells.append((t, u, r))
    rnd.shuffle(cells)
    held, train = cells[: len(cells) // 10], cells[len(cells) // 10:]
    long = spark.createDataFrame(train, "title string, user_idx int, rating int")
    width = max(u_eff)
    lines = []
    by_title = {}
    for t, u, r in train:
        by_title.setdefault(t, [""] * width)[u - 1] = str(r)
    lines = [",".join([t] + c) for t, c in by_title.items()]
    w = ratings.parse_rating_lines(lines_df(spark, lines))
    pred = {(r.title, r.user_idx): r.predicted_rating
            for r in predict.predict_missing(w, ratings.unpivot_ratings(w)).collect()}
    assert all((t, u) in pred for t, u, _ in held)
    assert not any((t, u) in pred for t, u, _ in train)
    mean = sum(r for _, _, r in train) / len(train)
    rmse = (sum((pred[(t, u)] - r) ** 2 for t, u, r in held) / len(held)) ** 0.5
    base = (sum((mean - r) ** 2 for _, _, r in held) / len(held)) ** 0.5
    assert rmse < 0.8 * base


def test_unpivot_options(spark):
    w = wide(spark, ["T,5,,x"])
    assert sorted((r.user_idx, r.rating) for r in ratings.unpivot_ratings(w, keep_empty=True).collect()) == [
        (1, 5), (2, None)]
    assert sorted((r.user_idx, r.rating) for r in ratings.unpivot_ratings(w, keep_invalid=True).collect()) == [
        (1, 5), (3, None)]
    assert sorted((r.user_idx, r.rating) for r in ratings.unpivot_ratings(w, as_text=True).collect()) == [
        (1, "5"), (3, "x")]


def test_laws_on_random_matrices(spark):
    rnd = random.Random(21)
    lines = []
    for i in range(40):
        cells = [rnd.choice(["", "", "1", "3", "5", "05", "x", " 2"]) for _ in range(rnd.randint(0, 12))]
        lines.append(",".join([f"title{i}"] + cells))
    w = wide(spark, lines)
    # The total equals the sum of the per-user counts.
    total = ratings.count_ratings(w).collect()[0].n_ratings
    assert total == sum(r.n_ratings for r in ratings.ratings_per_user(w).collect())
    # With unique titles, merging lines changes nothing.
    merged = sorted((r.title, r.max_rating, list(r.users)) for r in ratings.top_raters(w).collect())
    per_line = sorted((r.title, r.max_rating, list(r.users)) for r in ratings.top_raters_per_row(w).collect())
    assert merged == per_line


def test_merged_lines(spark):
    lines = lines_df(spark, ["a,1,,05,x", "b", "a,,-0,+7", "", "a,2", "b,,,,-03, 4 "])
    merged = ratings.merged_lines(ratings.parse_rating_lines(lines))
    want = {"a": "a,2,0,7,,", "b": "b,,,,-3,4", "": ",,,,,"}
    assert {r.title: r.line for r in merged.collect()} == want
    again = ratings.merged_lines(ratings.parse_rating_lines(lines_df(spark, sorted(want.values()))))
    assert {r.title: r.line for r in again.collect()} == want
