"""Secret scan: known forms of credentials, and strings that look random.

Known forms are found by pattern. Beyond them, each long string of letters and
digits is a candidate. Its encoding is inferred from its characters, and three
tests ask whether it could be random data in that encoding: a chi-squared test
that all symbols are equally likely, a runs test, and a test of the
correlation between neighbours. Long words and identifiers fail them.

Short strings hold too little evidence for these tests, so a string is first read as
a name: names go on in the same kind of letter and have more vowels than chance
gives. A string that is likelier as a name than as random data is no candidate.

The candidates that fail are dismissed under the Benjamini-Hochberg procedure,
carried out for each encoding and range of lengths by itself, because short
strings hold little evidence. Thus at most the share ``miss_rate`` of the
dismissed candidates is expected to be random; the others are reported as
``random``. The procedure only needs a histogram of the p-values, which has a
fixed size whatever the number of documents.

Defined results for odd rows: a null text counts as empty and has no spans.
Repeated rows are scanned one by one. Only the key columns of the input are
returned, so other columns can't clash with the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from kestrel.session import materialize

#: (kind, pattern, group whose length counts, least length), in the order of their names in results.
KNOWN = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]++", 0, 18),
    ("hex", r"[0-9a-f]{16,}+", 0, 16),
)

#: At least 20 characters. ``=`` is part of a string only as padding at its end, so the value in
#: ``name=value`` is a candidate of its own.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{20,}+(?:=++(?![A-Za-z0-9+/_-]))?+"
             r"|[A-Za-z0-9+/_-]{18}(?:[A-Za-z0-9+/_-]=|==)=*+(?![A-Za-z0-9+/_-]))")

#: Encodings by the characters of a string; the first that fits is inferred.
ENCODINGS = (
    ("hex", r"\A([0-9a-f]+|[0-9A-F]+)\z", "0123456789abcdef"),
    ("base32", r"\A[A-Z2-7]+=*\z", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base64", r"\A[A-Za-z0-9+/_-]+=*\z",
     "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)

#: Neighbours of the same kind (upper case, lower case, digit, sign), a capital before a small letter,
#: other neighbours; vowels and other letters: how frequent in names, and in random data.
IN_NAMES = (0.74, 0.10, 0.16, 0.38, 0.62)
IN_RANDOM = {"hex": (0.53, 0.0, 0.47, 0.33, 0.67), "base32": (0.70, 0.0, 0.30, 0.19, 0.81),
             "base64": (0.355, 0.165, 0.48, 0.19, 0.81)}

#: Ranges of lengths that are controlled by themselves begin at these lengths.
LENGTHS = (20, 28, 40, 64, 128)

P_STEPS, P_LEAST = 10, 40  # p-values count in steps of exp(-1 / P_STEPS), down to exp(-P_LEAST)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def sums_before(steps: Column, block: int = 256) -> Column:
    """For each element, the sum of those before it; in blocks, as appending copies an array."""
    begin = lambda kind: F.struct(F.lit(0).alias("sum"), F.array().cast(f"array<{kind}>").alias("all"))
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / block).cast("int")),
        lambda b: F.aggregate(
            F.slice(steps, b * block + 1, F.lit(block)), begin("int"),
            lambda acc, x: F.struct((acc["sum"] + x).alias("sum"),
                                    F.concat(acc["all"], F.array(acc["sum"])).alias("all"))))
    joined = F.aggregate(blocks, begin("array<int>"), lambda acc, x: F.struct(
        (acc["sum"] + x["sum"]).alias("sum"),
        F.concat(acc["all"], F.array(F.transform(x["all"], lambda v: v + acc["sum"]))).alias("all")))
    return F.flatten(joined["all"])


def matches(text: Column, pattern: str) -> Column:
    """``start, end, match``: all matches with their places in code points, from 0."""
    none = F.array().cast("array<struct<start: int, end: int, match: string>>")

    def placed(found: Column, gaps: Column) -> Column:
        steps = F.transform(found, lambda m, i: gaps[i] + F.length(m))
        return let(sums_before(steps), lambda before: F.transform(found, lambda m, i: F.struct(
            (before[i] + gaps[i]).alias("start"),
            (before[i] + gaps[i] + F.length(m)).alias("end"), m.alias("match"))))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), lambda found: F.when(
        F.size(found) == 0, none).otherwise(
            let(F.transform(F.split(text, pattern, -1), F.length), lambda gaps: placed(found, gaps))))


def known_spans(text: Column) -> Column:
    """``start, rank, end, kind``: the known forms, by start and then by their order in KNOWN."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(KNOWN):
        long_enough = F.filter(matches(text, pattern), lambda m: F.length(
            F.regexp_extract(m["match"], pattern, group)) >= least)
        found.append(F.transform(long_enough, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
            F.lit(kind).alias("kind"))))
    return F.array_sort(F.concat(*found))


def two_sided(z: Column) -> Column:
    """Probability of a normal value at least as far from 0 as ``z``."""
    x = F.least(F.abs(z), F.lit(12.0))
    return 2 / (1 + F.exp(1.5976 * x + 0.07056 * x * x * x))


def chi_squared_p(text: Column, alphabet: Column) -> Column:
    """Whether all symbols are equally likely (Wilson and Hilferty's approximation)."""
    n, k = F.length(text), F.length(alphabet)
    squares = total(F.transform(F.split(alphabet, ""), lambda c: F.pow(
        n - F.length(F.replace(text, c, F.lit(""))), F.lit(2.0))))
    spread = 2 / (9 * (k - 1))
    z = (F.pow((k * squares / n - n) / (k - 1), F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread)
    return F.when(z > 0, two_sided(z) / 2).otherwise(0.5)


def runs_p(values: Column, symbols: Column) -> Column:
    """Whether the two halves of the alphabet alternate as often as by chance."""
    sides = F.array_join(F.transform(values, lambda v: F.when(v * 2 > symbols, "1").otherwise("0")), "")
    changes = lambda s: sum((F.length(s) - F.length(F.replace(s, F.lit(x), F.lit("")))) / 2
                            for x in ("01", "10"))

    def p(s: Column) -> Column:
        n = F.length(s)
        high = F.length(F.replace(s, F.lit("0"), F.lit(""))).cast("double")
        pairs = 2 * high * (n - high)
        spread = F.sqrt(pairs * (pairs - n) / (F.pow(n, F.lit(2.0)) * (n - 1)))
        return F.when(pairs <= n, 0.0).otherwise(two_sided((changes(s) - pairs / n) / spread))

    return let(sides, p)


def correlation_p(values: Column) -> Column:
    """Whether neighbours are uncorrelated."""
    n = F.size(values)
    return let(total(values) / n, lambda mean: let(
        F.transform(values, lambda v: v - mean), lambda off: let(
            total(F.transform(off, lambda v: v * v)), lambda power: F.when(power == 0, 0.0).otherwise(
                two_sided(F.sqrt(n) * total(F.zip_with(
                    F.slice(off, F.lit(1), n - 1), F.slice(off, F.lit(2), n - 1),
                    lambda a, b: a * b)) / power)))))


def reads_as_name(match: Column, encoding: str) -> Column:
    """Whether a string is likelier as a name than as random data in the encoding."""
    weights = [math.log(name / chance) if chance else 0.0 for name, chance in zip(IN_NAMES, IN_RANDOM[encoding])]
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    kinds = F.translate(match, upper + lower + digits + "+/-_=", "A" * 26 + "a" * 26 + "0" * 10 + "-----")

    def likelier(kinds: Column) -> Column:
        changes = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1
        capitals = (F.length(kinds) - F.length(F.replace(kinds, F.lit("Aa"), F.lit("")))) / 2
        letters = F.length(F.translate(kinds, "0-", ""))
        vowels = F.length(match) - F.length(F.translate(match, "aeiouAEIOU", ""))
        counts = (F.length(kinds) - 1 - changes, capitals, changes - capitals, vowels, letters - vowels)
        return sum(count * F.lit(weight) for count, weight in zip(counts, weights)) > 0

    return let(kinds, likelier)


def randomness(match: Column) -> Column:
    """``encoding, range, step``: the inferred encoding (null: none), the range of lengths, and
    the p-value of being random in that encoding as ``exp(-step / P_STEPS)``, rounded up."""

    def tested(alphabet: str) -> Column:
        text = F.regexp_replace(F.translate(match, "-_", "+/"), "=+$", "")
        text = F.lower(text) if alphabet == alphabet.lower() else text
        letters = F.lit(alphabet)
        values = lambda t: F.transform(F.split(t, ""), lambda c: F.instr(letters, c).cast("double"))
        # Three tests at once: the smallest p-value counts threefold.
        p = let(text, lambda t: let(values(t), lambda v: 3 * F.least(
            chi_squared_p(t, letters), runs_p(v, F.length(letters)), correlation_p(v))))
        return F.least(F.greatest(F.floor(-P_STEPS * F.ln(F.greatest(p, F.lit(1e-300)))), F.lit(0)),
                       F.lit(P_STEPS * P_LEAST)).cast("int")

    size = F.length(match)
    scope = sum((size >= least).cast("int") for least in LENGTHS)
    lettered = match.rlike("[A-Za-z]")  # else a number
    result = F.lit(None).cast("struct<encoding: string, range: int, step: int>")
    for name, pattern, alphabet in reversed(ENCODINGS):
        found = F.when(~reads_as_name(match, name), F.struct(
            F.lit(name).alias("encoding"), scope.alias("range"), tested(alphabet).alias("step")))
        result = F.when(lettered & match.rlike(pattern), found).otherwise(result)
    return result


def dismissal_steps(candidates: DataFrame, miss_rate: float) -> dict[str, int]:
    """By encoding and range, the step from which candidates are dismissed.

    ``candidates`` has ``encoding, range, step``. What reaches the driver is
    one row for each encoding and range, at most ``len(ENCODINGS) * len(LENGTHS)``.
    """
    counts = candidates.groupBy("encoding", "range", "step").agg(F.count("*").alias("n"))
    scope = Window.partitionBy("encoding", "range")
    ranked = counts.select("encoding", "range", "step",
                           F.sum("n").over(scope.orderBy(F.desc("step"))).alias("rank"),
                           F.sum("n").over(scope).alias("all"))
    passed = ranked.where(F.exp(-F.col("step") / P_STEPS) <= miss_rate * F.col("rank") / F.col("all"))
    rows = passed.groupBy("encoding", "range").agg(F.min("step").alias("step")).collect()
    return {f"{r.encoding}{r.range}": r.step for r in rows}


def span_text(spans: Column) -> Column:
    """``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",), text: str = "text",
                 miss_rate: float = 0.01) -> DataFrame:
    """The key columns, ``known`` and ``spans``: arrays of ``start, rank, end, kind``.

    ``known`` holds the known forms; ``spans`` adds the random strings that
    overlap none of them.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    judged = F.transform(matches(body, CANDIDATE), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), randomness(m["match"]).alias("test")))
    found, _ = materialize(docs.select(
        *keys, known_spans(body).alias("known"),
        F.filter(judged, lambda c: c["test"].isNotNull()).alias("candidates")), "secrets")
    steps = dismissal_steps(found.select(F.explode("candidates.test").alias("t")).select("t.*"), miss_rate)
    never = P_STEPS * P_LEAST + 1
    limits = F.create_map(*(F.lit(x) for pair in {"": never, **steps}.items() for x in pair))
    limit = lambda test: F.coalesce(
        F.try_element_at(limits, F.concat(test["encoding"], test["range"].cast("string"))), F.lit(never))
    random = F.filter("candidates", lambda c: (c["test"]["step"] < limit(c["test"])) & ~F.exists(
        "known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
    return found.select(*keys, "known", F.array_sort(F.concat("known", F.transform(
        random, lambda c: F.struct(c["start"].alias("start"), F.lit(len(KNOWN)).alias("rank"),
                                   c["end"].alias("end"), F.lit("random").alias("kind"))))).alias("spans"))
