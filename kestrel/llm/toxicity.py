"""Toxicity: a weighted grammar of clauses, with a lexicon learned from labels.

Isolated words say little: an insult that is denied or quoted is milder than
one thrown at somebody. Each clause is therefore read by composed finite-state
transducers. The first turns words into symbols: insult, threat, target,
negation, reported speech. The others pass the symbols on and weigh insults and
threats by what stands before them. A document's clauses add up, and a
logistic curve turns the sum into a probability.

Insults differ by language and inflect, so they are learned as stems: word
beginnings that toxic documents have and others lack. Stems and curve are
fitted on separate parts of a bounded sample of labelled documents.

Defined results for odd rows: a null or empty text has no clauses and gets the
score that the curve gives to such texts. Documents whose id is null or that
lack a label are scored but not learned from. Repeated rows are scored one by
one. An input column that bears the name of the result column is replaced.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

INSULTS = "idiot moron scum loser worthless disgusting pathetic trash stupid clown".split()
THREATS = "kill hurt destroy beat shoot stab burn punish töten umbringen tuer frapper matar golpear".split()
TARGETS = "you your yours he she they them du dich dein ihr tu toi vous ton tú ustedes".split()
NEGATIONS = "not never no nobody isn't aren't nicht kein keine niemals jamais nunca".split()
REPORTS = ("said says wrote called quoted claims according sagte schrieb nannte"
           " disait écrit appelé dijo escribió llamó").split()

WORD = re.compile(r"[^\W\d_]+(?:'t)?")
CLAUSE = re.compile(r"[.!?;:\n]+")
STEM_LENGTHS = range(4, 9)
MAX_CACHED = 200_000  # words that a Python worker remembers


class Transducer:
    """Passes symbols on; ``steps[state][symbol]`` is the next state and a factor for the symbol."""

    def __init__(self, steps: list[list[tuple[int, float]]]):
        self.steps = steps

    def then(self, other: Transducer) -> Transducer:
        """Both at once: the states are pairs of states."""
        n = len(other.steps)
        return Transducer([[(s * n + t, f * g) for (s, f), (t, g) in zip(mine, theirs)]
                           for mine in self.steps for theirs in other.steps])


def after(trigger: int, factor: float, reach: int) -> Transducer:
    """Multiplies insults and threats by ``factor`` up to ``reach`` words after the trigger."""
    steps = []
    for left in range(reach + 1):
        weight = factor if left else 1.0
        row = [(max(left - 1, 0), weight if symbol in (INSULT, THREAT) else 1.0) for symbol in range(6)]
        row[trigger] = (reach, 1.0)
        steps.append(row)
    return Transducer(steps)


GRAMMAR = after(NEGATION, 0.3, 3).then(after(REPORT, 0.5, 6)).then(after(TARGET, 1.5, 4))


class Lexicon(dict):
    """Symbol and weight by word."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self.stems = stems
        self.fixed = {word: (symbol, 1.0) for symbol, words in (
            (INSULT, INSULTS), (THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS),
            (REPORT, REPORTS)) for word in words}

    def __missing__(self, word: str) -> tuple[int, float]:
        weight = max((self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS if n <= len(word)), default=0.0)
        entry = self.fixed.get(word) or ((INSULT, weight) if weight else (OTHER, 0.0))
        if len(self) >= MAX_CACHED:
            self.clear()
        self[word] = entry
        return entry


def clause_weights(text: str | None, lexicon: Lexicon) -> list[float]:
    """The weight of each clause that has any."""
    text = (text or "").lower()
    # Most texts hold neither an insult nor a threat and need no parse.
    if not any(lexicon[word][0] in (INSULT, THREAT) for word in WORD.findall(text)):
        return []
    found = []
    for clause in CLAUSE.split(text):
        state = total = 0
        for word in WORD.findall(clause):
            symbol, weight = lexicon[word]
            state, factor = GRAMMAR.steps[state][symbol]
            # A threat needs somebody to be aimed at.
            total += weight * factor if symbol == INSULT or symbol == THREAT and factor > 1 else 0.0
        if total:
            found.append(total)
    return found


def features(text: str | None, lexicon: Lexicon) -> tuple[float, float]:
    """Sum over the clauses, and the same for each of the text's clauses, both on a log scale."""
    weights = clause_weights(text, lexicon)
    size = max(len(text or ""), 200) / 1000
    return float(np.log1p(sum(weights))), float(np.log1p(sum(weights) / size))


@dataclass(frozen=True)
class ToxicityModel:
    stems: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = (-4.0, 4.0, 0.0)  # constant, and a factor for each feature

    def scores(self, texts, lexicon: Lexicon) -> np.ndarray:
        x = np.array([(1.0, *features(text, lexicon)) for text in texts]).reshape(-1, 3)
        return 1 / (1 + np.exp(-(x @ np.array(self.curve))))


def learn_stems(labelled: DataFrame, least_docs: int, max_stems: int) -> dict[str, float]:
    """Weights of word beginnings that toxic documents have and others lack.

    ``labelled`` has ``text`` and ``label``. A stem's weight is its share of
    toxic documents; ``max_stems`` bounds what reaches the driver.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), 0))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda word: F.transform(
        F.sequence(F.lit(STEM_LENGTHS[0]), F.least(F.length(word), F.lit(STEM_LENGTHS[-1]))),
        lambda n: F.substring(word, F.lit(1), n)))))
    counts = (labelled.select("label", F.explode(stems).alias("stem")).groupBy("stem")
              .agg(F.sum("label").alias("toxic"), F.count("*").alias("docs")))
    weight = F.col("toxic") / (F.col("docs") + 1)
    chosen = counts.where((F.col("toxic") >= least_docs) & (F.col("toxic") >= 0.9 * F.col("docs")))
    rows = chosen.select("stem", weight.alias("weight")).orderBy(F.desc("toxic"), "stem").limit(max_stems)
    return {row.stem: row.weight for row in rows.collect()}


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (p - y) + ridge * w
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.clip(np.linalg.solve(curvature, slope), -5, 5)
    return tuple(w.tolist())


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic", max_rows: int = 30_000, least_docs: int = 6,
          max_stems: int = 20_000) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Two thirds of them give the stems and the rest the curve, so that the
    curve sees stems as new documents show them. Without labels, the model
    knows the fixed word lists alone.
    """
    chosen = (labels.select(F.col(key).alias("_id"), F.col(label).cast("int").alias("label"))
              .where("_id is not null and label is not null").dropDuplicates(["_id"])
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
              .withColumn("fold", F.pmod(F.xxhash64("_id", F.lit("fold")), F.lit(3))))
    labelled = docs.select(F.col(key).alias("_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "_id")
    stems = learn_stems(labelled.where("fold > 0"), least_docs, max_stems)
    shared = docs.sparkSession.sparkContext.broadcast(stems)

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        lexicon = Lexicon(shared.value)
        return pd.Series([list(features(t, lexicon)) for t in texts])

    rows = labelled.where("fold = 0").select("label", measure("text").alias("x")).collect()
    if len({row.label for row in rows}) < 2:
        return ToxicityModel(stems)
    x = np.array([(1.0, *row.x) for row in rows])
    return ToxicityModel(stems, fit_curve(x, np.array([row.label for row in rows], float)))


def add_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                 into: str = "toxicity") -> DataFrame:
    """Add the probability, from 0 to 1, that a document is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts, Lexicon(shared.value.stems)))

    return docs.withColumn(into, score(F.col(text)))
