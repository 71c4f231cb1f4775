"""Language-model scores against a plain backoff model over words, on made-up texts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kestrel.llm import katz

END = object()


class PlainModel:
    """Katz backoff by dictionaries of word tuples."""

    def __init__(self, texts, order):
        self.order, self.counts = order, [Counter() for _ in range(order)]
        for text in texts:
            for n in range(order):
                self.counts[n].update(zip(*(text[i:] for i in range(n + 1))))
        self.after = [defaultdict(list) for _ in range(order)]
        self.learned = []
        for n, counts in enumerate(self.counts):
            of = Counter(counts.values())
            self.learned.append(katz.Counts(len(counts), sum(counts.values()), tuple(of[r] for r in range(1, 7))))
            for gram in counts:
                self.after[n][gram[:-1]].append(gram)

    def kept(self, gram):
        c = self.counts[len(gram) - 1][gram]
        return c - 0.5 if c > 5 else self.learned[len(gram) - 1].discounts()[c] * c

    def p(self, word, history):
        gram = (*history, word)
        if not history:
            total = sum(self.counts[0].values())
            if gram in self.counts[0]:
                return self.kept(gram) / total
            return 1 - sum(map(self.kept, self.counts[0])) / total
        if gram in self.counts[len(history)]:
            return self.kept(gram) / self.counts[len(history) - 1][history]
        lower = self.p(word, history[1:])
        if history not in self.counts[len(history) - 1]:
            return lower
        seen = self.after[len(history)][history]
        rest = 1 - sum(map(self.kept, seen)) / self.counts[len(history) - 1][history]
        return lower * rest / (1 - sum(self.p(g[-1], history[1:]) for g in seen))

    def score(self, text):
        return sum(math.log10(self.p(w, text[max(0, i - self.order + 1):i])) for i, w in enumerate(text))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choices("abcde", k=rnd.randint(1, 4))) for _ in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    texts = [" ".join(rnd.choices(vocabulary, weights, k=rnd.randint(1, 60))) for _ in range(120)]
    texts += [None, "", " \n", "Never seen WORDS", texts[0], texts[0].upper(), "a" * 5000, "b c " * 3000]
    return [(i, text, i % 5 != 0) for i, text in enumerate(texts)] + [(None, "no key", None), (3, texts[3], True)]


def words(text):
    return (*(text or "").lower().split(), END)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_a_plain_model(spark, rows, order):
    docs = spark.createDataFrame(rows, "id long, body string, score boolean").repartition(3)
    found = katz.score_texts(docs, F.col("score"), key="id", text="body", order=order, block_words=500,
                             range_words=700).collect()
    model = PlainModel([words(text) for _, text, learn in rows if learn], order)
    total, distinct = model.learned[0].total, model.learned[0].distinct
    expected = []
    for key, text, _ in rows:
        known = [model.counts[0][w,] for w in words(text)]
        plain = sum(math.log10((c + 0.1) / (total + 0.1 * (distinct + 1))) for c in known)
        expected.append((key, len(known), sum(c > 0 for c in known), total, plain, model.score(words(text))))
    order_of = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert len(found) == len(expected)
    for row, wanted in zip(sorted(map(tuple, found), key=order_of), sorted(expected, key=order_of)):
        assert row[0] == wanted[0] and row[1:] == pytest.approx(wanted[1:], rel=1e-9)


def test_probabilities_after_any_history_add_up_to_one(rows):
    model = PlainModel([words(text) for _, text, learn in rows if learn], 3)
    vocabulary = [gram[0] for gram in model.counts[0]] + ["a word never seen"]
    for history in [(), *list(model.counts[0])[:20], *list(model.counts[1])[:20]]:
        if END not in history:
            assert sum(model.p(w, history) for w in vocabulary) == pytest.approx(1)


def test_tables_with_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = katz.score_texts(docs, F.lit(False)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.score) for r in rows) == [
        (1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)]
    assert katz.score_texts(docs.limit(0), F.lit(True)).collect() == []
