"""Language-model scores by Katz backoff, learned and applied in one run.

A text is its words in lower case (A-Z only), separated by ASCII white space, and
one end mark. The probability of a word after the words before it is its
discounted share of what followed them in the texts learned from. If it never
did, the first of those words is dropped and the rest is asked again, weighted so
that the probabilities after any history add up to one. Words never learned from
share the probability that the discounts leave over among single words.

Discounts follow Good and Turing up to a count of five. Higher counts give up half
an occurrence, so that every history keeps something for words it never saw.

1. Texts are packed into blocks of about half a million words, each written once.
2. A block counts its n-grams and asks for their totals by ranges of their hashes.
   The totals come back in the order asked for. One block, the first, owns
   an n-gram and answers for it below.
3. Each block scores its texts. Where it must back off, only the weight of the
   history is missing. The weights are sums over the n-grams of a history,
   gathered from their owners, and are joined to the texts that need them.

No step holds more than a block, or one range of hashes, and a frequent n-gram
is one entry per block. N-grams are told apart by 64-bit hashes: among a billion
of them, about one in 40 such corpora has two that are counted as one.

Defined results for odd rows: a null text counts as empty, and an empty text is one
end mark. A null in ``learn`` means no. Repeated rows are learned from and scored one
by one. Without anything to learn from, every score is 0. Only the key of the input is
returned, so that other columns can't clash with the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from kestrel.llm.shingles import PRIME, mix, word_hashes
from kestrel.session import materialize

LARGEST_DISCOUNTED = 5
END = np.uint64(0x656E64)


@dataclass(frozen=True)
class Counts:
    """How many n-grams of one length were learned, how often in all, and how many once, twice, ..."""

    distinct: int = 0
    total: int = 0
    of_counts: tuple[int, ...] = (0,) * (LARGEST_DISCOUNTED + 1)

    def discounts(self) -> np.ndarray:
        """The part of each count up to five that is kept; the first entry stands for 0.

        If the counts of counts are too irregular for five, fewer are used.
        """
        kept = 1 - 0.5 / np.arange(1, LARGEST_DISCOUNTED + 1)
        n = np.array((0, *self.of_counts), float)
        for top in range(LARGEST_DISCOUNTED, 0, -1):
            if n[1:top + 2].all():
                r = np.arange(1, top + 1)
                beyond = (top + 1) * n[top + 1] / n[1]
                if beyond < 1:
                    found = ((r + 1) * n[2:top + 2] / (r * n[1:top + 1]) - beyond) / (1 - beyond)
                    if ((found > 0) & (found < 1)).all():
                        kept[:top] = found
                        break
        return np.concatenate([[0], kept])

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        small = self.discounts()[np.minimum(counts, LARGEST_DISCOUNTED)]
        return np.where(counts > LARGEST_DISCOUNTED, counts - 0.5, small * counts)

    def left_over(self) -> float:
        """The share of all occurrences that the discounts leave for what was never seen."""
        n = np.array(self.of_counts[:LARGEST_DISCOUNTED])
        r = np.arange(1, LARGEST_DISCOUNTED + 1)
        given_up = (n * r * (1 - self.discounts()[1:])).sum() + 0.5 * (self.distinct - n.sum())
        return given_up / self.total if self.total else 1.0


def packed(numbers: np.ndarray) -> bytes:
    """Numbers with as many bytes as the largest needs: all lowest bytes first, then all second ones and so on."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + planes.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    whole = np.zeros((planes.shape[1], 8), np.uint8)
    whole[:, :data[0]] = planes.T
    return whole.view(np.uint64).ravel()


def pack_blocks(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """One row for each block: the keys of its texts, their ends, its distinct words and all its words."""
    partition, made = TaskContext.get().partitionId(), 0
    keys, learn, parts, ends, size = [], [], [], [], 0

    def block() -> pd.DataFrame:
        words, places = np.unique(np.concatenate(parts), return_inverse=True)
        return pd.DataFrame({
            "block": [partition * (1 << 32) + made], "size": [size], "keys": [keys], "learn": [np.array(learn, bool).tobytes()],
            "ends": [np.array(ends, np.int64).tobytes()], "words": [packed(np.diff(words, prepend=np.uint64(0)))],
            "places": [packed(places)]})

    for batch in batches:
        for key, learned, text in zip(batch["key"], batch["learn"], batch["text"]):
            _, found = word_hashes((text or b"").lower() + b"\n")
            if size and size + len(found) > most:
                yield block()
                made += 1
                keys, learn, parts, ends, size = [], [], [], [], 0
            parts += [found, np.array([END])]
            size += len(found) + 1
            keys.append(key)
            learn.append(bool(learned))
            ends.append(size)
    if size:
        yield block()


class Block:
    """The n-grams of a packed block, by their length."""

    def __init__(self, row, order: int):
        self.ends = np.frombuffer(row.ends, np.int64)
        words = np.cumsum(unpacked(row.words), dtype=np.uint64)[unpacked(row.places).view(np.int64)]
        lengths = np.diff(self.ends, prepend=0)
        self.text = np.repeat(np.arange(len(lengths)), lengths)
        self.learned = np.frombuffer(row.learn, bool)[self.text]
        before = np.arange(len(words)) - np.repeat(self.ends - lengths, lengths)
        # By length n: the place of each n-gram's last word, its number among the distinct ones, those ones.
        self.last, self.numbers, self.distinct = [], [], []
        hashes = words
        for n in range(1, order + 1):
            if n > 1:
                hashes = np.concatenate([[np.uint64(0)], mix(hashes[:-1] * np.uint64(PRIME) + words[1:])])
            last = np.flatnonzero(before >= n - 1)
            distinct, numbers = np.unique(hashes[last], return_inverse=True)
            self.last.append(last)
            self.numbers.append(numbers)
            self.distinct.append(distinct)

    def learned_counts(self, n: int) -> np.ndarray:
        weights = self.learned[self.last[n - 1]]
        return np.bincount(self.numbers[n - 1], weights, len(self.distinct[n - 1]))


def count_requests(blocks: DataFrame, order: int, ranges: int) -> DataFrame:
    """What each block counted, by length and range of hashes."""
    bounds = np.array([-(-(i << 64) // ranges) for i in range(1, ranges)], np.uint64)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = Block(row, order)
                for n in range(1, order + 1):
                    keys, counts = block.distinct[n - 1], block.learned_counts(n)
                    cuts = np.searchsorted(keys, bounds)
                    found = [(i, packed(np.diff(k, prepend=np.uint64(0))), packed(c)) for i, (k, c) in
                             enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))) if len(k)]
                    yield pd.DataFrame(found, columns=["range", "keys", "counts"]).assign(n=n, block=row.block)

    return blocks.mapInPandas(ask, "range int, keys binary, counts binary, n int, block long")


def add_up(group: pd.DataFrame) -> pd.DataFrame:
    """The totals of one range, in the order each block asked for them.

    An entry is twice the total, plus one in the first block that asks. The
    first row also has the counts of counts.
    """
    group = group.sort_values("block")
    keys = [np.cumsum(unpacked(k), dtype=np.uint64) for k in group["keys"]]
    distinct, first, numbers = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(numbers, np.concatenate([*map(unpacked, group["counts"])]))
    totals = totals.astype(np.int64)
    answers = 2 * totals[numbers]
    answers[first] += 1
    of_counts = np.bincount(np.minimum(totals, LARGEST_DISCOUNTED + 2), minlength=LARGEST_DISCOUNTED + 3)
    summary = [int(of_counts[1:].sum()), int(totals.sum()), *of_counts[1:-1].tolist()]
    return pd.DataFrame({
        "block": group["block"], "n": group["n"], "range": group["range"],
        "answers": [packed(a) for a in np.split(answers, np.cumsum([len(k) for k in keys])[:-1])],
        "summary": [summary, *[None] * (len(group) - 1)]})


def summed(answers: DataFrame, order: int) -> list[Counts]:
    """One row for each length of n-grams comes to the driver."""
    entries = range(LARGEST_DISCOUNTED + 3)
    rows = (answers.where("summary is not null").groupBy("n")
            .agg(F.array(*(F.sum(F.col("summary")[i]) for i in entries)).alias("s")).collect())
    by_length = {r.n: Counts(r.s[0], r.s[1], tuple(r.s[2:])) for r in rows}
    return [by_length.get(n, Counts()) for n in range(1, order + 1)]


SCORED = ("block long, number int, n_tokens long, n_known long, unigram_score double, score double, "
          "histories array<long>, history long, mass double, below double")


def score_block(row, answers: pd.DataFrame, learned: list[Counts], add: float) -> Iterator[pd.DataFrame]:
    """A row for each text, then one for each history that the block has n-grams of to answer for."""
    order = len(learned)
    block = Block(row, order)
    totals, owned = [], []
    for n in range(1, order + 1):
        parts = answers[answers["n"] == n].sort_values("range")["answers"]
        numbers = np.concatenate([np.zeros(0, np.uint64), *map(unpacked, parts)]).view(np.int64)
        totals.append(numbers >> 1)
        owned.append((numbers & 1).astype(bool))
    size, texts = len(block.text), len(block.ends)
    # For each word: how often the n-gram that ends there was learned, and that n-gram's number.
    seen = np.zeros((order, size), np.int64)
    number = np.zeros((order, size), np.int64)
    share = np.zeros((order, size))
    for n in range(order):
        last = block.last[n]
        number[n, last] = block.numbers[n]
        seen[n, last] = totals[n][block.numbers[n]]
        before = seen[n - 1, last - 1] if n else np.full(len(last), learned[0].total)
        share[n, last] = learned[n].discounted(seen[n, last]) / np.maximum(before, 1)
    used = np.where(seen[0] > 0, share[0], learned[0].left_over())
    missing_text, missing = [], []
    for n in range(1, order):
        last = block.last[n]
        found = seen[n, last] > 0
        used[last[found]] = share[n, last[found]]
    for n in range(1, order):
        last = block.last[n]
        # A history that was never learned passes the question on unweighted.
        backs = last[(seen[n, last] == 0) & (seen[n - 1, last - 1] > 0)]
        missing_text.append(block.text[backs])
        missing.append(block.distinct[n - 1][number[n - 1, backs - 1]])
    missing_text = np.concatenate([*missing_text, np.zeros(0, np.int64)])
    by_text = np.argsort(missing_text, kind="stable")
    missing = np.concatenate([*missing, np.zeros(0, np.uint64)])[by_text].view(np.int64)
    cuts = np.searchsorted(missing_text[by_text], np.arange(1, texts))
    plain = (seen[0] + add) / (learned[0].total + add * (learned[0].distinct + 1))
    per_text = lambda values: np.bincount(block.text, values, texts)
    yield pd.DataFrame({
        "block": row.block, "number": np.arange(texts), "n_tokens": np.bincount(block.text, minlength=texts),
        "n_known": per_text(seen[0] > 0).astype(np.int64), "unigram_score": per_text(np.log10(plain)),
        "score": per_text(np.log10(used)), "histories": np.split(missing, cuts),
        "history": pd.array([None] * texts, "Int64")})
    for n in range(1, order):
        # The first place of each n-gram stands for all.
        _, first = np.unique(block.numbers[n], return_index=True)
        last = block.last[n][first][owned[n] & (totals[n] > 0)]
        history, mass, below = number[n - 1, last - 1], share[n, last], share[n - 1, last]
        given, place = np.unique(history, return_inverse=True)
        yield pd.DataFrame({"histories": None, "history": pd.array(block.distinct[n - 1][given].view(np.int64), "Int64"),
                            "mass": np.bincount(place, mass), "below": np.bincount(place, below)})


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", order: int = 2,
                add: float = 0.1, block_words: int = 1 << 19, range_words: int = 1 << 20) -> DataFrame:
    """``key, n_tokens, n_known, train_tokens, unigram_score, score``, one row for each text.

    ``score`` is the log10 probability under the model of n-grams up to ``order``
    words, learned from the rows where ``learn`` holds. ``unigram_score`` is that
    of single words, with ``add`` added to each count. ``n_known`` tokens were
    learned, out of ``train_tokens`` in all.
    """
    key_type = docs.schema[key].dataType
    docs = docs.select(F.col(key).cast("string").alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.col(text).cast("binary").alias("text"))
    blocks, _ = materialize(docs.mapInPandas(
        lambda batches: pack_blocks(batches, block_words),
        "block long, size long, keys array<string>, learn binary, ends binary, words binary, places binary"),
        "word-blocks")
    texts = blocks.select("block", F.posexplode("keys").alias("number", "key"))
    blocks = blocks.drop("keys")
    n_words = blocks.agg(F.sum("size")).head()[0] or 0
    requests = count_requests(blocks, order, int(n_words // range_words) + 1)
    answers, _ = materialize(requests.groupBy("n", "range").applyInPandas(
        add_up, "block long, n int, range int, answers binary, summary array<long>"), "ngram-counts")
    learned = summed(answers, order)

    def score(packed: pd.DataFrame, given: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for row in packed.itertuples():
            yield from score_block(row, given, learned, add)

    names = [field.split()[0] for field in SCORED.split(", ")]
    whole = lambda packed, given: pd.concat(score(packed, given)).reindex(columns=names).astype(
        {name: "Int64" for name in ("block", "number", "n_tokens", "n_known")})
    scored, _ = materialize(blocks.groupBy("block").cogroup(answers.drop("summary").groupBy("block"))
                            .applyInPandas(whole, SCORED), "block-scores")
    weights = scored.where("history is not null").groupBy("history").agg(
        F.log10((1 - F.sum("mass")) / (1 - F.sum("below"))).alias("weight"))
    backed_off = (scored.select("block", "number", F.explode("histories").alias("history"))
                  .join(weights, "history").groupBy("block", "number").agg(F.sum("weight").alias("weight")))
    return (texts.join(scored.where("number is not null"), ["block", "number"])
            .join(backed_off, ["block", "number"], "left")
            .select(F.col("key").cast(key_type).alias(key), "n_tokens", "n_known", F.lit(learned[0].total).cast("long").alias("train_tokens"),
                    "unigram_score", (F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score")))
