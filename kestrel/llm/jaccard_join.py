"""N-gram Jaccard join: links documents whose shingle sets overlap enough.

Two documents link if the Jaccard similarity of their word shingles reaches a
threshold; the result is the connected component of each document.

1. Documents with equal sets form a class, which takes part once.
2. Candidates. If two sets are similar, few shingles are in only one of them.
   Shingles are dealt by hash into one more part than that number, so at least
   one part is the same in both. The hash of a part is its signature, and
   classes that share a signature are candidates. A part needs two shingles,
   or one line that many documents share would make candidates of them all.
   Sets dealt into few parts are dealt several times: a similar pair is missed
   only if all its equal parts have less than two shingles each time, which has
   a probability below one in a billion.
3. Search. Candidates that hang together form a group. Within a group, every
   set is looked up in an index of the others: it needs T shingles in common,
   so the short lists of the index are merged, and the long ones, T - 1 at most,
   are only probed for what the short ones brought up (DivideSkip).
4. The links found are closed into components.

Groups beyond a fixed number of shingles are searched in pairs of blocks, so a
task never holds more than two blocks.

Defined results for odd rows: null texts and texts without words have no
shingles and link with nothing, not even each other. Rows with the same key
and text get the same result. A null key never names a component. Only the key
of the input is returned, so other columns can't clash with the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from kestrel.llm.shingles import PRIME, mix, shingle_sets
from kestrel.operators.graph import connected_components
from kestrel.session import materialize, remove_own_folder

LEAST_PARTS = 48  # sets dealt into fewer parts are dealt again, until they have so many


@dataclass(frozen=True)
class Similarity:
    """Link if ``percent`` of the union is shared; shingles have ``size`` words."""

    percent: int = 85
    size: int = 4

    def links(self, shared, a, b):
        return 100 * shared >= self.percent * (a + b - shared)

    def largest_partner(self, n: int) -> int:
        return 100 * n // self.percent

    def most_different(self, n: int) -> int:
        """Shingles in only one of two linked sets of which the smaller has ``n``."""
        return (100 - self.percent) * self.largest_partner(n) // 100


def band_start(n: int) -> tuple[int, int]:
    """The range of set sizes that holds ``n``: its first size, and that of the next range."""
    low = 1
    while (high := max(low + 1, low * 3 // 2)) <= n:
        low = high
    return low, high


def signatures(shingles: np.ndarray, rule: Similarity) -> np.ndarray:
    """One hash for each part with two shingles, or for the whole; linked sets have one in common."""
    found, n = [], len(shingles)
    low, high = band_start(n)
    # Two sets meet in the range of the larger one.
    while n and low <= rule.largest_partner(n):
        parts = rule.most_different(high - 1) + 1
        for turn in range(1 if parts == 1 else -(-LEAST_PARTS // parts)):
            dealt = np.sort(mix(shingles + np.uint64(turn))) if turn else shingles
            part = ((dealt >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            first = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
            content = np.add.reduceat(mix(dealt), first)
            place = (part[first] * np.uint64(64) + np.uint64(turn)) * np.uint64(1 << 32) + np.uint64(low)
            enough = np.diff(first, append=n) > (parts > 1)
            found.append(mix(content * np.uint64(PRIME) + mix(place))[enough])
        low, high = high, band_start(high)[1]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def set_class(shingles: np.ndarray) -> int | None:
    """A number that equal sets share."""
    if len(shingles):
        return int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])
    return None


class SharedIndex:
    """An inverted index over the sets of a group, searched by DivideSkip."""

    def __init__(self, sets: list[np.ndarray], rule: Similarity):
        self.rule = rule
        self.sizes = np.array([len(s) for s in sets])
        _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.owners = owners[order]  # the lists one after another, each in ascending order
        self.begins = np.concatenate([[0], np.cumsum(np.bincount(tokens))])
        self.tokens = np.split(tokens, np.cumsum(self.sizes)[:-1])

    def commonness(self) -> np.ndarray:
        """By set, the mean length of its shingles' lists."""
        lengths = np.diff(self.begins)
        return np.array([lengths[t].mean() for t in self.tokens])

    def linked(self, query: int) -> np.ndarray:
        """The sets that link with the given one, itself included."""
        tokens, n = self.tokens[query], self.sizes[query]
        lengths = self.begins[tokens + 1] - self.begins[tokens]
        tokens = tokens[np.argsort(lengths, kind="stable")]
        needed = -(-self.rule.percent * n // 100)
        short, long = tokens[:n - needed + 1], tokens[n - needed + 1:]
        lists = lambda of: [self.owners[self.begins[t]:self.begins[t + 1]] for t in of]
        # Sorting the joined lists merges them, as each is in order.
        merged = np.sort(np.concatenate(lists(short)), kind="stable")
        found, shared = np.unique(merged, return_counts=True)
        fits = (100 * self.sizes[found] >= self.rule.percent * n) & (
            100 * n >= self.rule.percent * self.sizes[found])
        found, shared = found[fits], shared[fits]
        for left, entries in zip(range(len(long), 0, -1), lists(long)):
            if left % 16 == 0:  # drop what can't reach the overlap any more
                able = shared + left >= needed
                found, shared = found[able], shared[able]
            if len(found) == 1:
                break  # only the query itself
            at = np.minimum(np.searchsorted(entries, found), len(entries) - 1)
            shared = shared + (entries[at] == found)
        if len(found) == 1:
            return found
        return found[self.rule.links(shared, n, self.sizes[found])]


def group_links(sets: list[np.ndarray], rule: Similarity) -> Iterator[tuple[int, int]]:
    """Links that connect all sets that are connected by any.

    The sets that link with the most common one are connected by it, so only
    the others are looked up.
    """
    index = SharedIndex(sets, rule)
    centre = int(index.commonness().argmax())
    near = index.linked(centre)
    done = np.zeros(len(sets), bool)
    done[near] = True
    yield from ((centre, int(other)) for other in near if other != centre)
    for query in np.flatnonzero(~done).tolist():
        yield from ((query, int(other)) for other in index.linked(query) if other != query)


def as_frames(docs: DataFrame, text: str, build, schema: str) -> DataFrame:
    """``build(keys, texts)`` on the batches of a partition; ``docs`` has ``key`` and the text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            yield build(batch, seen)

    return docs.select(F.col("key"), F.col(text).cast("binary").alias("text")).mapInPandas(run, schema)


def jaccard_components(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       rule: Similarity = Similarity(), block_shingles: int = 8_000_000) -> DataFrame:
    """``key, n_shingles, component``: the smallest key that links lead to from each document."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = docs.schema["key"].dataType.simpleString()

    def describe(batch: pd.DataFrame, seen: set[int]) -> pd.DataFrame:
        sets = list(shingle_sets(batch["text"].tolist(), rule.size))
        return pd.DataFrame({"key": batch["key"], "n_shingles": [len(s) for s in sets],
                             "class": pd.array([set_class(s) for s in sets], "Int64")})

    def sign(batch: pd.DataFrame, seen: set[int]) -> pd.DataFrame:
        classes, found = [], []
        for shingles in shingle_sets(batch["text"].tolist(), rule.size):
            number = set_class(shingles)
            if number is not None and number not in seen:  # copies in this partition add nothing
                seen.add(number)
                found.append(signatures(shingles, rule).view(np.int64))
                classes.append(np.full(len(found[-1]), number, np.int64))
        return pd.DataFrame({"signature": np.concatenate(found or [np.zeros(0, np.int64)]),
                             "class": np.concatenate(classes or [np.zeros(0, np.int64)])})

    members, _ = materialize(as_frames(
        docs, "text", describe, f"key {key_type}, n_shingles long, class long"), "shingle-classes")
    signed, folder = materialize(as_frames(docs, "text", sign, "signature long, class long"), "signatures")
    # Minima are aggregated before the shuffle, and the join splits signatures that many classes share.
    first = (signed.groupBy("signature").agg(F.min("class").alias("first"), F.max("class").alias("last"))
             .where("first != last").drop("last"))
    candidates = (signed.join(first, "signature").where("class != first")
                  .select(F.col("class").alias("src"), F.col("first").alias("dst")).distinct())
    groups, _ = materialize(connected_components(candidates), "candidate-groups")
    remove_own_folder(docs.sparkSession, folder)

    links = search_groups(docs, members, groups, rule, block_shingles)
    joined, _ = materialize(connected_components(links), "jaccard-components")
    labels = (members.join(joined.withColumnRenamed("vertex", "class"), "class", "left")
              .withColumn("component", F.coalesce("component", "class")))
    smallest = labels.groupBy("component").agg(F.min("key").alias("smallest"))
    return labels.join(smallest, "component", "left").select(
        "key", "n_shingles", F.when(F.col("class").isNull(), F.col("key"))
        .otherwise(F.col("smallest")).alias("component"))


def search_groups(docs: DataFrame, members: DataFrame, groups: DataFrame, rule: Similarity,
                  block_shingles: int) -> DataFrame:
    """``src, dst``: links between the classes of each candidate group."""
    chosen = (members.where("class is not null").groupBy("class")
              .agg(F.min("key").alias("key"), F.first("n_shingles").alias("n"))
              .join(groups.withColumnRenamed("vertex", "class"), "class"))
    blocks = chosen.groupBy("component").agg(
        F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"))
    # Every pair of a group's blocks is a task; a block meets itself in the first of its pairs.
    placed = (chosen.join(blocks, "component")
              .withColumn("block", F.pmod("class", F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", "class", "component", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        sets = {}
        for number, shingles in zip(group["class"], shingle_sets(group["text"].tolist(), rule.size)):
            if set_class(shingles) == number:  # else another text under the same key
                sets[number] = shingles
        numbers = np.array(list(sets), np.int64)
        links = list(group_links(list(sets.values()), rule)) if len(sets) > 1 else []
        pairs = numbers[np.array(links, int).reshape(-1, 2)]
        return pd.DataFrame({"src": pairs[:, 0], "dst": pairs[:, 1]})

    return (docs.withColumn("text", F.col("text").cast("binary")).join(placed, "key")
            .groupBy("component", "low", "high").applyInPandas(search, "src long, dst long"))
