"""Benchmark decontamination: where documents repeat phrases of benchmark items.

Each item is cut into windows of consecutive words. A window is looked up by the
one of its words that the documents have least often, so frequent words cost
nothing. The places of these rarest words are stored once as postings, each with
the words around it. Joined with the windows, a posting gives the place where a
window would begin; its other words are compared at their offsets, which gives
the exact phrases, and looked for nearby in any order, which gives the
proximity matches.

Words are runs of ASCII letters and digits and of all characters beyond ASCII;
A-Z count as lower case. An item shorter than a window is one window.

The documents are read twice, to count words and to write the postings, however
large the benchmark is. A table of bits of fixed size tells tasks which words to
look at; the joins that follow are exact. Only words of the benchmark are
counted, and what is shuffled are their counts, the postings and the matches.

Defined results for odd rows: null texts and texts without words have no
words and no matches, and as items they have no windows. An item that occurs
twice counts once. Rows that repeat both key and text give one row. Only the
key columns of the documents are returned, so other columns can't clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from kestrel.session import materialize

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
MARK_CELLS = 1 << 15  # of 64 bits each


def words_of(text: Column) -> Column:
    # Splitting at one character takes far less time than matching a pattern.
    spaced = F.translate(text, ASCII_UPPER + SEPARATORS, ASCII_LOWER + " " * len(SEPARATORS))
    return F.coalesce(F.array_remove(F.split(spaced, " "), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``window`` (number), ``words`` and ``items``: the distinct windows."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (items.select(F.col(key).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
            .where(F.size("words") > 0)
            .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, F.lit(size)))).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items"))
            .select(F.xxhash64("words").alias("window"), "words", "items"))


def word_marks(words: DataFrame) -> DataFrame:
    """One row with a table of bits, in which the hash of each ``word`` sets one.

    Its size is fixed, so it can go to every task, however many words there are.
    Words without a bit are surely not among them.
    """
    slot = F.pmod(F.xxhash64("word"), F.lit(64 * MARK_CELLS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))
    marked = words.groupBy(F.shiftright(slot, 6).alias("id")).agg(F.bit_or(bit).alias("bits"))
    cells = words.sparkSession.range(MARK_CELLS).join(marked, "id", "left")
    ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return cells.agg(ordered["bits"].alias("marks"))


def is_marked(word: Column) -> Column:
    """Whether the word's bit is set in the column ``marks``."""
    slot = F.pmod(F.xxhash64(word), F.lit(64 * MARK_CELLS))
    return F.getbit(F.get("marks", F.shiftright(slot, 6).cast("int")), F.pmod(slot, F.lit(64)).cast("int")) == 1


def with_marks(docs: DataFrame, words: DataFrame) -> DataFrame:
    marks, _ = materialize(word_marks(words), "word-marks")
    return docs.withColumn("marks", marks.scalar())


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """The windows with ``word``, the one of their words that the documents have least often, and its ``offset``.

    A window with a word that no document has is left out.
    """
    placed = windows.select("*", F.posexplode("words").alias("offset", "word"))
    terms = placed.select("word").distinct()
    counts = (with_marks(docs, terms).select(F.explode(F.filter("words", is_marked)).alias("word"))
              .groupBy("word").agg(F.count("*").alias("n")).join(terms, "word", "left_semi"))
    rarest = placed.join(counts, "word").groupBy("window", "words").agg(
        F.min(F.struct("n", "offset", "word")).alias("rarest"), F.count("*").alias("known"),
        F.first("items").alias("items"))
    return rarest.where(F.col("known") == F.size("words")).select("words", "items", "rarest.offset", "rarest.word")


def term_postings(docs: DataFrame, terms: DataFrame, margin: int) -> DataFrame:
    """``doc, size`` of every document, and a posting for each place of one of the terms.

    A posting has ``word``, ``at`` and the words up to ``margin`` ``around`` it,
    of which the first stands at ``begin``; a document's own row has nulls.
    """
    places = F.array_compact(F.transform("words", lambda word, i: F.when(is_marked(word), i)))
    begin = lambda at: F.greatest(at - margin, F.lit(0))
    postings = F.transform(places, lambda at: F.struct(
        at.alias("at"), F.get("words", at).alias("word"), begin(at).alias("begin"),
        F.slice("words", begin(at) + 1, at - begin(at) + margin + 1).alias("around")))
    return (with_marks(docs, terms.select("word").distinct())
            .select("doc", F.size("words").alias("size"), postings.alias("postings"))
            .select("doc", "size", F.explode(F.concat(F.array(F.lit(None)), "postings")).alias("p"))
            .select("doc", "size", "p.*"))


def phrase_matches(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc, phrase, near``: where a window's words stand in order, and items whose words are near."""
    start = F.col("at") - F.col("offset")
    inside = F.slice("around", F.greatest(start - F.col("begin"), F.lit(0)) + 1, F.size("words"))
    phrase = F.when((start >= 0) & (inside == F.col("words")), F.struct(
        start.alias("start"), (start + F.size("words")).alias("end"), "items"))
    near = F.when(F.size(F.array_except("words", "around")) == 0, F.col("items"))
    return (postings.where("word is not null").join(terms, "word")
            .select("doc", phrase.alias("phrase"), near.alias("near"))
            .where("phrase is not null or near is not null"))


def covered(spans: Column) -> Column:
    """Number of words inside any of the spans."""
    step = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(s["end"] - F.greatest(s["start"], acc["end"]), F.lit(0))).alias("n"),
        F.greatest(s["end"], acc["end"]).alias("end"))
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                       step, lambda acc: acc["n"])


def find_benchmark_phrases(docs: DataFrame, items: DataFrame, keys: tuple[str, ...] = ("doc_id",),
                           text: str = "text", item_key: str = "item_id", item_text: str = "text",
                           window: int = 10, reach: int = 15) -> DataFrame:
    """The key columns and what each document shares with the items.

    ``n_words``; ``n_hit``, the words inside phrases of the items; ``items``,
    the items they belong to; and ``near_items``, those of which all words of a
    window stand within ``reach`` words of its rarest one.
    """
    windows, _ = materialize(item_windows(items, item_key, item_text, window), "benchmark-windows")
    read = docs.select(F.struct(*keys, F.xxhash64(text).alias("_digest")).alias("doc"),
                       words_of(F.col(text)).alias("words"))
    terms, _ = materialize(rarest_words(windows, read), "rarest-words")
    postings, _ = materialize(term_postings(read, terms, max(window - 1, reach)), "term-postings")
    own = postings.where("word is null").select("doc", "size")
    parts = own.unionByName(phrase_matches(postings, terms), allowMissingColumns=True).groupBy("doc").agg(
        F.max("size").cast("long").alias("n_words"), F.collect_set("phrase").alias("phrases"),
        F.flatten(F.collect_set("near")).alias("near"))
    return parts.select(
        *(F.col("doc")[key].alias(key) for key in keys), "n_words",
        covered(F.transform("phrases", lambda p: F.struct(p["start"], p["end"]))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("phrases.items"))).alias("items"),
        F.array_sort(F.array_distinct("near")).alias("near_items"))
