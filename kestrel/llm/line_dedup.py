"""Line deduplication: delete runs of lines that stand earlier in the corpus.

A run is deleted if it has at least ``least_words`` words and the same lines
stand, in the same order, in an earlier document or earlier in the same one.
Short lines that many documents share, such as a closing formula, stay.

Windows find the runs without comparing documents. For each line, one window is
the fewest lines from it on that have ``least_words`` words, and one the fewest
that end with it. Every line of a run long enough lies in such a window within
the run, and which lines form a window depends on them alone. So the lines to
delete are exactly those of the windows that also stand at an earlier place.

Only hashes of windows are shuffled until the end: two of 64 bits each, taken
independently, so that no two different windows of a large corpus have both in
common. A window that a third of all
documents hold is one key, but its first place is a minimum that Spark
aggregates before the shuffle, and the join that follows splits such keys.

Defined results for odd rows: documents are in the order of their id, null
first, then of a hash of their text. Rows that repeat both id and text are one
document and are changed alike. A null text stays null, and lines without words
are never deleted and never end a run. Other columns pass unchanged, whatever
their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from kestrel.session import materialize


def split_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def free_name(docs: DataFrame, name: str) -> str:
    """The name, made longer until no column has it."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hashed(value: Column, turn: int) -> Column:
    """A 64-bit hash; those of different turns are independent."""
    return F.xxhash64(F.lit(turn), value)


def outline(text: Column) -> Column:
    """The lines that have words: ``at`` (place among all lines), two hashes and ``words``."""
    lines = F.transform(split_lines(text), lambda line, at: F.struct(
        at.alias("at"), hashed(line, 0).alias("hash"), hashed(line, 1).alias("check"),
        F.regexp_count(line, F.lit(r"\S++")).alias("words")))
    return F.filter(F.coalesce(lines, F.array()), lambda line: line["words"] > 0)


def shortest_run(words: Column, start: Column, least_words: int) -> Column:
    """``size, words`` of the fewest elements from ``start`` on that have so many words, or of the rest."""
    begin = F.struct(F.lit(0).alias("size"), F.lit(0).alias("words"))
    return F.aggregate(
        F.slice(words, start + 1, F.lit(least_words)), begin,
        lambda run, n: F.when(run["words"] >= least_words, run).otherwise(F.struct(
            (run["size"] + 1).alias("size"), (run["words"] + n).alias("words"))))


def windows(least_words: int) -> Column:
    """Two hashes and ``lines`` (places among all lines) of each window; reads ``lines``, ``words`` and ``reversed``."""

    def window(start: Column, size: Column) -> Column:
        part = F.slice("lines", start + 1, size)
        return F.struct(hashed(part["hash"], 0).alias("hash"), hashed(part["check"], 1).alias("check"),
                        part["at"].alias("lines"))

    onward = F.transform(
        F.filter(F.transform("words", lambda n, i: F.struct(
            i.alias("start"), shortest_run(F.col("words"), i, least_words).alias("run"))),
            lambda w: w["run"]["words"] >= least_words),
        lambda w: window(w["start"], w["run"]["size"]))
    # A window that is too short without its last line is among those above.
    back = F.transform(
        F.filter(F.transform("reversed", lambda n, i: F.struct(
            i.alias("end"), n.alias("last"), shortest_run(F.col("reversed"), i, least_words).alias("run"))),
            lambda w: w["run"]["words"] - w["last"] >= least_words),
        lambda w: window(F.size("lines") - w["end"] - w["run"]["size"], w["run"]["size"]))
    return F.concat(onward, back)


def repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``doc, gone``: for documents with repeated runs, the places of those lines.

    ``docs`` has ``doc``, which identifies and orders the documents, and ``text``.
    """
    outlines = (docs.select("doc", outline(F.col("text")).alias("lines"))
                .withColumn("words", F.col("lines")["words"]).withColumn("reversed", F.reverse("words")))
    found, _ = materialize(outlines.select("doc", windows(least_words).alias("windows")), "line-windows")
    places = (found.select("doc", F.explode("windows").alias("w")).select("doc", "w.*")
              .withColumn("place", F.struct("doc", F.col("lines")[0].alias("at"))))
    first = (places.groupBy("hash", "check").agg(F.min("place").alias("first"), F.count("*").alias("places"))
             .where("places > 1").drop("places"))
    return (places.join(first, ["hash", "check"]).where(F.col("place") != F.col("first"))
            .select("doc", F.explode("lines").alias("at"))
            .groupBy("doc").agg(F.array_sort(F.collect_set("at")).alias("gone")))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          removed: str | None = None, least_words: int = 50) -> DataFrame:
    """The documents without the lines of repeated runs.

    ``removed`` names a column to add with the number of deleted lines; an
    input column of that name is replaced.
    """
    doc = F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("digest"))
    gone = repeated_lines(docs.select(doc.alias("doc"), F.col(text).alias("text")), least_words)
    place, cut = free_name(docs, "place"), free_name(docs, "cut")
    joined = docs.withColumn(place, doc).join(
        gone.select(F.col("doc").alias(place), F.col("gone").alias(cut)), place, "left")
    # Keep what lies between one deleted line and the next.
    lines = split_lines(F.col(text))
    after = lambda i: F.coalesce(F.get(cut, i - 1), F.lit(-1)) + 1
    kept = F.flatten(F.transform(F.concat(cut, F.array(F.size(lines))),
                                 lambda end, i: F.slice(lines, after(i) + 1, end - after(i))))
    count = {removed: F.coalesce(F.size(cut), F.lit(0))} if removed else {}
    return joined.withColumns({text: F.when(F.col(cut).isNull(), F.col(text))
                               .otherwise(F.array_join(kept, "\n")), **count}).drop(place, cut)
