"""Benchmark passages inside documents, by a prefix-filtered join on rare words.

An item is looked for in windows of consecutive words. A window can only occur
where each of its words does, so one word, its rarest in the corpus, is a
sufficient prefix: only document words equal to a window's rarest word are
candidates. Position and length bounds place the window in the document, and
the words there must equal the window's.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.storage import stored

WINDOW_WORDS = 10
BROADCAST_BYTES = 64 << 20
# A word is a run of ASCII letters, digits and non-ASCII characters; everything else separates words.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text as written; an empty string may stand at either end."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATOR)


def _folded(text: Column) -> Column:
    """A-Z in lower case; other letters keep theirs."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _item_windows(items: DataFrame, size: int) -> DataFrame:
    """(item_id, window, n): the distinct windows of every item, words joined by spaces."""
    return (
        items.select("item_id", F.array_remove(words(_folded(F.col("text"))), "").alias("w"))
        .where("size(w) > 0")
        .select("item_id", "w", F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))).alias("at"))
        .select("item_id", F.slice("w", F.col("at"), F.lit(size)).alias("w"))
        .select("item_id", F.array_join("w", " ").alias("window"), F.size("w").alias("n"))
        .distinct()
    )


def _small(table: DataFrame) -> DataFrame:
    """Marks a table for broadcast if its text is within the bound; a larger one is left to a shuffled join."""
    size = table.agg(F.sum(sum((F.length(F.col(c).cast("string")) + 16 for c in table.columns), F.lit(0)))).first()[0]
    return F.broadcast(table) if (size or 0) <= BROADCAST_BYTES else table


def _anchors(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(anchor, window, n, before): each window with its rarest corpus word and the number of words before that.

    Windows with a word that no document has cannot occur and are left out.
    """
    placed = windows.select("window", "n").distinct().select("window", "n", F.posexplode(F.split("window", " ")).alias("before", "word"))
    placed = placed.withColumn("anchor", F.lower("word"))
    vocabulary = placed.select("anchor").distinct()
    counts = (
        docs.select(F.explode(words(F.col("text"))).alias("word"))
        .select(F.lower("word").alias("anchor"))
        .join(_small(vocabulary), "anchor")
        .groupBy("anchor").agg(F.count("*").alias("seen"))
    )
    best = F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "before", "anchor")).alias("best")
    return placed.join(counts, "anchor", "left").groupBy("window", "n").agg(best).where("best.seen > 0").select("best.anchor", "window", "n", "best.before")


def contaminated_documents(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, copy, n_hit, item_ids) of the documents in which windows of `items` occur.

    `docs` has doc_id and text, `items` item_id and text. A window is
    `window_words` consecutive words of an item; a shorter item is one window.
    n_hit counts the document's words inside any occurrence of a window,
    item_ids lists the items with such windows in text order. `copy` is a
    digest of the text. Null texts have no words; items with a null item_id
    count as hits but are not listed. Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    copy = F.md5(F.coalesce("text", F.lit(""))).alias("copy")
    windows = stored(_item_windows(items, window_words), "item-windows")
    anchors = _small(stored(_anchors(docs, windows), "window-anchors"))
    start = F.col("at") - F.col("before")
    hits = (
        docs.select("doc_id", copy, words(F.col("text")).alias("w"))
        .select("doc_id", "copy", "w", F.posexplode("w").alias("at", "word"))
        .withColumn("anchor", F.lower("word"))
        .join(anchors, "anchor")
        .where((start >= 0) & (start + F.col("n") <= F.size("w")))
        .where(_folded(F.array_join(F.slice("w", F.greatest(start, F.lit(0)) + 1, F.col("n")), " ")) == F.col("window"))
        .select("doc_id", "copy", "window", start.alias("start"), (start + F.col("n")).alias("end"))
        .distinct()
    )
    hits = stored(hits, "window-hits")
    earlier = Window.partitionBy("doc_id", "copy").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(earlier), F.lit(0))
    covered = (
        hits.select("doc_id", "copy", F.greatest(F.col("end") - F.greatest("start", reached), F.lit(0)).alias("new"))
        .groupBy("doc_id", "copy").agg(F.sum("new").alias("n_hit"))
    )
    found = (
        hits.select("doc_id", "copy", "window").distinct().join(windows, "window").select("doc_id", "copy", F.col("item_id").cast("string").alias("item_id"))
        .distinct().groupBy("doc_id", "copy").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    )
    listed = found.select(F.col("doc_id").alias("d"), F.col("copy").alias("c"), "item_ids")
    return covered.join(listed, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("copy") == F.col("c"))).drop("d", "c")


def find_contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for every row of `docs`; see `contaminated_documents`."""
    hits = contaminated_documents(docs, items, window_words)
    copy = F.md5(F.coalesce("text", F.lit("")))
    counted = docs.select(F.col("doc_id").alias("id"), copy.alias("text_copy"), F.size(F.array_remove(words(F.col("text")), "")).cast("long").alias("n_words"))
    return counted.join(hits, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_copy") == F.col("copy")), "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows of `docs`, with all their columns, in which no window of `items` occurs."""
    hits = contaminated_documents(docs, items, window_words).select(F.col("doc_id").alias("hit_id"), F.col("copy").alias("hit_copy"))
    hits = _small(stored(hits, "contaminated-documents"))
    rows = docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("copy"), F.struct("*").alias("document"))
    return rows.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("copy") == F.col("hit_copy")), "left_anti").select("document.*")
