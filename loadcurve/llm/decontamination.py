"""Test items inside training documents, by size-partitioned MinHash search.

An item counts as found in a document that holds most of its word shingles.
Items are short and documents long, so what matters is containment, not
similarity.  Items are partitioned by size; each size has its own sketch,
the smallest shingle hashes of an item, just long enough that a document
with a large enough share of the item's shingles must hold one of them.  So the search misses nothing, and only the documents it finds are compared in full.

Runs on DataFrame functions alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.session import materialize

# Tables of up to this many bytes are sent to every executor.
BROADCAST_BYTES = 32 << 20


def folded_words(text: Column | str) -> Column:
    """Runs of letters and digits in lower case; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _runs(words: str, length: int, combine) -> Column:
    """``combine`` of each run of ``length`` words, each distinct result once."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - (length - 1)))
    return F.array_distinct(F.coalesce(F.transform(
        starts, lambda i: combine([F.element_at(F.col(words), (i + k).cast("int")) for k in range(length)])),
        F.array()))


def shingle_hashes(words: str, length: int) -> Column:
    return _runs(words, length, lambda run: F.xxhash64(*run))


def shingle_texts(words: str, length: int) -> Column:
    return _runs(words, length, lambda run: F.concat_ws(" ", *run))


def _small(table: DataFrame, row_bytes: Column | None = None) -> DataFrame:
    """``table`` marked for broadcast if its rows, 24 bytes each unless told otherwise, add up to few enough."""
    size = F.sum(F.lit(24) if row_bytes is None else row_bytes)
    return F.broadcast(table) if (table.agg(size).first()[0] or 0) <= BROADCAST_BYTES else table


def item_sketches(items: DataFrame, percent: int) -> DataFrame:
    """``(item_id, hash)``: the smallest hashes of each item, more for larger sizes.

    ``items`` has ``item_id`` and ``hashes``.  Sizes are partitioned by powers
    of two.  A document with ``percent`` of an item's shingles lacks at most
    the rest, so one hash more than the rest of the largest size suffices.
    """
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("hashes"))) + 1) - 1
    length = (F.floor(largest * (100 - percent) / 100) + 1).cast("int")
    return (items.where(F.size("hashes") > 0)
            .select("item_id", F.explode(F.slice(F.sort_array("hashes"), F.lit(1), length)).alias("hash")))


def find_items(docs: DataFrame, items: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, item_id, item_shingles, shared_shingles)`` where a document holds an item.

    ``docs`` has ``doc_id, text``; ``items`` has ``item_id, text``.  An item is
    held when at least ``percent`` of its distinct ``length``-word shingles
    occur in the document.  An item of fewer words is one shingle, its whole
    sequence of words, so an item of one common word is found in many
    documents.  Case and punctuation don't matter.  Null texts and texts
    without words are never found.  Rows that repeat an id count as one text.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    known = items.where("item_id is not null").select("item_id", folded_words("text").alias("words")).withColumn(
        "length", F.least(F.size("words"), F.lit(length))).where("length > 0")
    # At most ``length`` different ones, and mostly one.
    lengths = sorted(row[0] for row in known.select("length").distinct().collect())
    found = [_find_items(docs, known.where(F.col("length") == size), size, percent) for size in lengths or [length]]
    return reduce(DataFrame.unionByName, found).distinct()


def _find_items(docs: DataFrame, items: DataFrame, length: int, percent: int) -> DataFrame:
    """What :func:`find_items` returns, for items of ``length`` words at least, given as ``(item_id, words)``."""
    # Collect nothing twice: an item's shingles are small and used three times.
    known = materialize(items.select("item_id", shingle_hashes("words", length).alias("hashes"),
                                     shingle_texts("words", length).alias("item")))
    sketches = _small(materialize(item_sketches(known, percent)))
    hashes = (docs.select("doc_id", folded_words("text").alias("words"))
              .select("doc_id", F.explode(shingle_hashes("words", length)).alias("hash")))
    candidates = materialize(hashes.join(sketches, "hash").select("doc_id", "item_id").distinct())
    texts = _small(known.select("item_id", "item"), F.octet_length(F.concat_ws("", "item")) + 16 * F.size("item"))
    found = (docs.join(_small(candidates), "doc_id")
             .select("doc_id", "item_id", folded_words("text").alias("words"))
             .select("doc_id", "item_id", shingle_texts("words", length).alias("doc"))
             .join(texts, "item_id")
             .select("doc_id", "item_id", F.size("item").cast("long").alias("item_shingles"),
                     F.size(F.array_intersect("item", "doc")).cast("long").alias("shared_shingles")))
    return found.where(F.col("shared_shingles") * 100 >= F.col("item_shingles") * percent)
