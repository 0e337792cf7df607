"""Repeated passages, by fingerprints of word windows grouped by prefix.

Every word of a text starts a window as long as the shortest repeat of
interest, which travels as one 64-bit fingerprint.  Windows with a common
prefix go to one group: a single word where that keeps the group small enough
for a task, else the first 2, 4 or 8 words, and small groups share a task.
Equal fingerprints in a group are repeats, and a run of consecutive windows
that repeat is a longer one.  No suffix tree is built: windows of one fixed
length are all that removal needs.

Copies within a batch of texts are found before anything is shuffled: a
passage that a third of all texts hold costs one suffix per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.words import run_fingerprints, split_words, word_fingerprints
from loadcurve.session import scratch_path

DEPTHS = (1, 2, 4, 8)
BIN_BITS = 12
# Suffixes a task may hold at once, about 30 bytes each while they are sorted.
GROUP_SUFFIXES = 4_000_000
# Texts, and their characters, that a task may hold at once when words are cut out.
BUCKET_TEXTS, BUCKET_CHARACTERS = 100_000, 64 << 20


def _bins(words: np.ndarray, depth: int, count: int) -> np.ndarray:
    """Bin of the ``depth``-word prefix of each of the first ``count`` suffixes."""
    return (run_fingerprints(words, depth)[:count] >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def prefix_counts(docs: DataFrame, length: int) -> tuple[np.ndarray, int, int]:
    """Number of suffixes by prefix length and bin, a table of fixed size, and of all texts and their characters."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last row has the texts and characters.
        totals = np.zeros((len(DEPTHS) + 1, 1 << BIN_BITS), np.int64)
        for batch in batches:
            totals[-1, 0] += len(batch)
            for text in batch["text"]:
                totals[-1, 1] += len(text or "")
                words = word_fingerprints(split_words(text))
                suffixes = len(words) - length + 1
                if suffixes > 0:
                    for level, depth in enumerate(DEPTHS):
                        totals[level] += np.bincount(_bins(words, depth, suffixes), minlength=1 << BIN_BITS)
        level, place = np.nonzero(totals)
        yield pd.DataFrame({"level": level, "bin": place, "suffixes": totals[level, place]})

    counts = np.zeros((len(DEPTHS) + 1, 1 << BIN_BITS), np.int64)
    parts = docs.select("text").mapInPandas(count, "level int, bin int, suffixes long")
    for level, place, suffixes in parts.groupBy("level", "bin").agg(F.sum("suffixes")).collect():
        counts[level, place] = suffixes
    return counts[:-1], int(counts[-1, 0]), int(counts[-1, 1])


def bucket_count(suffixes: int, texts: int, size: int, group_suffixes: int = GROUP_SUFFIXES) -> int:
    """Buckets of texts, each small enough for a task by its suffixes, a quarter of a group, its texts and their characters.

    An odd number spreads keys that are all even.
    """
    return max(suffixes // max(1, group_suffixes // 4), texts // BUCKET_TEXTS, size // BUCKET_CHARACTERS) + 1 | 1


def plan_groups(counts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """For each prefix length and bin, its first group and the number of its groups.

    No group (-1) means that the prefix is too common and the next length
    decides.  Bins of the longest prefixes that are still too large are
    spread over several groups by their whole fingerprint.
    """
    group = np.full(counts.shape, -1, np.int64)
    spread = np.ones(counts.shape, np.int64)
    current, filled = 0, 0
    for level, row in enumerate(counts):
        for place, suffixes in enumerate(row):
            if suffixes > limit:
                if level == len(counts) - 1:
                    spread[level, place] = -(-int(suffixes) // limit)
                    group[level, place] = current + 1
                    current, filled = current + int(spread[level, place]) + 1, 0
                continue
            if filled + suffixes > limit:
                current, filled = current + 1, 0
            group[level, place] = current
            filled += suffixes
    return group, spread


def _route(words: np.ndarray, prints: np.ndarray, plan: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Group of each suffix."""
    group, spread = plan
    found = np.full(len(prints), -1, np.int64)
    for level, depth in enumerate(DEPTHS):
        bins = _bins(words, depth, len(prints))
        here = group[level, bins]
        if spread[level].max() > 1:
            here = here + (prints % spread[level, bins].astype(np.uint64)).astype(np.int64)
        found = np.where(found < 0, here, found)
        if (found >= 0).all():
            break
    return found


def _later(prints: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which suffixes have an equal one at a smaller ``place``."""
    order = np.lexsort((place, prints))
    prints, place = prints[order], place[order]
    first = np.concatenate([[True], prints[1:] != prints[:-1]])
    earliest = place[np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]
    later = np.empty(len(order), bool)
    later[order] = place != earliest
    return later


def _pack(docs: np.ndarray, starts: np.ndarray) -> dict[str, bytes]:
    """Suffixes in order of their text: texts, suffixes in each, and word positions."""
    bounds = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
    narrow = np.uint16 if starts.max() < 1 << 16 else np.uint32
    return {"docs": docs[bounds].tobytes(), "starts": starts.astype(narrow).tobytes(),
            "sizes": np.diff(np.append(bounds, len(docs))).astype(np.uint32).tobytes()}


def _unpack(row) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.frombuffer(row.sizes, np.uint32)
    narrow = np.uint16 if len(row.starts) == 2 * int(sizes.sum()) else np.uint32
    return np.repeat(np.frombuffer(row.docs, np.int64), sizes), np.frombuffer(row.starts, narrow)


def repeat_starts(docs: DataFrame, length: int, plan: tuple[np.ndarray, np.ndarray], buckets: int) -> DataFrame:
    """``(bucket, docs, sizes, starts)``: where runs of ``length`` words begin that also begin earlier.

    ``docs`` has ``doc`` and ``text``.  Earlier means in a text with a smaller
    ``doc``, or before in the same text.  A row packs what one group found
    among the texts of one bucket, ``doc`` modulo ``buckets``.
    """
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, text in batch.sort_values("doc", kind="stable").itertuples(index=False):
                words = word_fingerprints(split_words(text))
                prints = run_fingerprints(words, length)
                if len(prints):
                    parts.append((np.full(len(prints), doc), np.arange(len(prints)), prints,
                                  _route(words, prints, plan)))
            if not parts:
                continue
            doc, start, prints, group = map(np.concatenate, zip(*parts))
            rank = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]]))
            known = _later(prints, rank << 32 | start)
            rows = []
            if known.any():  # nothing left to search for, so any group may pass these on
                rows.append(_pack(doc[known], start[known]) | {"group": int(group[len(group) // 2]), "prints": None})
            doc, start, prints, group = doc[~known], start[~known], prints[~known], group[~known]
            order = np.argsort(group, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                rows.append(_pack(doc[part], start[part])
                            | {"group": int(group[part[0]]), "prints": prints[part].tobytes()})
            yield pd.DataFrame(rows, columns=["group", "prints", "docs", "sizes", "starts"])

    def search(group: pd.DataFrame) -> pd.DataFrame:
        found, open_ = [], []
        for row in group.itertuples():
            (found if row.prints is None else open_).append((*_unpack(row), row.prints))
        if open_:
            doc, start = (np.concatenate([part[i] for part in open_]) for i in (0, 1))
            prints = np.concatenate([np.frombuffer(part[2], np.uint64) for part in open_])
            rank = np.unique(doc, return_inverse=True)[1]
            later = _later(prints, rank << 32 | start.astype(np.int64))
            found.append((doc[later], start[later], None))
        doc, start = (np.concatenate([part[i] for part in found]) for i in (0, 1))
        bucket = doc % buckets
        order = np.lexsort((start, doc, bucket))
        doc, start, bucket = doc[order], start[order], bucket[order]
        rows = [_pack(doc[part], start[part]) | {"bucket": int(bucket[part[0]])}
                for part in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(bucket)) + 1) if len(part)]
        return pd.DataFrame(rows, columns=["bucket", "docs", "sizes", "starts"])

    dealt = docs.select("doc", "text").where("doc is not null and text is not null").mapInPandas(
        deal, "group long, prints binary, docs binary, sizes binary, starts binary")
    return dealt.groupBy("group").applyInPandas(search, "bucket long, docs binary, sizes binary, starts binary")


def _cut(words: list[bytes], begins: np.ndarray, length: int) -> tuple[int, int, str]:
    """Number of ``words``, how many go, and the text of the others."""
    if not len(begins):
        return len(words), 0, b" ".join(words).decode()
    begins = np.unique(begins[begins + length <= len(words)]).astype(np.int64)
    edges = np.bincount(begins, minlength=len(words) + 1) - np.bincount(begins + length, minlength=len(words) + 1)
    kept = np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()


def _stored(table: DataFrame) -> DataFrame:
    """``table`` written to the shared folder and read again.

    What was shuffled for it is removed when it is written, before the texts
    are shuffled in their turn.
    """
    spark, setting = table.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, path = spark.conf.get(setting), scratch_path(table.sparkSession, "repeats")
    spark.conf.set(setting, "true")
    try:
        table.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(table.schema).parquet(path)


def drop_repeats(docs: DataFrame, length: int = 20, key: str = "doc_id", text: str = "text",
                 group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``docs``.

    Removes each word in a run of ``length`` words that also begins earlier:
    in a text with a smaller key, or before in the same text.  Runs are
    judged on the texts as they came.  ``kept`` has the other words, joined
    by one space.  Null texts count as empty.  Rows that repeat a key count
    as one text; rows without a key keep all words and don't count as earlier.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    counts, texts, size = prefix_counts(docs, length)
    buckets = bucket_count(int(counts[0].sum()), texts, size, group_suffixes)
    found = _stored(repeat_starts(docs, length, plan_groups(counts, group_suffixes), buckets))

    def cut(texts: pd.DataFrame, repeats: pd.DataFrame) -> pd.DataFrame:
        parts = [_unpack(row) for row in repeats.itertuples()] or [(np.empty(0, np.int64), np.empty(0, np.int64))]
        owner, begins = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
        order = np.argsort(owner, kind="stable")
        owner, begins = owner[order], begins[order]
        low, high = (np.searchsorted(owner, texts["doc"], side) for side in ("left", "right"))
        rows = [(doc, known, *_cut(split_words(value), begins[a:b] if known else begins[:0], length))
                for doc, known, value, a, b in zip(texts["doc"], texts["known"], texts["text"], low, high)]
        return pd.DataFrame(rows, columns=["doc", "known", "n_words", "n_removed", "kept"])

    # Keys stay whole numbers in pandas only without nulls.
    texts = docs.select(F.coalesce("doc", F.lit(0)).alias("doc"), F.col("doc").isNotNull().alias("known"), "text",
                        F.coalesce(F.pmod("doc", F.lit(buckets)), F.pmod(F.xxhash64("text"), F.lit(buckets))).alias("bucket"))
    result = texts.groupBy("bucket").cogroup(found.groupBy("bucket")).applyInPandas(
        cut, "doc long, known boolean, n_words long, n_removed long, kept string")
    return result.select(F.when(F.col("known"), F.col("doc")).alias("doc_id"), "n_words", "n_removed", "kept")
