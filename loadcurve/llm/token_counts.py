"""Token counts of a byte-pair vocabulary without producing token ids.

Each distinct chunk of text is merged once per task.  Its characters form a
linked list and its adjacent pairs a heap by rank; the lowest-ranked pair
that still exists is merged until none is left.  The number of tokens is the
number of symbols at the start less the number of merges.  A character that
is not in the vocabulary counts as one symbol for each of its UTF-8 bytes.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from loadcurve.llm.pieces import MARKER, TABLE_SIZE, load_processor, split_chunks


def merge_ranks(processor: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Rank of every piece that text can turn into, the first merge lowest."""
    return {processor.id_to_piece(i): int(-processor.get_score(i))
            for i in range(processor.get_piece_size())
            if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))}


def count_symbols(chunk: str, ranks: dict[str, int]) -> int:
    """Number of tokens that ``chunk``, with its markers written out, ends up as.

    A heap entry is a rank and the place of the pair's left symbol in one
    integer, so equal ranks merge from the left.
    """
    size = total = len(chunk)
    for char in chunk:
        if char not in ranks:
            total += len(char.encode()) - 1
    rank_of = ranks.get
    symbols = [*chunk, ""]  # the last one stands for the end and never merges
    after = list(range(1, size + 2))
    before = list(range(-1, size))
    heap = [rank << 32 | left for left in range(size - 1)
            if (rank := rank_of(chunk[left:left + 2])) is not None]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        left = entry & 0xFFFFFFFF
        right = after[left]
        pair = symbols[left] + symbols[right]
        if not symbols[left] or right == size or rank_of(pair) != entry >> 32:
            continue  # one of the two symbols has been merged since
        symbols[left], symbols[right] = pair, ""
        total -= 1
        follower = after[left] = after[right]
        before[follower] = left
        if follower < size and (rank := rank_of(pair + symbols[follower])) is not None:
            heappush(heap, rank << 32 | left)
        leader = before[left]
        if leader >= 0 and (rank := rank_of(symbols[leader] + pair)) is not None:
            heappush(heap, rank << 32 | leader)
    return total


class CountTable(dict):
    """Counts of the distinct chunks met so far."""

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, chunk: str) -> int:
        if len(self) > TABLE_SIZE:
            self.clear()
        self[chunk] = count = count_symbols(MARKER + chunk.replace(" ", MARKER), self.ranks)
        return count

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, split_chunks(text)))


@lru_cache(maxsize=1)
def _table(model: bytes) -> CountTable:
    """The table of this Python process, which outlives a task where workers are reused."""
    return CountTable(merge_ranks(load_processor(model)))


def count_tokens(text: Column | str, model: bytes) -> Column:
    """Number of tokens of ``text`` without begin or end tokens; null texts count as empty."""

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(_table(model).count).astype("int64")

    return counts(text)
