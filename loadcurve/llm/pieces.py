"""SentencePiece encoding and decoding by a table of distinct chunks.

A chunk is a run of whitespace markers with the characters up to the next
marker, so mostly one marked word.  Where no piece of the vocabulary has a
marker after another character, merging can't cross the start of a chunk:
the ids of a text are the ids of its chunks in order.  Each task keeps a table from chunk to ids, segments
only chunks it has not met, and joins the ids back by position.

The model is read once and travels with the job, so executors need no file.
Null texts count as empty.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MARKER = "▁"
# A task's table is emptied beyond this many chunks, which bounds its memory.
TABLE_SIZE = 500_000
_CHUNK = re.compile(" +[^ ]*")


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file, from a local path or any store Spark reads."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def load_processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """A processor for ``model``; an error where chunks are not independent."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces):
        raise ValueError("a piece of this model crosses a whitespace marker")
    if processor.decode(processor.encode(" a  b ")) != " a  b ":
        raise ValueError("this model changes whitespace before it segments a text")
    return processor


def split_chunks(text: str) -> list[str]:
    """Chunks of ``text``, each without its first marker (which every chunk has)."""
    text = text.replace(MARKER, " ")
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [chunk[1:] for chunk in _CHUNK.findall(" " + text)]
    return text.split(" ") if text else []


class ChunkTable:
    """Ids of the distinct chunks met so far, each as the bytes of 32-bit integers."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        self.processor = processor
        self.marker = {"": np.int32(processor.piece_to_id(MARKER)).tobytes()}
        self.ids = dict(self.marker)

    def encode(self, text: str) -> np.ndarray:
        chunks = split_chunks(text)
        if new := list(set(chunks).difference(self.ids)):
            if len(self.ids) > TABLE_SIZE:
                self.ids, new = dict(self.marker), list(set(chunks) - {""})
            self.ids.update((chunk, array("i", ids).tobytes())
                            for chunk, ids in zip(new, self.processor.encode(new, num_threads=1)))
        return np.frombuffer(b"".join(map(self.ids.__getitem__, chunks)), np.int32)


@lru_cache(maxsize=1)
def _table(model: bytes) -> ChunkTable:
    """The table of this Python process, which outlives a task where workers are reused."""
    return ChunkTable(load_processor(model))


def encode(text: Column | str, model: bytes, end: bool = True) -> Column:
    """Ids of ``text`` as the library's ``encode`` gives them, then the end id if ``end``."""

    @F.pandas_udf("array<int>")
    def ids_of(texts: pd.Series) -> pd.Series:
        table = _table(model)
        last = np.array([table.processor.eos_id()] if end else [], np.int32)
        return pd.Series([np.concatenate([table.encode(text), last]) for text in texts.fillna("")],
                         dtype=object)

    return ids_of(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """The text of an array of ids, as the library's ``decode`` gives it; null ids: empty."""

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for rows in batches:
            yield pd.Series([processor.decode(row.tolist()) if row is not None and len(row) else ""
                             for row in rows], dtype=object)

    return text_of(ids)
