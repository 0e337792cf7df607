import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from texts import ODD, SCHEMA, rows, sentence

from loadcurve.llm import pieces, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = ["".join(rng.choices(" ▁ab\n.é", k=rng.randint(1, 30))) for _ in range(300)]
    return ODD + odd + [sentence(rng, 200), sentence(rng, 20000)]


def test_ids_and_texts_match_the_library(spark, library, texts):
    model = pieces.read_model(spark, MODEL)
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    ids = docs.select("doc_id", pieces.encode("text", model).alias("ids"))
    got = {r.doc_id: (r.ids, r.back) for r in ids.withColumn("back", pieces.decode("ids", model)).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "") + [library.eos_id()]
        assert got[i] == (want, library.decode(want))


def test_model_is_read_from_a_store(spark):
    assert pieces.read_model(spark, f"file://{MODEL}") == pieces.read_model(spark, MODEL)


def test_counts_match_the_library(spark, library, texts):
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    counted = docs.select("doc_id", token_counts.count_tokens("text", pieces.read_model(spark, MODEL)).alias("n"))
    assert {r.doc_id: r.n for r in counted.collect()} == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    model = pieces.read_model(spark, MODEL)
    assert docs.select(pieces.encode("text", model)).count() == 0
    assert docs.select(F.sum(token_counts.count_tokens("text", model))).first()[0] is None
