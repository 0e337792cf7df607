import random

import numpy as np
from pyspark.sql import functions as F
from texts import  rows, sentence

import corpus_pipeline


def corpus(seed, size):
    """Made-up texts, of which those with an invented insult count as toxic."""
    rng = random.Random(seed)
    texts, labels = [], []
    for _ in range(size):
        words = sentence(rng, rng.randint(5, 300)).split()
        toxic = rng.random() < 0.2
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zorgle", "quixo", "vrumped"]) + rng.choice(["", "s", "ing"]))
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, labels


def test_most_toxic_texts_are_dropped_in_every_language(spark, data_root):
    tables = str(data_root / "sf0.1")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    known = spark.read.parquet(f"{tables}/labels.parquet").where(unseen).select("doc_id", "toxic")
    judged = docs.select("doc_id", "text", "lang").join(known, "doc_id")
    kept = corpus_pipeline.drop_toxic(spark, judged, tables)
    before, after = ({(r.lang, r.toxic): r["count"] for r in table.groupBy("lang", "toxic").count().collect()}
                     for table in (judged, kept))
    for lang in ("de", "en", "es", "fr"):
        assert after.get((lang, 1), 0) <= 0.3 * before[lang, 1]
        assert after[lang, 0] >= 0.9 * before[lang, 0]
