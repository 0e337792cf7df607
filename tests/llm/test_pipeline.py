import os
import random

import sentencepiece
from pyspark.sql import functions as F
from texts import ODD, SCHEMA, rows, sentence

import corpus_pipeline


def test_each_stage_takes_effect_and_keeps_clean_texts(spark, workdir):
    rng = random.Random(6)
    clean = [sentence(rng, rng.randint(30, 120)) for _ in range(400)]
    # Made-up insults and a made-up address.
    toxic = [f"{sentence(rng, 40)} zorgle {sentence(rng, 20)} vrumped zorgle {sentence(rng, 9)}" for _ in range(80)]
    item = sentence(rng, 30)
    special = [clean[0], f"{clean[1]} more", f"{sentence(rng, 50)} {item} {sentence(rng, 50)}",
               f"{sentence(rng, 50)} a.b@mail.example.com"]
    texts = clean + toxic + special + ODD
    leak, private = len(clean) + len(toxic) + 2, len(clean) + len(toxic) + 3
    spark.createDataFrame(rows(texts), SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    spark.range(300, 480).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"),
                                 (F.col("id") >= 400).cast("int").alias("toxic")).write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    got = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, workdir).collect()}
    assert set(range(400)) <= set(got)
    assert not set(got) & set(range(400, 480))
    assert not set(got) & {480, 481, leak}
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert library.decode(got[private]) == texts[private].replace("a.b@mail.example.com", "[email]")
    assert set(range(private + 1, len(texts))) <= set(got)


def test_empty_tables(spark, workdir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
