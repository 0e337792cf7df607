"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, tables_dir)``; the folder holds ``documents``
(doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label) as
Parquet.  Results have one row per document unless said otherwise, and derive short digests from what the operators
return, so that two runs can be compared without their texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm import (
    decontamination,
    hard_negatives,
    jaccard_join,
    outliers,
    personal_data,
    pieces,
    repeats,
    rule_ensemble,
    secret_scan,
    shards,
    text_statistics,
    token_counts,
    vectors,
    whitening,
)
from loadcurve.session import materialize, scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
# Texts are long, so fewer of them than usual go to a Python worker at a time.
TEXTS_PER_BATCH = 2000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def labelled(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """``(doc_id, label)`` without the fold that is held out, each id once."""
    return (labels.where(F.col(label).isNotNull() & (_fold(folds) != held_out))
            .groupBy("doc_id").agg(F.max(label).cast("int").alias(label)))


def _fold(folds: int) -> Column:
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % folds


def _digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def _written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def piece_model(spark: SparkSession) -> bytes:
    return pieces.read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text encoded to piece ids with an end id, and decoded again."""
    model = piece_model(spark)
    docs = _table(spark, tables_dir, "documents")
    ids = docs.select("doc_id", pieces.encode("text", model).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      _digest(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
                      _digest(pieces.decode("ids", model)).alias("decoded_sha256"))


def text_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of every text, and whether they exceed a context of ``limit``."""
    docs = _table(spark, tables_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts.count_tokens("text", piece_model(spark)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def byte_balanced_shards(spark: SparkSession, tables_dir: str, n_shards: int = 8) -> DataFrame:
    """Every document placed in a shard so that shards hold nearly equal bytes.

    The first map deals slots round; its second version moves the few slots
    that even out the bytes.  Both versions are stored in the scratch folder.
    """
    text = F.coalesce("text", F.lit(""))
    records = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    records = records.withColumn("virtual_slot", shards.slot_of("doc_id", "text_crc32"))
    path = scratch_path(spark, "slot-map")
    placed = shards.first_map(n_shards)
    shards.store_map(spark, placed, path, version=1)
    edited = shards.rebalanced(placed, shards.slot_sizes(records, "virtual_slot", "size"), n_shards)
    shards.store_map(spark, edited, path, version=2)
    result = shards.place(records, shards.read_map(spark, path, version=2), order=["doc_id", "text_crc32"])
    return result.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles have a Jaccard of 0.85 or more."""
    docs = _table(spark, tables_dir, "documents")
    # Words are compared without regard to the case of A to Z.
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return jaccard_join.similar_groups(
        docs.select("doc_id", F.translate("text", capitals, capitals.lower()).alias("text")), length=4, percent=85)


# Statistics that quality rules look at, with the spread that always counts as normal.  An extreme value of one
# alone exceeds ``REJECT_DISTANCE``, but for repeated runs, which the fixed rule rejects before that.
QUALITY_FEATURES = {"log_words": 1.0, "log_word_length": 0.15, "symbol_share": 0.05, "upper_share": 0.12,
                    "dup_line_share": 0.18, "repeat_share": 0.18}
REJECT_DISTANCE = 25.0
LEAST_GROUP = 100


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents kept by two fixed rules and by an outlier test of their statistics.

    The fixed rules reject texts under 50 words or with half their words in
    repeated runs.  The others are compared with the bulk of their language
    and source; sources with few documents are pooled by language.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    counts = materialize(text_statistics.with_word_counts(docs).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    share = text_statistics.share
    rows = counts.where("not base_failed").withColumns({
        "log_words": F.log1p("n_words"), "log_word_length": F.log(share("word_chars", "n_words")),
        "symbol_share": F.sqrt(share("n_symbols", "word_chars")), "upper_share": F.sqrt(share("n_upper", "word_chars")),
        "dup_line_share": F.sqrt(share("n_dup_lines", "n_lines")),
        "repeat_share": F.sqrt(share("n_repeat_words", "n_words"))})
    sizes = rows.groupBy(F.col("lang").alias("size_lang"), F.col("source").alias("size_source")).count()
    rows = (rows.join(sizes, F.col("lang").eqNullSafe(F.col("size_lang"))
                      & F.col("source").eqNullSafe(F.col("size_source")))
            .withColumn("group_key", F.struct("lang", F.when(F.col("count") >= LEAST_GROUP, F.col("source"))
                                              .alias("source"))))
    judged = outliers.robust_distance(rows.select("doc_id", "group_key", *QUALITY_FEATURES), QUALITY_FEATURES)
    far = judged.where(F.col("distance") > REJECT_DISTANCE).select("doc_id").distinct().withColumn("far", F.lit(True))
    return (counts.join(far, "doc_id", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("far").isNull()).alias("kept")))


CLASSIFIER_FEATURES = ["n_words", "word_length", "symbol_share", "upper_share", "exclaim_share", "digit_share",
                       "distinct_share", "dup_line_share", "repeat_share"]


def _classifier_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the columns that quality rules may compare."""
    share = text_statistics.share
    counts = text_statistics.with_word_counts(docs.select("doc_id", "text"))
    return counts.select(
        "doc_id", F.col("n_words").cast("double"), share("word_chars", "n_words").alias("word_length"),
        share("n_symbols", "word_chars").alias("symbol_share"), share("n_upper", "word_chars").alias("upper_share"),
        share("n_exclaims", "word_chars").alias("exclaim_share"), share("n_digits", "word_chars").alias("digit_share"),
        share("n_distinct_words", "n_words").alias("distinct_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"), share("n_repeat_words", "n_words").alias("repeat_share"))


def quality_scores(spark: SparkSession, tables_dir: str, sample: int = 4000) -> DataFrame:
    """Quality score of every document by a sparse ensemble of rules.

    The rules are fitted to at most ``sample`` labelled documents, chosen by
    the hash of their id from the two thirds that are not held out.
    """
    docs = _table(spark, tables_dir, "documents")
    chosen = (labelled(_table(spark, tables_dir, "labels"), "quality", folds=3, held_out=1)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # ``sample`` rows of two numbers at most.
    known = _classifier_statistics(docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text"))
    rows = known.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas()
    ensemble = rule_ensemble.fit_rules(rows[CLASSIFIER_FEATURES].to_numpy(float), rows["quality"].to_numpy(float),
                                       CLASSIFIER_FEATURES)
    scored = _classifier_statistics(docs).select("doc_id", (_fold(3) == 1).alias("held_out"),
                                                 ensemble.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents: one row per document and item it holds.

    An item is held when four fifths of its five-word shingles occur in the
    document.  Documents without an item have no row.
    """
    return decontamination.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 20-word runs that also begin earlier in the corpus."""
    cut = repeats.drop_repeats(_table(spark, tables_dir, "documents"), length=20)
    return cut.select("doc_id", "n_words", "n_removed", _digest(F.col("kept")).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the fixed formats and all spans."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data.personal_spans("text").alias("found"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    fixed = of(*personal_data.FIXED_KINDS)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.FIXED_KINDS]
    return found.select("doc_id", *counts, _digest(_written(fixed)).alias("base_sha256"),
                        _written(F.col("found")).alias("spans"))


def mined_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three hard negatives for each of the five closest positives of every anchor.

    Each fiftieth row is an anchor.  One label in seven is moved on by one, so
    that some rows near an anchor carry another label than its own.
    """
    rows = _table(spark, tables_dir, "embeddings").where("label is not null").select("vec_id", "embedding", "label")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.usable_vectors(rows, "embedding").select(
        F.col("vec_id").alias("id"), label.alias("label"), vectors.scaled("embedding", 256).alias("vector"),
        (F.col("vec_id") % 50 == 0).alias("anchor")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row for each component.

    ``deviation`` is null where it exceeds a long.
    """
    rows = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    rows = vectors.usable_vectors(rows, "embedding").select(
        "vec_id", vectors.scaled("embedding", 64, offset=1_000_000).alias("x"))
    parts = whitening.whiten(rows, "x", components=32).select(
        "vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "explained", "identity_error",
        F.posexplode("whitened").alias("place", "whitened"))
    return parts.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
                        F.col("explained")[F.col("place")].alias("explained"), "identity_error")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the fixed formats and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.FIXED_KINDS]
    return found.select("doc_id", *counts, _digest(_written(of(*secret_scan.FIXED_KINDS))).alias("base_sha256"),
                        _written(F.col("secrets")).alias("spans"))
