"""Join of texts whose word shingles overlap, by signature trees.

1. Texts with equal shingle sets form a class, and go on as one.
2. Classes that agree on a band of minimum hashes belong to one family.
   There are enough bands that a pair at the threshold shares none with a
   chance below one in a billion.
3. Each family gets a signature tree, searched against itself; pairs that
   the bitmaps can't rule out are compared exactly.  A family too large for
   one task, such as a long chain of texts, is searched band by band: only
   texts that share a band key meet.  A single key with too many texts is cut
   into blocks, and each pair of blocks gets its own tree.

Only links that join two groups leave a task, so a group of copies costs one
link per copy and not one per pair.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from loadcurve.llm.components import connected_components, join_key_facts
from loadcurve.llm.signature_tree import SignatureTree
from loadcurve.llm.words import scramble, shingle_set
from loadcurve.session import materialize

MISS_CHANCE = 1e-9
BAND_ROWS = 4
# Shingles of a block, 8 bytes each, which bounds the memory of a task.
BLOCK_SHINGLES = 4_000_000


def band_count(percent: int) -> int:
    """Bands after which a pair at the threshold is missed with ``MISS_CHANCE`` at most."""
    same = (percent / 100) ** BAND_ROWS
    return math.ceil(math.log(MISS_CHANCE) / math.log1p(-same)) if same < 1 else 1


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of ``BAND_ROWS`` minimum hashes."""
    odd = scramble(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.min([np.multiply.outer(odd, part).min(axis=1)
                    for part in np.array_split(shingles, len(shingles) // 4096 + 1)], axis=0)
    keys = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, BAND_ROWS).T:
        keys = scramble(keys ^ column)
    return keys.view(np.int64)


def sketch(text: Column | str, length: int, percent: int) -> Column:
    """Number of distinct shingles, a digest of their set, and its band keys."""

    @F.pandas_udf("struct<n_shingles long, set_digest binary, bands array<long>>")
    def sketches(texts: pd.Series) -> pd.DataFrame:
        rows, bands = [], band_count(percent)
        for value in texts:
            shingles = shingle_set(value, length)
            rows.append((len(shingles), xxh3_128_digest(shingles), band_keys(shingles, bands))
                        if len(shingles) else (0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_digest", "bands"])

    return sketches(text)


def _families(classes: DataFrame, total: int) -> DataFrame:
    """``(node, component)``: classes joined by a chain of shared band keys, of which there are ``total`` at most."""
    rows = classes.select("doc", F.explode("bands").alias("band"))
    hubs = rows.groupBy("band").agg(F.min("doc").alias("hub"), F.count("*").alias("n")).where("n > 1")
    return connected_components(join_key_facts(rows, hubs, "band", total)
                                .select(F.col("doc").alias("node"), F.col("hub").alias("other")))


def _search_groups(classes: DataFrame, families: DataFrame) -> DataFrame:
    """``(doc, family, band, blocks)``: the groups that a class is searched in.

    That is its family, or each of its band keys if the family is too large
    for a task.  Keys with the same members count once.
    """
    members = (classes.join(families, F.col("doc") == F.col("node"))
               .select("doc", "n_shingles", "bands", F.col("component").alias("family")))
    # One row for each ``BLOCK_SHINGLES`` shingles at most, which is under a MB for each TB of text.
    large = F.broadcast(members.groupBy("family").agg(F.sum("n_shingles").alias("shingles"))
                        .where(F.col("shingles") > BLOCK_SHINGLES).select("family"))
    whole = members.join(large, "family", "left_anti").select(
        "doc", "family", F.lit(0).cast("long").alias("band"), F.lit(1).alias("blocks"))
    rows = members.join(large, "family").select("doc", "n_shingles", "family", F.explode("bands").alias("band"))
    keys = (rows.groupBy("family", "band")
            .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"),
                 F.min("doc").alias("first"), F.bit_xor(F.xxhash64("doc")).alias("digest"))
            .where("n > 1").groupBy("family", "n", "shingles", "first", "digest").agg(F.min("band").alias("band"))
            .select("family", "band", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    return whole.unionByName(rows.join(keys, ["family", "band"]).select("doc", "family", "band", "blocks"))


def _links(members: DataFrame, length: int, percent: int) -> DataFrame:
    """Links ``(node, other)`` that span each group of similar members.

    ``members`` has ``doc, text, family, band, blocks, block``.
    """
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (members.withColumn("partner", partner)
             .withColumn("low", F.least("block", "partner")).withColumn("high", F.greatest("block", "partner"))
             .select("family", "band", "low", "high", "block", "doc", "text"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(text, length) for text in group["text"]]
        # Similar sets mostly share their smallest token, so they end up under one node.
        order = sorted((i for i in range(len(sets)) if len(sets[i])), key=lambda i: (sets[i][0], len(sets[i])))
        docs = group["doc"].to_numpy()[order]
        side = group["block"].to_numpy()[order] if group["low"].iat[0] != group["high"].iat[0] else None
        labels = SignatureTree([sets[i] for i in order]).link(percent, docs, side)
        return pd.DataFrame({"node": docs, "other": labels})[docs != labels]

    return dealt.groupBy("family", "band", "low", "high").applyInPandas(link, "node long, other long")


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two texts are linked when their sets of ``length``-word shingles have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the
    smallest key that links reach.  A text with fewer words is one shingle.
    Texts without words, null texts included, are linked with nothing.  Rows
    without a key get no component and are linked with nothing.  ``key`` is
    an integer column; rows that repeat a key are each returned.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    sketches = materialize(docs.select("doc", sketch("text", length, percent).alias("s")).select("doc", "s.*"))
    usable = sketches.where("n_shingles > 0 and doc is not null")
    firsts = materialize(usable.groupBy("set_digest").agg(F.min("doc").alias("first_doc")))
    classes = (usable.join(firsts, (F.col("doc") == F.col("first_doc")) & (usable.set_digest == firsts.set_digest),
                           "left_semi").dropDuplicates(["doc", "set_digest"]))
    families = materialize(_families(classes, sketches.count() * band_count(percent)))
    groups = _search_groups(classes, families)
    members = docs.join(groups, "doc").withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
    components = connected_components(_links(members, length, percent))
    return (sketches.join(firsts, "set_digest", "left")
            .join(components, F.col("first_doc") == F.col("node"), "left")
            .select(F.col("doc").alias("doc_id"), "n_shingles",
                    F.coalesce("component", F.when(F.col("doc").isNotNull(), F.coalesce("first_doc", "doc")))
                    .alias("component_id")))
