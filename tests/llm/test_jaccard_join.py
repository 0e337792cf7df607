import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import ODD, SCHEMA, rows, sentence

from loadcurve.llm import jaccard_join
from loadcurve.llm.components import connected_components
from loadcurve.llm.signature_tree import SignatureTree, similar


def components(size, linked):
    """Smallest reachable number of each of ``size`` nodes, by brute force."""
    label = list(range(size))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def changed_copies(rng, words, copies, edits):
    base = sentence(rng, words).split()
    for _ in range(copies):
        copy = list(base)
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(words)] = "new" + str(rng.randrange(10 ** 6))
        yield " ".join(copy)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    near = [text for words, edits in ((60, 3), (300, 12), (1500, 70)) for text in changed_copies(rng, words, 40, edits)]
    return ODD + near + near[:10] + [sentence(rng, rng.randint(1, 80)) for _ in range(60)]


def shingles(text, length):
    words = (text or "").encode().split()
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


@pytest.mark.parametrize("block", [jaccard_join.BLOCK_SHINGLES, 3000])
def test_groups_match_brute_force(spark, texts, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    docs = spark.createDataFrame(rows(texts), SCHEMA).withColumns(
        {"component": F.lit(1), "bands": F.lit(2), "node": F.lit(3), "doc": F.lit(4)})
    sets = [shingles(text, 4) for text in texts]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
              and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in jaccard_join.similar_groups(docs, length=4, percent=85).collect()}
    want = components(len(texts), linked)
    assert got == {i: (len(sets[i]), want[i]) for i in range(len(texts))}


def test_repeated_rows_missing_keys_and_empty_table(spark):
    same = "a b c d e f"
    docs = spark.createDataFrame([(3, same), (3, same), (None, same), (7, same), (9, None)], "doc_id long, text string")
    got = Counter(map(tuple, jaccard_join.similar_groups(docs).collect()))
    assert got == Counter({(3, 2, 3): 2, (7, 2, 3): 1, (9, 0, 9): 1, (None, 2, None): 1})
    assert jaccard_join.similar_groups(docs.limit(0)).count() == 0


def test_chained_family_is_searched_key_by_key(spark, monkeypatch):
    # Each text shares nine tenths of its words with the next, and nothing with those further on.
    words = [f"w{i}" for i in range(4200)]
    docs = spark.createDataFrame([(i, " ".join(words[10 * i:10 * i + 200])) for i in range(400)], "doc_id long, text string")
    sketches = docs.select(F.col("doc_id").alias("doc"), jaccard_join.sketch("text", 4, 85).alias("s")).select("doc", "s.*")
    families = spark.createDataFrame([(i, 0) for i in range(400)], "node long, component long")
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 197 * 20)
    groups = jaccard_join._search_groups(sketches, families)
    most = groups.groupBy("doc").count().agg(F.max("count")).first()[0]
    assert most <= jaccard_join.band_count(85)
    assert groups.agg(F.max("blocks")).first()[0] <= 2
    got = jaccard_join.similar_groups(docs, length=4, percent=85).select("component_id").distinct().count()
    assert got == 1  # neighbours share 187 of 207 shingles


def test_tree_finds_every_link():
    rng = np.random.default_rng(2)
    base = [rng.integers(0, 2 ** 63, 200, dtype=np.uint64) for _ in range(5)]
    sets = [np.unique(np.concatenate([rng.choice(base[i % 5], 190, replace=False),
                                      rng.integers(0, 2 ** 63, rng.integers(0, 15), dtype=np.uint64)])) for i in range(90)]
    linked = [(i, j) for i in range(90) for j in range(i) if similar(sets[i], sets[j], 85)]
    assert linked
    assert SignatureTree(sets).link(85, np.arange(90)).tolist() == components(90, linked)


def test_components_of_paths_stars_and_loops(spark):
    path = [(i, i + 1) for i in range(100, 130)]
    edges = path + [(5, 1), (5, 9), (9, 9), (5, 1), (None, 4)]
    got = connected_components(spark.createDataFrame(edges, "node long, other long")).collect()
    assert {r.node: r.component for r in got} == {**{i: 100 for i in range(100, 131)}, 1: 1, 5: 1, 9: 1}
    assert len(got) == 34


def test_components_around_common_nodes(spark):
    # 0 and 7 have far more than a thousandth of the edges each.
    edges = [(0, i) for i in range(100, 2000)] + [(i, 7) for i in range(3000, 4500)] + [(50, 51)]
    got = connected_components(spark.createDataFrame(edges, "node long, other long")).collect()
    assert Counter(r.component for r in got) == {0: 1901, 7: 1501, 50: 2}
