import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import ODD, SCHEMA, rows, sentence

from loadcurve.llm import repeats


def expected(texts, length):
    seen, result = set(), []
    for text in texts:
        words = (text or "").encode().split()
        drop = [False] * len(words)
        for i in range(len(words) - length + 1):
            run = tuple(words[i:i + length])
            if run in seen:
                drop[i:i + length] = [True] * length
            seen.add(run)
        kept = [word for word, gone in zip(words, drop) if not gone]
        result.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return result


@pytest.mark.parametrize("limit", [repeats.GROUP_SUFFIXES, 400])
def test_cuts_match_brute_force(spark, limit):
    rng = random.Random(4)
    passage, line = sentence(rng, 60), sentence(rng, 25)
    texts = ODD + ["the " * 90, line]
    for i in range(60):
        own = sentence(rng, rng.randint(0, 80))
        texts.append(f"{line}\n{own} {passage if i % 3 else ''} {own if i % 5 == 0 else ''}")
    docs = spark.createDataFrame(rows(texts), SCHEMA).withColumns({"starts": F.lit(1), "group": F.lit(2)}).repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in repeats.drop_repeats(docs, 20, group_suffixes=limit).collect()}
    assert got == dict(enumerate(expected(texts, 20)))


def test_repeated_keys_and_missing_keys_do_not_remove(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (5, text)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in repeats.drop_repeats(docs).collect())
    assert got == [("2", 0), ("2", 0), ("5", 30), ("None", 0)]
    assert repeats.drop_repeats(docs.limit(0)).count() == 0


def test_common_prefixes_are_split_further():
    counts = np.zeros((4, 8), np.int64)
    counts[0, :3], counts[1, 5], counts[2, 5], counts[3, 5] = (10, 200, 20), 150, 150, 150
    group, spread = repeats.plan_groups(counts, 100)
    assert group[0, 1] == group[1, 5] == group[2, 5] == -1
    assert group[0, 0] == group[0, 2] and group[3, 5] > group[0, 0] and spread[3, 5] == 2


def test_short_texts_spread_over_tasks(spark, monkeypatch):
    docs = spark.range(2000).selectExpr("id AS doc_id", "concat('only a few words ', id) AS text")
    _, texts, size = repeats.prefix_counts(docs.selectExpr("text"), 20)
    assert texts == 2000 and size == sum(len(f"only a few words {i}") for i in range(2000))
    assert repeats.bucket_count(0, 10**9, 10**10) > 9000 and repeats.bucket_count(0, 10, 10**12) > 9000
    monkeypatch.setattr(repeats, "BUCKET_TEXTS", 100)
    cut = repeats.drop_repeats(docs)
    assert cut.where("n_removed = 0 AND n_words = 5").count() == 2000
