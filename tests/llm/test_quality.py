import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from texts import ODD, SCHEMA, rows, sentence

from loadcurve.llm import queries
from loadcurve.llm.outliers import robust_distance
from loadcurve.llm.rule_ensemble import fit_rules
from loadcurve.llm.text_statistics import with_word_counts


def test_counts_match_plain_python(spark):
    rng = random.Random(2)
    texts = ODD + ["A b c A b c a", "x\ny\nx\n\n \nx", "# | $5 &amp; <b>*%", "HI! Ünd 42"] + [
        " ".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(50)] + [sentence(rng, 30000)]
    docs = spark.createDataFrame(rows(texts), SCHEMA).withColumns({"run": F.lit(1), "place": F.lit(2)})
    for row in with_word_counts(docs).collect():
        text = texts[row.doc_id] or ""
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.encode().split()]
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_lines, row.n_dup_lines, row.n_distinct_words,
                row.n_repeat_words, row.n_exclaims, row.n_digits) == (
            len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(set(words)), len(covered), text.count("!"),
            len(re.findall("[0-9]", text)))


def test_far_rows_stand_out_though_they_are_many(spark):
    rng = np.random.default_rng(3)
    bulk = rng.multivariate_normal([0, 0, 0], [[1, .9, 0], [.9, 1, 0], [0, 0, 4]], 900)
    far = rng.normal([6, -6, 0], 0.3, (150, 3))
    table = [("a", *map(float, x), i >= 900) for i, x in enumerate(np.concatenate([bulk, far]))]
    table += [(None, 1.0, 1.0, 1.0, False)] * 5
    docs = spark.createDataFrame(table, "group_key string, x double, y double, z double, odd boolean")
    got = robust_distance(docs, dict.fromkeys("xyz", 0.01)).collect()
    assert len(got) == len(table)
    assert min(r.distance for r in got if r.odd) > 100
    assert np.mean([r.distance > 20 for r in got if r.group_key and not r.odd]) < 0.01
    assert all(r.distance == 0 for r in got if r.group_key is None)
    assert robust_distance(docs.limit(0), {"x": 0.1}).count() == 0


def test_rules_score_rows_not_seen(spark):
    rng = np.random.default_rng(4)
    x = rng.random((3000, 4))
    y = ((x[:, 0] > 0.7) | ((x[:, 1] < 0.3) & (x[:, 2] > 0.5))).astype(float)
    ensemble = fit_rules(x[:2000], y[:2000], list("abcd"))
    table = spark.createDataFrame([tuple(map(float, row)) for row in np.column_stack([x, y])[2000:]],
                                  "a double, b double, c double, d double, y double")
    right = table.select(((ensemble.score() >= 0.5).cast("int") == F.col("y")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.97
    assert not fit_rules(x[:0], y[:0], list("abcd")).weights
    assert not fit_rules(x, np.ones(3000), list("abcd")).weights


def test_one_extreme_statistic_rejects_a_text(spark, tmp_path):
    rng = random.Random(11)
    lines = [sentence(rng, 1) for _ in range(14)]
    planted = {"length": sentence(rng, 60_000), "long words": " ".join("x" * 40 + str(i) for i in range(90)),
               "symbols": sentence(rng, 150).replace("a", "#").replace("b", "|"), "capitals": sentence(rng, 150).upper(),
               "lines": "\n".join(rng.choices(lines, k=260)), "runs": "again and " * 40 + sentence(rng, 30), "short": sentence(rng, 49)}
    texts = [sentence(rng, rng.randint(60, 400)) for _ in range(300)] + list(planted.values())
    spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in enumerate(texts)], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.quality_rules(spark, str(tmp_path)).collect()}
    assert sum(found[i].kept for i in range(300)) >= 297
    for i, text in enumerate(texts):
        r = found[i]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert [name for i, name in enumerate(planted) if found[300 + i].kept] == []
    assert [name for i, name in enumerate(planted) if found[300 + i].base_failed] == ["runs", "short"]
