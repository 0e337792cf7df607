import random
import re

from pyspark.sql import functions as F
from texts import ODD, SCHEMA, rows, sentence

from loadcurve.llm.decontamination import find_items


def shingles(text, length=5):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}


def words_of(text):
    return len([w for w in re.split(r"[\W_]+", text or "") if w])


def test_items_match_brute_force(spark):
    rng = random.Random(8)
    items = [sentence(rng, n) for n in (5, 6, 9, 17, 33, 40, 70, 1, 2, 3, 4)] + [None, "", "too short", "a " * 40]
    texts = list(ODD)
    for item in items[:11]:
        words = item.split()
        for lost in range(0, len(words), max(1, len(words) // 8)):
            part = words[lost // 2:len(words) - (lost - lost // 2)]
            texts.append(f"{sentence(rng, 200)}. {' '.join(part).upper()}! {sentence(rng, 900)}")
    docs = spark.createDataFrame(rows(texts), SCHEMA).withColumns({"item_id": F.lit(1), "hash": F.lit(2)})
    tests = spark.createDataFrame(list(enumerate(items)) + [(0, items[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.item_shingles, r.shared_shingles) for r in find_items(docs, tests).collect()}
    want = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            length = max(1, min(5, words_of(item)))
            shared, size = len(shingles(text, length) & shingles(item, length)), len(shingles(item, length))
            if size and 100 * shared >= 80 * size:
                want[i, j] = (size, shared)
    assert got == want and len({j for _, j in want}) >= 11


def test_repeated_rows_and_empty_tables(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, text), (None, text)], "item_id long, text string")
    assert [tuple(r) for r in find_items(docs, items).collect()] == [(1, 1, 3, 3)]
    assert find_items(docs.limit(0), items).count() == 0
    assert find_items(docs, items.limit(0)).count() == 0


def test_runs_without_python_workers(spark):
    docs = spark.createDataFrame(rows(["a b c d e f"]), SCHEMA)
    plan = find_items(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
