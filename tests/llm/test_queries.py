import pytest
from pyspark.sql import functions as F
from texts import ODD, SCHEMA, rows

from loadcurve.llm import queries


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Odd texts with columns whose names clash with those of the operators, and no texts at all."""
    found = []
    for texts in (ODD * 3, []):
        folder = str(tmp_path_factory.mktemp("tables"))
        docs = spark.createDataFrame(rows(texts), SCHEMA).withColumns(
            {name: F.lit(1) for name in ("shard", "slot", "score", "bucket", "group_key", "distance", "toxic", "hash")})
        docs.write.parquet(f"{folder}/documents.parquet")
        labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), F.lit(None).cast("int").alias("toxic"))
        labels.write.parquet(f"{folder}/labels.parquet")
        docs.select(F.col("doc_id").alias("item_id"), "text").write.parquet(f"{folder}/benchmark.parquet")
        found.append(folder)
    return found


def test_leaks_of_odd_and_empty_tables(spark, folders):
    full, empty = folders
    assert {r.doc_id for r in queries.benchmark_leaks(spark, full).collect()} >= {ODD.index("rep " * 300)}
    assert queries.benchmark_leaks(spark, empty).count() == 0
