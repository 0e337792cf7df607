import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadcurve.operators.ranking import rank_desc


@pytest.mark.parametrize("seed,buckets", [(1, 4), (2, 64), (3, 2)])
def test_rank_matches_window_rank(spark, seed, buckets):
    rng = random.Random(seed)
    pool = [rng.uniform(-5, 5) for _ in range(40)] + [None, float("nan"), 0.0, -0.0]
    rows = [(i, rng.random() < 0.1, rng.choice(pool)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g boolean, v double")
    got = dict(rank_desc(df, ["g"], "v", buckets=buckets).select("id", "rank").collect())
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = dict(df.select("id", F.rank().over(w).alias("r")).collect())
    assert got == want


def test_rank_without_group(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 3.0), (3, 1.0), (4, None)], "id long, v double")
    got = dict(rank_desc(df, [], "v").select("id", "rank").collect())
    assert got == {1: 1, 2: 1, 3: 3, 4: 4}
