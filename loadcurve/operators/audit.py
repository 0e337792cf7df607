"""Checks on the bronze layer: what landed per region and what was rescued."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.functions.jsonline import KIND_OBJECT, decode_json_line

MALFORMED_FIELD = "<malformed>"


def landing_profile(bronze: DataFrame) -> DataFrame:
    """Rows landed per region code with the least and greatest period text,
    over all series types (NULL codes form one group)."""
    return (bronze.groupBy(F.col("respondent").alias("region"))
            .agg(F.count(F.lit(1)).alias("rows_landed"),
                 F.min("period").alias("first_hour_utc"),
                 F.max("period").alias("last_hour_utc"))
            .orderBy(F.col("region").asc_nulls_first()))


def rescue_audit(bronze: DataFrame) -> DataFrame:
    """One row: all rows, rescued rows, distinct source files.  Zero rescued
    rows means the schema held."""
    return bronze.agg(F.count(F.lit(1)).alias("rows_total"),
                      F.count_if(F.col("_rescued_data").isNotNull()).alias("rows_rescued"),
                      F.count_distinct("_source_file").alias("source_files"))


def rescued_sample(bronze: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rescued rows by source file and rescue text."""
    return (bronze.where(F.col("_rescued_data").isNotNull())
            .select("_source_file", "_rescued_data")
            .orderBy("_source_file", "_rescued_data")
            .limit(n))


def rescued_fields_by_file(bronze: DataFrame) -> DataFrame:
    """Rescued rows per source file and top-level rescued key; a rescued
    malformed line counts under ``<malformed>``.

    The rescue text is decoded strictly (one JSON object, nothing after it),
    and only rescued rows reach the decoder.
    """
    rescued = bronze.where(F.col("_rescued_data").isNotNull()).select(
        "_source_file", decode_json_line("_rescued_data").alias("_d"))
    keys = F.transform(F.col("_d.fields"), lambda f: f["field"])
    fields = F.when(F.col("_d.kind") == F.lit(KIND_OBJECT), keys).otherwise(
        F.array(F.lit(MALFORMED_FIELD)))
    return (rescued.select("_source_file", F.explode(F.array_distinct(fields)).alias("field"))
            .groupBy("_source_file", "field").agg(F.count(F.lit(1)).alias("rows")))
