"""Small hand-made inputs for the tests.  All values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

BRONZE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (
    "period", "respondent", "respondent_name", "type", "type_name", "value", "value_units",
    "_rescued_data", "_source_file")] + [T.StructField("_ingested_at", T.TimestampType())])

T0 = dt.datetime(2026, 6, 15, 4, 0, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2026, 6, 16, 4, 0, tzinfo=dt.timezone.utc)


def reading(period, value, region="R1", name="Region One", series="D", loaded=T0,
            source="file:/landing/run_a/region_demand_R1.json", units="megawatthours"):
    return (period, region, name, series, "Demand", value, units, None, source, loaded)


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def dirty_day(spark):
    """One region on 2024-02-01 with duplicates, bad values and a gap."""
    rows = [
        reading("2024-02-01T00", "100"),
        reading("2024-02-01T01", "100"),
        reading("2024-02-01T01", "110", loaded=T1),
        reading("2024-02-01T02", "90"),
        reading("2024-02-01T03", None),
        reading("2024-02-01T04", "n/a"),
        reading("2024-02-01T05", "0"),
        reading("2024-02-01T06", "-5"),
        reading("2024-02-01T08", "300"),
        reading("2024-02-01T09", "301"),
        reading("2024-02-01T10", "20"),
        reading("2024-02-01T11", "19"),
        reading("2024-02-01T11", "999", series="DF"),
    ]
    return bronze(spark, rows)
