"""Streaming: keep the daily load table current as bronze rows arrive.

Each micro-batch of bronze rows is merged into a silver table (see
``plans.incremental``), which rewrites the months the batch touches and those
in which a moved median changes a flag.  The days of exactly these months are
worked out anew, and both tables switch to the new version at once.

A batch replayed after a restart gives the same tables, so nothing is lost or
counted twice.  No watermark is used: a late row for any day still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadcurve.operators.clean import DEMAND_SERIES, usable_readings
from loadcurve.operators.rollup import DAILY_COLUMNS, daily_rollup
from loadcurve.plans.incremental import merge_batch
from loadcurve.sources.parts import DEFAULT_BUCKETS, read_summary

DAILY = "daily"
DAILY_SCHEMA = ("region_code string, region_name string, day_utc date, avg_load_mw double, "
                "peak_load_mw double, hours_ok bigint")


def _daily(silver: DataFrame) -> DataFrame:
    return daily_rollup(usable_readings(silver)).select(*DAILY_COLUMNS)


def start_daily_rollup(bronze_stream: DataFrame, root: str, checkpoint_path: str,
                       series: str = DEMAND_SERIES, available_now: bool = True) -> StreamingQuery:
    """Start the stream keeping ``root``'s silver and daily tables current."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, root, batch, series, summaries={DAILY: _daily})

    writer = bronze_stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily table: one row per region, name and day with a usable hour."""
    return read_summary(spark, root, DAILY, DAILY_SCHEMA, "day_utc", DEFAULT_BUCKETS).select(*DAILY_COLUMNS)
