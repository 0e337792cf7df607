"""Streaming: the latest delivered reading per region and hour.

Each micro-batch is merged into a keyed table stored by region bucket and
month: the stored winner of an hour and the batch's rows are weighed by the
same delivery order, so a late or repeated row never replaces a later
delivery.  Only the months a batch touches are read and written.  The table
is the only state, so nothing else grows with the history, and no watermark
drops late rows.  A batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadcurve.operators.clean import DEMAND_SERIES, TYPED_COLUMNS, dedupe_latest, typed_readings
from loadcurve.session import store
from loadcurve.sources.parts import DEFAULT_BUCKETS, part_names, read_parts, replace_parts, stored_parts

READINGS_SCHEMA = ("region_code string, region_name string, hour_utc timestamp, demand_mwh double, "
                   "demand_raw string, units string, _source_file string, _ingested_at timestamp")


def _merge_into(path: str, series: str) -> Callable[[DataFrame, int], None]:
    def merge(batch: DataFrame, batch_id: int) -> None:
        incoming = store(dedupe_latest(typed_readings(batch, series)))
        touched = part_names(incoming, DEFAULT_BUCKETS)
        if not touched:
            return
        newest, folders = stored_parts(batch.sparkSession, path)
        latest = incoming
        if touched & folders.keys():
            stored = read_parts(batch.sparkSession, path, READINGS_SCHEMA, folders, touched)
            latest = dedupe_latest(stored.select(*TYPED_COLUMNS).unionByName(incoming))
        replace_parts(latest, path, DEFAULT_BUCKETS,
                      newest + 1, {part: folder for part, folder in folders.items() if part not in touched})
    return merge


def start_latest_readings(bronze_stream: DataFrame, table_path: str, checkpoint_path: str,
                          series: str = DEMAND_SERIES, available_now: bool = True,
                          query_name: str | None = None) -> StreamingQuery:
    """Start the stream from bronze rows to the keyed latest-readings table."""
    writer = (bronze_stream.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(_merge_into(table_path, series)))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed table: one row per region and hour."""
    folders = stored_parts(spark, table_path)[1]
    return read_parts(spark, table_path, READINGS_SCHEMA, folders, folders).select(*TYPED_COLUMNS)
