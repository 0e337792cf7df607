"""Streaming: landed files to the bronze table, each file exactly once.

The file source lists the landing folder on every trigger and remembers in
its checkpoint which files it has taken, so a file is read once however often
the job is stopped and restarted; the Parquet file sink commits each batch
through its own log, so a replayed batch never lands twice.  Files must be
placed atomically (written elsewhere, then moved in), as the file source
expects.  Every row of a file carries the start time of the batch that read
it as its load time, so load times never go backwards between files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadcurve.functions.expressions import decoded_path
from loadcurve.sources.landing import bronze_from_lines

REGION_FILE_GLOB = "region_demand_*.json"
# A file is taken however old it is compared with the newest one seen, so that
# backfills and moves that keep file times are loaded.  Spark's default skips
# files more than a week older.
MAX_FILE_AGE = "36500d"


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                   file_glob: str = REGION_FILE_GLOB) -> DataFrame:
    """Lines of region files as they arrive under ``landing_dir``, as (path, line).

    Lines are split on newline only, so a trailing carriage return stays in
    the line as it is in the file.
    """
    reader = (spark.readStream.format("text")
              .option("lineSep", "\n")
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", MAX_FILE_AGE)
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir).select(decoded_path("_metadata.file_path").alias("path"),
                                           F.col("value").alias("line"))


def start_landing_to_bronze(spark: SparkSession, landing_dir: str, bronze_path: str,
                            checkpoint_path: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start appending newly landed files' records to the bronze folder."""
    rows = bronze_from_lines(landing_stream(spark, landing_dir, max_files_per_trigger),
                             ingested_at=F.current_timestamp())
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", bronze_path)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze rows committed by the stream (uncommitted files are ignored)."""
    return spark.read.parquet(bronze_path)
