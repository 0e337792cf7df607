"""Stored layers: replace a table's rows, schema and comment; read it back.

Tables live in a Spark catalog database whose location is a folder on a
shared file system.  Each version of a table has a folder of its own, and the
catalog says which one counts.  A replacement writes its folder in full and
then changes the table's location in one catalog call, so whoever reads
meanwhile sees the old version or the new one, never a mix or no table.  That
is also what lets a stopped job resume at the first layer not yet written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the namespace if it is absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def qualified(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def _quoted(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def new_version(df: DataFrame, database: str, name: str) -> str:
    """Write ``df`` as a version of the table that nobody reads yet; return its folder."""
    ensure_database(df.sparkSession, database)
    root = df.sparkSession.catalog.getDatabase(database).locationUri
    folder = f"{root.rstrip('/')}/{name}/version-{os.urandom(8).hex()}"
    df.write.parquet(folder)
    return folder


def replace_table(df: DataFrame, database: str, name: str, comment: str | None = None) -> DataFrame:
    """Replace a table's rows, schema and comment; return a scan of it.

    A table can be replaced from a query that reads it.  The folders of earlier versions
    stay, so that readers who began with one can finish; remove them when
    no such reader is left.  Only a change of the columns takes two catalog
    calls, with no table in between.
    """
    spark = df.sparkSession
    folder = new_version(df, database, name)
    target = qualified(database, name)
    if table_exists(spark, database, name):
        columns = spark.read.parquet(folder).schema.simpleString()
        if spark.table(target).schema.simpleString() == columns:
            spark.sql(f"ALTER TABLE {target} SET LOCATION {_quoted(folder)}")
        else:
            spark.sql(f"DROP TABLE {target}")
    if not table_exists(spark, database, name):
        spark.sql(f"CREATE TABLE {target} USING parquet LOCATION {_quoted(folder)}")
    if comment != table_comment(spark, database, name):
        spark.sql(f"COMMENT ON TABLE {target} IS {_quoted(comment) if comment else 'NULL'}")
    return spark.table(target)


def table_exists(spark: SparkSession, database: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{name}")


def read_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(qualified(database, name))


def table_comment(spark: SparkSession, database: str, name: str) -> str | None:
    return spark.catalog.getTable(qualified(database, name)).description
