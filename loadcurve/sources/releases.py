"""Several tables published together, so that readers never mix two releases.

Each table of a release has a folder of its own.  One small stored table, the
index, says which folders make up the current release, and is replaced in one
catalog call once all of them are written.  Readers look into the index once
and then read that release's folders, whatever is published meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.sources import tables

INDEX_TABLE = "current_release"
INDEX_COMMENT = "Names and folders of the tables that were published together last"


def publish(spark: SparkSession, database: str, parts: dict[str, DataFrame], label: str) -> None:
    """Write the tables ``parts`` and make them the current release, all at once.

    If one of them fails, the last release stays current.  Folders of
    earlier releases are kept for those who still read them.
    """
    folders = [(label, name, tables.new_version(part, database, name)) for name, part in parts.items()]
    index = spark.createDataFrame(folders, "release string, table_name string, folder string")
    tables.replace_table(index.coalesce(1), database, INDEX_TABLE, INDEX_COMMENT)


def open_release(spark: SparkSession, database: str, views: bool = False) -> dict[str, DataFrame]:
    """The tables of the current release by name.

    With ``views``, they are also temporary views of the session, so that
    SQL queries over several of them agree until the release is opened again.
    """
    index = tables.read_table(spark, database, INDEX_TABLE).collect()
    release = {row.table_name: spark.read.parquet(row.folder) for row in index}
    for name, table in release.items() if views else ():
        table.createOrReplaceTempView(name)
    return release
