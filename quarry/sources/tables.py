"""Reading and replacing tables: Parquet folders and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Parquet table of a table folder; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_catalog_table(spark: SparkSession, database: str | None, name: str) -> DataFrame:
    """Scan a catalog table, optionally qualified by its database."""
    return spark.table(f"{database}.{name}" if database else name)


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace the rows of catalog table ``name``; the table is created on first use.

    An existing table keeps its definition and receives the rows by position, as an
    ``INSERT OVERWRITE`` does.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        df.write.insertInto(name, overwrite=True)
    else:
        df.write.mode("overwrite").saveAsTable(name)


def refine_table(spark: SparkSession, name: str, keep: DataFrame, on: str | list[str], staging: str) -> None:
    """Rewrite table ``name`` in place, keeping only rows that match ``keep`` on ``on``.

    Spark refuses to overwrite a table it is reading, so the kept rows first go to the durable
    staging table ``staging``, which then replaces the original.
    """
    table = spark.table(name)
    kept = table.join(keep, on, "left_semi").select(*table.columns)
    kept.write.mode("overwrite").saveAsTable(staging)
    overwrite_table(spark.table(staging), name)
