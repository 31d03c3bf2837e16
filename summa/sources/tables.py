"""Reading the stored tables a job works on.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``.  Jobs read only the columns they use so that the
scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, optionally projecting ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
