"""Readers for the landed tables (one Parquet dataset per table in a folder)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "claim_files",
    "claim_rows",
    "arrival_events",
    "validation_requests",
    "job_events",
    "log_lines",
    "metric_points",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """A stored folder, or an empty frame of `schema` when nothing was written
    there yet. Any other failure to read it is raised."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
