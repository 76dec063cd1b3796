"""Readers for the source tables, always with their fixed schemas.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a directory of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its fixed schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(*schema.fieldNames())


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the session has cores.

    Validating JSON is CPU-bound; a small table stored as one row group would
    otherwise be parsed by one task.  A large table already arrives in many
    splits and is returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_events")


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_ledger")


def run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_requests")


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_log")


def quarantine_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quarantine_events")


def outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "outbox")


def event_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_contracts")


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "events")
