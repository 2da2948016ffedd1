"""Readers for the tables a data folder holds, one Parquet file or folder each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vacc_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded feed records: lineage columns plus the 34 fields as strings."""
    return read(spark, data_dir, "vacc_raw")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files as text lines: file_name, folder, line_no, line, line_end."""
    return read(spark, data_dir, "feed_lines")


def file_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """File-transfer event log: log_file and one JSON object per line."""
    return read(spark, data_dir, "file_log")


def supplier_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register of supplying organisations: org_code, supplier_name, region."""
    return read(spark, data_dir, "supplier_orgs")


def dose_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum days before a dose: indication_code, dose_number, min_interval_days."""
    return read(spark, data_dir, "dose_intervals")
