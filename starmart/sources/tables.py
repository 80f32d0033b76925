"""Parquet tables of a data folder, addressed by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAY_LOG = "play_log"
LOG_LINES = "log_lines"
SONG_CATALOG = "song_catalog"
SONG_FILES = "song_files"
LOG_JSON_PATHS = "log_json_paths"
FILE_ARRIVALS = "file_arrivals"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAY_LOG)


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SONG_CATALOG)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_LINES)


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SONG_FILES)


def log_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_JSON_PATHS)


def file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILE_ARRIVALS)
