"""Erases the personal data of users who cancelled from the stored activity log.

The log is stored with one folder for each file it came in.  Only folders that hold a record of an
erased user are written again.  Spark writes the new files aside and swaps them in when all are
complete, so a run that fails leaves the old log, and one that succeeds leaves no copy of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import scratch_path
from starmart.sinks import datasets
from starmart.sources.tables import play_log
from starmart.specs import CANCEL_PAGE, raw_log_schema

#: Fields that tell who a record is about.
PERSONAL = ["userId", "firstName", "lastName", "gender", "location", "registration", "userAgent"]


def store_log(log: DataFrame, path: str) -> None:
    """Store the log with one folder for each of its files."""
    datasets.overwrite(log.select(raw_log_schema().names), path, ["src_file"])


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return datasets.read_dataset(spark, path, raw_log_schema()).select(raw_log_schema().names)


def erase_users(spark: SparkSession, path: str, users: DataFrame) -> list[str]:
    """Set the personal fields of all records with a ``userId`` of ``users`` to null; returns the
    names of the log files written again.  Ids are compared as exact text."""
    log = read_log(spark, path)
    users = users.select(F.col("userId").alias("erased")).dropna().distinct()
    # file names only: the driver lists the same files to read the log
    files = sorted(r.src_file for r in log.join(users, log.userId == users.erased, "left_semi")
                   .select("src_file").distinct().collect())
    if files:
        rows = log.where(F.col("src_file").isin(files)).join(users, log.userId == users.erased, "left").select(
            *[F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in log.columns])
        (rows.hint("rebalance", "src_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("src_file").parquet(path))
        spark.catalog.refreshByPath(path)
    return files


def cancelled_users(log: DataFrame) -> DataFrame:
    """The ids of users with a confirmed cancellation."""
    return log.where((F.col("page") == CANCEL_PAGE) & (F.col("userId") != "")).select("userId")


def erase_cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log, erase everybody who cancelled, and read it back."""
    path = scratch_path(spark, "erased-log")
    store_log(play_log(spark, data_dir), path)
    erase_users(spark, path, cancelled_users(read_log(spark, path)))
    if erase_users(spark, path, cancelled_users(read_log(spark, path))):
        raise RuntimeError("a second run must find nobody to erase")
    return read_log(spark, path)


ERASE_CANCELLED_USERS_SQL = """
WITH e AS (SELECT DISTINCT userId AS erased FROM play_log WHERE page = 'Cancellation Confirmation' AND userId <> '')
SELECT src_file, artist, auth, CASE WHEN erased IS NULL THEN firstName END AS firstName,
       CASE WHEN erased IS NULL THEN gender END AS gender, itemInSession,
       CASE WHEN erased IS NULL THEN lastName END AS lastName, length, level,
       CASE WHEN erased IS NULL THEN location END AS location, method, page,
       CASE WHEN erased IS NULL THEN registration END AS registration, sessionId, song, status, ts,
       CASE WHEN erased IS NULL THEN userAgent END AS userAgent, CASE WHEN erased IS NULL THEN userId END AS userId
FROM play_log LEFT JOIN e ON userId = erased
"""
