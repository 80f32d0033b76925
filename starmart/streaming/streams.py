"""File streams of the log, and the per-file watermark of late records.

The log arrives as JSON-lines files below a landing folder (``log_data/YYYY/MM/*.json``);
raw log lines arrive the same way as text.  Each stream keeps the file's path relative to
the landing folder as ``src_file``.  Schemas are fixed, so nothing is inferred at run time.

A record is late when its ``ts`` is below the watermark in force for its file: the largest
``ts`` of all earlier files (in name order) minus an allowed delay.  Spark's built-in
watermark drops late rows by their window end, so the rule is applied explicitly: the
largest ``ts`` seen so far is kept per micro-batch in a small progress table, and within a
micro-batch the files are ordered by name with one row each, a table bounded by the number
of files in the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sinks import datasets
from starmart.sources.files import relative_path
from starmart.specs import RAW_SONG_TYPES, raw_log_schema, schema_of

#: Folders are listed whole; a pattern for the files themselves would cost a task for each of them.
LOG_FOLDERS, LOG_FILES = "log_data/*/*", "*.json"
DAY_MS = 86_400_000
#: Files that wait are taken in about so many batches at most, however many there are.
MOST_BATCHES = 12
_STATE = "spark.sql.streaming.stateStore"
#: Partitions of a large state, or as many as there are cores.  Each costs time in every batch, however small.
STATE_PARTS = 16
#: Keeps state in RocksDB, where a batch costs as much as it changes; Spark's default copies the whole state.
LARGE_STATE = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


def files_per_batch(spark: SparkSession, landing: str, least: int) -> int:
    """How many log files a batch takes: ``least``, or more if very many have landed.

    A batch also reads what has grown with the log, such as the catalogue or the stored users, and has fixed
    costs.  In batches of one size, a log twice as long would therefore take up to four times the work."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(f"{landing.rstrip('/')}/{LOG_FOLDERS}/{LOG_FILES}")
    landed = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(jpath)
    return max(least, ceil(len(landed or ()) / MOST_BATCHES))


def log_file_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """The log as a stream of JSON-lines files, with ``src_file`` and the 18 raw fields."""
    df = (spark.readStream.schema(raw_log_schema(with_src_file=False))
          .option("maxFilesPerTrigger", files_per_trigger).option("pathGlobFilter", LOG_FILES)
          .json(f"{landing.rstrip('/')}/{LOG_FOLDERS}"))
    return df.select(relative_path(spark, landing).alias("src_file"), *df.columns)


def song_file_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1000) -> DataFrame:
    """The catalogue as a stream of JSON files below ``song_data``, with its ten raw fields."""
    return (spark.readStream.schema(schema_of(RAW_SONG_TYPES)).option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
            .json(f"{landing.rstrip('/')}/song_data"))


def line_file_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw log files as a stream of lines (``src_file``, ``line``); lines end at ``\\n``."""
    df = (spark.readStream.option("maxFilesPerTrigger", files_per_trigger).option("pathGlobFilter", LOG_FILES)
          .option("lineSep", "\n").text(f"{landing.rstrip('/')}/{LOG_FOLDERS}"))
    return df.select(relative_path(spark, landing).alias("src_file"), F.col("value").alias("line"))


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id; a replayed batch replaces its own."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def prior_max(spark: SparkSession, progress: str, batch_id: int):
    """The largest ts of all batches before ``batch_id`` (None before any)."""
    if not datasets.exists(spark, progress):
        return None
    return (datasets.read_dataset(spark, progress).where(F.col("batch_id") < batch_id)
            .agg(F.max("max_ts")).first()[0])


def earlier_max(spark: SparkSession, batch: DataFrame, batch_id: int, progress: str) -> DataFrame:
    """(src_file, earlier_ts) for each file of a micro-batch: the largest ts of all files before
    it, null if there is none; records the largest ``ts`` seen so far in ``progress``."""
    prior = prior_max(spark, progress, batch_id)
    per_file = batch.groupBy("src_file").agg(F.max("ts").alias("file_max"))
    before = Window.orderBy("src_file").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max("file_max").over(before)
    if prior is not None:
        seen = F.greatest(seen, F.lit(prior))
    top = per_file.agg(F.max("file_max")).first()[0]
    values = [v for v in (prior, top) if v is not None]
    spark.createDataFrame([(max(values) if values else None,)], "max_ts bigint").write.mode(
        "overwrite").parquet(batch_path(progress, batch_id))
    return per_file.select("src_file", seen.alias("earlier_ts"))


def on_time(spark: SparkSession, batch: DataFrame, batch_id: int, progress: str,
            delay_ms: int) -> DataFrame:
    """The rows of a micro-batch with a ``ts`` at or above their file's watermark; rows with a
    null ``ts`` are dropped."""
    marks = earlier_max(spark, batch, batch_id, progress)
    # one row per file of this micro-batch: bounded by the files per batch
    return batch.join(F.broadcast(marks), "src_file").where(F.col("ts").isNotNull() & (
        F.col("earlier_ts").isNull() | (F.col("ts") >= F.col("earlier_ts") - delay_ms))).drop("earlier_ts")


class OpenState:
    """What later rows can still change, such as open sessions, carried from batch to batch.

    Each batch merges its rows into the entries left open by the batch before.  Entries that no later
    row can reach are written to ``closed`` once, as ``finish`` makes them, and leave the state, so the
    work of a batch depends on what is open, not on history.  A repeated batch starts from the same
    state and replaces its own output."""

    def __init__(self, spark: SparkSession, job: str, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.open, self.closed = spark, f"{job.rstrip('/')}/open", f"{job.rstrip('/')}/closed"
        self.finish = finish
        self.made: list[int] = []

    def merge(self, batch_id: int, rows: DataFrame, merge: Callable[[DataFrame], DataFrame],
              is_open: Column) -> None:
        """Merge a batch's entries into the open ones; ``is_open`` tells which may still change."""
        before = batch_path(self.open, batch_id - 1)
        if batch_id and datasets.exists(self.spark, before):
            rows = self.spark.read.schema(rows.schema).parquet(before).unionByName(rows)
        merged = merge(rows).withColumn("_open", F.coalesce(is_open, F.lit(True))).persist()
        write_batch(self.finish(merged.where("NOT _open").drop("_open")), self.closed, batch_id)
        write_batch(merged.where("_open").drop("_open"), self.open, batch_id)
        merged.unpersist()
        if batch_id not in self.made:
            self.made.append(batch_id)
        if len(self.made) > 2:  # the last two are needed if a batch is repeated
            datasets.remove_own(self.spark, batch_path(self.open, self.made.pop(0)))

    def entries(self) -> DataFrame:
        """All closed entries, and those still open as they would be closed now."""
        closed = datasets.read_dataset(self.spark, self.closed).drop("batch_id")
        last = datasets.read_dataset(self.spark, self.open).agg(F.max("batch_id")).first()[0]
        if last is None:
            return closed
        return closed.unionByName(self.finish(self.spark.read.parquet(batch_path(self.open, last))))


def run_log_batches(spark: SparkSession, landing: str, files_per_trigger: int, checkpoint: str,
                    handle: Callable[[DataFrame, int], None]) -> None:
    """Run ``handle`` on the log files that arrived since the last run, ``files_per_trigger`` or more at a time.

    For work whose result doesn't depend on how files are dealt to batches."""
    run_batches(log_file_stream(spark, landing, files_per_batch(spark, landing, files_per_trigger)), checkpoint, handle)


def run_batches(stream: DataFrame, checkpoint: str,
                handle: Callable[[DataFrame, int], None]) -> None:
    """Run ``handle`` on every micro-batch of the files available now, then stop."""
    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state as LARGE_STATE says, in few partitions; the session's settings are put back after."""
    parts = "spark.sql.shuffle.partitions"
    fewer = min(int(spark.conf.get(parts)), max(STATE_PARTS, spark.sparkContext.defaultParallelism))
    wanted = LARGE_STATE | {parts: str(fewer)}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
