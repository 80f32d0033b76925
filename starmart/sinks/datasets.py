"""Writing and replacing Parquet datasets.

A replace never empties the target before the new rows are known to be good: the rows are
first written to a staged copy beside the target, the gate runs on that copy, and only then
do the two change places by renaming.  A bad batch or a failed write therefore leaves the old
table in place.  A table from an earlier run stays beside the new one, as ``<name>.replaced-...``,
until its owner deletes it; one that this run wrote itself is deleted.
Appends add files and never touch existing ones.  Partitioned writes rebalance the rows on
the partition columns first, so that a hot partition value (one month, one artist) is split
over several tasks by adaptive execution instead of landing in one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sinks.small_files import write_small_partitions

#: Files that one task keeps open at a time; with more partition values, it sorts its other rows first.
OPEN_FILES = 12
#: Datasets that this process wrote, which it may delete once they are replaced.
_written: set[str] = set()


def _writer(df: DataFrame, partition_by: list[str] | None, many_values: bool = False):
    """A writer partitioned by ``partition_by``.

    Large rows per partition value (facts by month): rebalance on the partition columns,
    so adaptive execution sizes the write tasks by bytes and splits a hot value over
    several tasks.  Many small partition values (songs by year and artist): hash the rows
    over the session's shuffle partitions, so the many small files are written by many
    tasks at once instead of the one task a byte-sized rebalance would leave."""
    if not partition_by:
        return df.write
    if many_values:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(n, *partition_by).write.partitionBy(*partition_by)
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset has been written at ``path``."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself in the same run (a staged copy)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.delete(jpath, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a name that is free; raises an error if storage refuses."""
    jsource, jtarget = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    fs = jsource.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(jtarget.getParent())
    if not fs.rename(jsource, jtarget):
        raise OSError(f"could not rename {source} to {target}")


def read_dataset(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a dataset from its root; partition columns come back as columns.  With a schema,
    partition values keep its types (text such as ``007`` stays text)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None, near_keys: bool = False) -> None:
    """Add the rows to the dataset, keeping every existing row.

    With ``near_keys``, whole numbers are stored by their differences (Parquet's second page format),
    so a key that rises by one from row to row takes next to no room."""
    writer = _writer(df, partition_by).mode("append")
    (writer.option("parquet.writer.version", "v2") if near_keys else writer).parquet(path)


def append_missing(spark: SparkSession, df: DataFrame, path: str, partition_by: str) -> None:
    """Add the distinct rows of ``df`` that the dataset does not hold yet; nulls count as equal.

    No stored file is changed, and only the partitions that ``df`` has rows for are read.  Adding the
    same rows again adds nothing, and after a write that broke off it adds what is missing."""
    rows = df.distinct()
    if not exists(spark, path):
        append(rows, path, [partition_by])
        return
    own = f"{path.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"
    overwrite(rows, own)
    rows = read_dataset(spark, own, df.schema)
    values = [r[0] for r in rows.select(partition_by).distinct().collect()]
    touched = F.col(partition_by).isin([v for v in values if v is not None])
    if None in values:
        touched = touched | F.col(partition_by).isNull()
    stored = read_dataset(spark, path, df.schema).where(touched)
    same = reduce(and_, [rows[c].eqNullSafe(stored[c]) for c in df.columns])
    append(rows.join(stored, same, "left_anti"), path, [partition_by])
    remove_own(spark, own)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions that ``df`` has rows for by its rows, which must not be computed from
    the dataset; all other partitions stay."""
    (_writer(df, partition_by).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def overwrite_in_place(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the whole dataset with rows of few partition values, each written by the task that made it.

    The rows are neither dealt out again nor sorted, which suits a join with far more rows than its
    inputs.  A task keeps a file open for each of its partition values, up to ``OPEN_FILES``."""
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_FILES)
    try:
        (df.write.partitionBy(*partition_by).mode("overwrite")
         .option("partitionOverwriteMode", "static").parquet(path))
    finally:
        conf.set(name, before)


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None,
              many_values: bool = False) -> None:
    """Replace the whole dataset (every partition) with the rows."""
    (_writer(df, partition_by, many_values).mode("overwrite")
     .option("partitionOverwriteMode", "static").parquet(path))


def _write_many(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write rows of very many small partitions to a new location."""
    jpath = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    if fs.getScheme() == "file":
        fs.mkdirs(jpath)
        write_small_partitions(df, fs.makeQualified(jpath).toUri().toString(), partition_by)
    else:
        overwrite(df, path, partition_by, many_values=True)


def replace_gated(spark: SparkSession, df: DataFrame, path: str,
                  gate: Callable[[DataFrame], None] | None = None,
                  partition_by: list[str] | None = None,
                  staging_base: str | None = None, many_values: bool = False) -> DataFrame:
    """Replace the dataset at ``path`` only after its new rows pass ``gate``.

    The rows are computed once, into a staged copy next to the target (or next to
    ``staging_base``, which must lie outside any dataset being read); ``gate`` gets the
    staged rows and raises to stop the replace.  ``many_values`` suits very many small
    partitions.  Returns the dataset as read back."""
    staged, replaced = (f"{(staging_base or path).rstrip('/')}.{what}-{uuid.uuid4().hex[:12]}"
                        for what in ("staged", "replaced"))
    try:
        if many_values:
            _write_many(df, staged, partition_by)
        else:
            overwrite(df, staged, partition_by)
        if gate is not None:
            gate(read_dataset(spark, staged, df.schema))
    except Exception:
        remove_own(spark, staged)
        raise
    had_rows = exists(spark, path)
    if had_rows:
        rename(spark, path, replaced)
    try:
        rename(spark, staged, path)
    except Exception:
        if had_rows:
            rename(spark, replaced, path)
        raise
    if had_rows and path in _written:
        remove_own(spark, replaced)
    _written.add(path)
    spark.catalog.refreshByPath(path)
    return read_dataset(spark, path, df.schema)


def replace_slice(spark: SparkSession, df: DataFrame, path: str, column: str, value: str,
                  gate: Callable[[DataFrame], None] | None = None) -> None:
    """Replace one partition ``column=value`` of a dataset, leaving all others unchanged.

    ``df`` holds the slice's rows without the partition column.  An empty slice still
    replaces (and so empties) that partition."""
    target = f"{path.rstrip('/')}/{column}={value}"
    replace_gated(spark, df, target, gate, staging_base=path)


def write_sorted(df: DataFrame, path: str, sort_by: list[str], mode: str = "overwrite") -> None:
    """Store rows range-partitioned and sorted by ``sort_by``, so each file covers a narrow
    key range and readers skip files by their Parquet min/max statistics."""
    (df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
     .write.mode(mode).parquet(path))


def write_bucketed(df: DataFrame, table: str, path: str, bucket_by: str, buckets: int,
                   sort_by: list[str] | None = None) -> None:
    """Store rows as a catalog table hashed into ``buckets`` files by ``bucket_by``, sorted
    within each bucket, so every key's rows sit in one bucket and joins or aggregations on
    the key need no shuffle.  The table's files live at ``path``."""
    w = df.write.mode("overwrite").format("parquet").option("path", path).bucketBy(buckets, bucket_by)
    if sort_by:
        w = w.sortBy(*sort_by)
    w.saveAsTable(table)


def replace_partitions(spark: SparkSession, df: DataFrame, path: str,
                       partition_by: list[str]) -> None:
    """Replace exactly the partitions that ``df`` has rows for, leaving all others.

    The rows may be computed from the target itself (a merge): they are written to a staged
    copy first, and the target's partitions are then overwritten from that copy.  If that fails,
    the copy stays, so no row is lost."""
    staged = f"{path.rstrip('/')}.staged-{uuid.uuid4().hex[:12]}"
    overwrite(df, staged, partition_by)
    overwrite_partitions(read_dataset(spark, staged, df.schema), path, partition_by)
    remove_own(spark, staged)
