"""Datasets of very many small partitions on local or mounted disks, one file for each partition.

There, Spark's own writer starts several processes for each file to set its permissions, which takes far
longer than writing a few rows.  Here the tasks write their files with Arrow instead.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, functions as F

#: The folder value that stands for null, and characters that folder names can't hold as they are.
NO_VALUE, SPECIAL = "__HIVE_DEFAULT_PARTITION__", re.compile(r'["#%\'*/:=?\\{\[\]^\x00-\x1f\x7f]')


def _folder(names: list[str], values: tuple[str | None, ...]) -> str:
    return "/".join(f"{n}=" + (NO_VALUE if v is None else SPECIAL.sub(lambda m: f"%{ord(m[0]):02X}", v))
                    for n, v in zip(names, values, strict=True))


def write_small_partitions(df: DataFrame, uri: str, partition_by: list[str]) -> None:
    """Write the rows below a new ``file:`` location, in folders as Spark names them; empty text counts as null.

    A file gets its name once it is complete, so a task that is repeated replaces whole files."""
    root = unquote(urlparse(uri).path).rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, writer, files, own = None, None, 0, f".{uuid.uuid4().hex}"

        def finish() -> None:
            writer.close()
            os.replace(f"{now}/{own}", f"{now}/part-00000.parquet")

        for batch in batches:
            start, rows = 0, batch.drop_columns(partition_by)
            for values, same in groupby(zip(*(batch[c].to_pylist() for c in partition_by), strict=True)):
                n, folder = sum(1 for _ in same), f"{root}/{_folder(partition_by, values)}"
                if folder != now:
                    if writer:
                        finish()
                    os.makedirs(folder, exist_ok=True)
                    now, writer, files = folder, pq.ParquetWriter(f"{folder}/{own}", rows.schema), files + 1
                writer.write_batch(rows.slice(start, n))
                start += n
        if writer:
            finish()
        yield pa.record_batch({"files": pa.array([files], pa.int64())})

    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = df.withColumns({c: F.nullif(F.col(c).cast("string"), F.lit("")) for c in partition_by})
    text.repartition(n, *partition_by).sortWithinPartitions(*partition_by).mapInArrow(
        write, "files bigint").agg(F.sum("files")).collect()
