"""One archive of all log records, parsed or still raw, stored by event day.

Records are the same if all their fields are, whichever file or table they came in, and are kept once.
A merge adds only what the archive lacks, so files may come in any order and more than once.  Lines that
hold no usable record are set aside with their file, line number and reason, also once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.time import utc_date
from starmart.session import checkpoint_root, scratch_path, use_utc
from starmart.sinks import datasets
from starmart.sources import json_records as jr
from starmart.sources.tables import log_lines, play_log
from starmart.specs import LOG_FIELDS, RAW_LOG_TYPES

_TEXTS = [f for f in LOG_FIELDS if RAW_LOG_TYPES[f] == "string"]


def _as_written(field: str) -> Column:
    """A fractional number's own spelling in the line; parsers turn 1.50 into 1.5."""
    spelled = F.regexp_extract_all("line", F.lit(rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(spelled, lambda x: x.try_cast("double") == F.col(field).try_cast("double"))
    return F.coalesce(F.get(same, F.lit(0)), F.col(field))


def records_of_lines(lines: DataFrame) -> DataFrame:
    """Raw log lines with the types of the parsed log, and ``reason``, null for a usable record.

    Fields are found by their exact names.  Numbers may come as text; a number in a text field stays as it
    is written, and any other value of a wrong type makes the line a ``bad_value``.  Blank lines are left out."""
    loaded = jr.load_records(lines, "line", jr.fields_by_name(RAW_LOG_TYPES, LOG_FIELDS), keep=["src_file", "line_no", "line"])
    record = jr.one_object("line")
    kinds = {f: F.schema_of_variant(F.try_variant_get(record, jr.key_path(f), "variant")) for f in _TEXTS}
    no_text = reduce(or_, [F.coalesce(k.rlike("^(BOOLEAN|OBJECT|ARRAY)"), F.lit(False)) for k in kinds.values()])
    return loaded.withColumn("reason", F.coalesce("reason", F.when(no_text, F.lit(jr.BAD_VALUE)))).withColumns(
        {f: F.when(k.rlike("^(DECIMAL|DOUBLE|FLOAT)"), _as_written(f)).otherwise(F.col(f)) for f, k in kinds.items()})


def merge_records(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Add parsed records to the archive at ``root/records``; those without a time have no event date."""
    dated = records.select(*LOG_FIELDS, utc_date("ts").alias("event_date"))
    datasets.append_missing(spark, dated, f"{root}/records", "event_date")


def merge_lines(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Add raw log lines to the archive, and the unusable ones to ``root/set_aside``, by reason."""
    checkpoint_root(spark)
    loaded = records_of_lines(lines).checkpoint()
    aside = jr.rejected(loaded).select("src_file", "line_no", "line", "reason")
    datasets.append_missing(spark, aside, f"{root}/set_aside", "reason")
    merge_records(spark, jr.good(loaded), root)


def etl_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of the parsed log and the newest raw files, as read back."""
    use_utc(spark)
    root = scratch_path(spark, "log-archive")
    merge_records(spark, play_log(spark, data_dir), root)
    merge_lines(spark, log_lines(spark, data_dir), root)
    return datasets.read_dataset(spark, f"{root}/records").select(*LOG_FIELDS, "event_date")


_LINE_FIELDS = {f: f"json_extract_string(line, '$.{f}')" for f in LOG_FIELDS}
ETL_LOG_ARCHIVE_SQL = f"""
WITH r AS (SELECT {", ".join(LOG_FIELDS)} FROM play_log
           UNION ALL
           SELECT {", ".join(x if f in _TEXTS else f"TRY_CAST(nullif({x}, '') AS {RAW_LOG_TYPES[f]})" for f, x in _LINE_FIELDS.items())}
           FROM log_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT DISTINCT *, CAST(make_timestamp(ts * 1000) AS DATE) AS event_date FROM r
"""
