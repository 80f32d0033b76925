"""Staging loads of raw text: log lines and catalogue files into typed staging tables.

Two load styles feed the staging tables:

* by key name (the warehouse profile): each column takes the top-level key of exactly its
  name; 18 log columns, ten catalogue columns;
* by path list (the hourly profile): the path with position i fills staging column i,
  whatever its name; the column names are lower case.

A line or file that is not exactly one JSON object, or whose values do not fit the column
types or widths, is set aside in a quarantine beside the staging table, with the reason,
instead of failing the load.  The staging table is replaced only once the load has
succeeded, from a staged copy, so a failed load keeps the previous table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import user_id_strict
from starmart.functions.text import octet_length
from starmart.operators.identity import with_identity
from starmart.session import checkpoint_root, scratch_path
from starmart.sinks import datasets
from starmart.sources import json_records as jr
from starmart.sources.tables import log_json_paths, log_lines, play_log, song_files
from starmart.specs import (
    HOURLY_LOG_COLUMNS, HOURLY_LOG_TYPES, HOURLY_SONG_COLUMNS, HOURLY_SONG_TYPES,
    HOURLY_TEXT_BYTES, LOG_FIELDS, RAW_SONG_TYPES, SONG_FIELDS, WAREHOUSE_LOG_TYPES,
    WAREHOUSE_SONG_TYPES, WAREHOUSE_TEXT_BYTES,
)

LINE_KEYS = ["src_file", "line_no", "line"]
FILE_KEYS = ["src_file", "body"]
QUARANTINE_COLUMNS = ["src_file", "line_no", "line", "reason"]


# ---------------------------------------------------------------- loading rules

def load_log_lines_by_name(lines: DataFrame) -> DataFrame:
    """Warehouse rules over raw log lines: 18 columns by exact key name, 500-byte text."""
    fields = jr.fields_by_name(WAREHOUSE_LOG_TYPES, LOG_FIELDS)
    return jr.load_records(lines, "line", fields, keep=LINE_KEYS, text_bytes=WAREHOUSE_TEXT_BYTES)


def ordered_paths(paths: DataFrame) -> list[str]:
    """The JSON paths of the load configuration in position order.  The configuration is a
    fixed list of one path per staging column, so it is read on the driver."""
    return [r["path"] for r in paths.orderBy("position").select("path").collect()]


def load_log_lines_by_path(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Hourly rules over raw log lines: path i fills column i, 256-byte text, whole-number
    decimals for length and registration."""
    fields = jr.fields_by_position(HOURLY_LOG_COLUMNS, HOURLY_LOG_TYPES, paths)
    return jr.load_records(lines, "line", fields, keep=LINE_KEYS, text_bytes=HOURLY_TEXT_BYTES)


def load_song_files_by_name(files: DataFrame, cut_text: bool = True) -> DataFrame:
    """Warehouse rules over whole catalogue files: ten columns by key name; text over 500
    bytes is cut at a character boundary (or marks the file too long when not ``cut_text``)."""
    fields = jr.fields_by_name(WAREHOUSE_SONG_TYPES, SONG_FIELDS)
    return jr.load_records(files, "body", fields, keep=FILE_KEYS, text_bytes=WAREHOUSE_TEXT_BYTES,
                           cut_text=cut_text)


def load_song_files_hourly(files: DataFrame) -> DataFrame:
    """Hourly rules over whole catalogue files: whole-number decimals, text over 256 bytes
    rejects the file."""
    fields = jr.fields_by_name(HOURLY_SONG_TYPES, HOURLY_SONG_COLUMNS)
    return jr.load_records(files, "body", fields, keep=FILE_KEYS, text_bytes=HOURLY_TEXT_BYTES)


def load_song_files_inferred(files: DataFrame) -> DataFrame:
    """Catalogue files with JSON reader types (integers bigint, other numbers double); only
    a file that is not one object is rejected, values that do not convert read as null."""
    fields = jr.fields_by_name(RAW_SONG_TYPES, SONG_FIELDS)
    loaded = jr.load_records(files, "body", fields, keep=FILE_KEYS)
    return loaded.withColumn("reason", F.when(F.col("reason") == jr.MALFORMED, F.col("reason")))


# ---------------------------------------------------------------- staging jobs

def stage(spark: SparkSession, loaded: DataFrame, columns: list[str], table_path: str,
          quarantine_path: str, source_keys: list[str], id_column: str | None = None) -> DataFrame:
    """Replace the staging table with the good records (numbered when ``id_column``) and the
    quarantine beside it with the rejects; return the staging table as read back.

    The text is parsed once: the loaded rows go to a reliable checkpoint in the cluster's
    checkpoint folder, and both tables are split from it."""
    checkpoint_root(spark)
    loaded = loaded.checkpoint(eager=True)
    good = jr.good(loaded).select(*columns)
    if id_column:
        good = with_identity(good, id_column)
    bad = jr.rejected(loaded).select(*source_keys, "reason")
    datasets.replace_gated(spark, bad, quarantine_path)
    return datasets.replace_gated(spark, good, table_path)


def stage_events_by_name_into(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    loaded = load_log_lines_by_name(lines)
    staged = stage(spark, loaded, LOG_FIELDS, f"{root}/staging_events",
                   f"{root}/staging_events_quarantine", LINE_KEYS, id_column="eventId")
    return staged


def stage_events_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse events staging from raw log lines; every good record, repeats kept, with the
    18 staging columns (the stored table also numbers them with a unique eventId)."""
    root = scratch_path(spark, "stage-events-by-name")
    return stage_events_by_name_into(spark, log_lines(spark, data_dir), root).select(*LOG_FIELDS)


def stage_events_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly events staging from raw log lines through the ordered JSON path list."""
    root = scratch_path(spark, "stage-events-by-path")
    paths = ordered_paths(log_json_paths(spark, data_dir))
    loaded = load_log_lines_by_path(log_lines(spark, data_dir), paths)
    return stage(spark, loaded, HOURLY_LOG_COLUMNS, f"{root}/staging_events",
                 f"{root}/staging_events_quarantine", LINE_KEYS)


def stage_songs_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse songs staging from new catalogue files, overlong text cut to 500 bytes."""
    root = scratch_path(spark, "stage-songs")
    loaded = load_song_files_by_name(song_files(spark, data_dir))
    return stage(spark, loaded, SONG_FIELDS, f"{root}/staging_songs",
                 f"{root}/staging_songs_quarantine", ["src_file"])


def stage_songs_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly songs staging from new catalogue files: whole-number decimals, 256-byte text."""
    root = scratch_path(spark, "stage-songs-hourly")
    loaded = load_song_files_hourly(song_files(spark, data_dir))
    return stage(spark, loaded, HOURLY_SONG_COLUMNS, f"{root}/staging_songs",
                 f"{root}/staging_songs_quarantine", ["src_file"])


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-blank raw log lines the warehouse events load rejects, with the reason; the
    quarantine is written beside the staging table and returned as read back."""
    root = scratch_path(spark, "quarantine-log-lines")
    stage_events_by_name_into(spark, log_lines(spark, data_dir), root)
    return datasets.read_dataset(spark, f"{root}/staging_events_quarantine").select(
        *QUARANTINE_COLUMNS)


def validate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw log file: lines that are blank, malformed, bad or loadable under the
    warehouse rules, and records with a key outside the 18 log fields."""
    lines = log_lines(spark, data_dir)
    fields = jr.fields_by_name(WAREHOUSE_LOG_TYPES, LOG_FIELDS)
    blank = jr.is_blank("line")
    parsed = lines.select("src_file", "line", blank.alias("blank"))
    loaded = jr.load_records(parsed.where(~F.col("blank")), "line", fields,
                             keep=["src_file", "line"], text_bytes=WAREHOUSE_TEXT_BYTES)
    known = F.array(*[F.lit(f) for f in LOG_FIELDS])
    extra = F.size(F.array_except(F.json_object_keys("line"), known)) > 0
    reason = F.col("reason")
    per_line = loaded.select(
        "src_file", reason,
        (F.coalesce(reason != jr.MALFORMED, F.lit(True)) & extra).alias("extra"))
    counts = per_line.groupBy("src_file").agg(
        F.count_if(reason == jr.MALFORMED).alias("malformed_lines"),
        F.count_if(reason.isin(jr.BAD_VALUE, jr.TOO_LONG)).alias("bad_records"),
        F.count_if(reason.isNull()).alias("good_records"),
        F.count_if("extra").alias("extra_key_records"))
    totals = parsed.groupBy("src_file").agg(F.count("*").alias("total_lines"),
                                           F.count_if("blank").alias("blank_lines"))
    out = totals.join(counts, "src_file", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "src_file", "total_lines", "blank_lines",
        *[F.coalesce(c, zero).alias(c) for c in
          ["malformed_lines", "bad_records", "good_records", "extra_key_records"]])


def conform_log_types(log: DataFrame, text_bytes: int | None = WAREHOUSE_TEXT_BYTES) -> DataFrame:
    """Parsed log records converted to the warehouse staging types, with ``reason`` null for
    rows that fit and ``bad_value`` or ``too_long`` (text over ``text_bytes``; no limit when
    None) for rows that do not."""
    user = F.col("userId")
    user_ok = user.isNull() | (user == "") | user_id_strict(user).isNotNull()
    ints = ["itemInSession", "sessionId", "status"]
    ints_ok = [F.col(c).isNull() | F.col(c).try_cast("int").isNotNull() for c in ints]
    texts = [c for c in LOG_FIELDS if WAREHOUSE_LOG_TYPES[c] == "string"]
    too_long = F.lit(False) if text_bytes is None else F.greatest(
        *[F.coalesce(octet_length(c) > text_bytes, F.lit(False)) for c in texts])
    fits = user_ok
    for ok in ints_ok:
        fits = fits & ok
    typed = []
    for c in LOG_FIELDS:
        if c == "userId":
            typed.append(F.when(user != "", user_id_strict(user)).alias(c))
        else:
            typed.append(F.col(c).try_cast(WAREHOUSE_LOG_TYPES[c]).alias(c))
    reason = F.when(~fits, F.lit(jr.BAD_VALUE)).when(too_long, F.lit(jr.TOO_LONG))
    return log.select("src_file", *typed, reason.alias("reason"))


def conform_play_log_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed log row that fits the warehouse staging types, repeats kept; rows that
    do not fit go to a quarantine with their file and reason."""
    root = scratch_path(spark, "conform-play-log")
    conformed = conform_log_types(play_log(spark, data_dir))
    datasets.replace_gated(spark, jr.rejected(conformed).select("src_file", "reason"),
                           f"{root}/quarantine")
    return datasets.replace_gated(spark, jr.good(conformed).select(*LOG_FIELDS),
                                  f"{root}/staging_events")


def infer_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field types of the raw log as a JSON reader without a schema would infer them, with
    how many records hold each key and how many hold null there."""
    lines = log_lines(spark, data_dir)
    records = lines.where(jr.one_object("line").isNotNull())
    entries = records.select(F.explode(F.from_json("line", "map<string,variant>")))
    kind = F.schema_of_variant("value")
    k = (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("int"))
         .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.lit("num"))
         .when(kind == "BOOLEAN", F.lit("bool"))
         .when(kind == "VOID", F.lit("null"))
         .otherwise(F.lit("other")))
    per_key = entries.select(F.col("key").alias("field"), k.alias("kind")).groupBy("field").agg(
        F.count("*").alias("present"), F.count_if(F.col("kind") == "null").alias("nulls"),
        F.count_if(F.col("kind") == "int").alias("ints"),
        F.count_if(F.col("kind") == "num").alias("nums"),
        F.count_if(F.col("kind") == "bool").alias("bools"),
        F.count_if(F.col("kind") == "other").alias("others"))
    values = F.col("present") - F.col("nulls")
    data_type = (F.when(values == 0, F.lit("string"))
                 .when(F.col("ints") == values, F.lit("bigint"))
                 .when(F.col("ints") + F.col("nums") == values, F.lit("double"))
                 .when(F.col("bools") == values, F.lit("boolean"))
                 .otherwise(F.lit("string")))
    return per_key.select("field", data_type.alias("data_type"), "present", "nulls")


def scan_song_files(files: DataFrame, prefix: str) -> DataFrame:
    """Catalogue files below ``prefix`` loaded with reader types; ``reason`` marks files that
    are not one JSON object."""
    below = files.where(F.col("src_file").startswith(prefix))
    return load_song_files_inferred(below)


def scan_song_files_recursive(spark: SparkSession, data_dir: str,
                              prefix: str = "song_data/") -> DataFrame:
    """Every catalogue file nested below ``prefix`` as one typed row with its path; files
    that are not one object are listed in a side output instead."""
    root = scratch_path(spark, "scan-song-files")
    loaded = scan_song_files(song_files(spark, data_dir), prefix)
    datasets.replace_gated(spark, jr.rejected(loaded).select("src_file", "reason"),
                           f"{root}/not_one_object")
    return jr.good(loaded).select("src_file", *SONG_FIELDS)


_TEXT_FIELDS = [f for f in LOG_FIELDS if WAREHOUSE_LOG_TYPES[f] == "string"]
CONFORM_PLAY_LOG_TYPES_SQL = f"""
SELECT {', '.join(f"TRY_CAST({'NULLIF' if f == 'userId' else ''}({f}{", ''" if f == 'userId' else ''}) AS INTEGER) AS {f}"
                  if WAREHOUSE_LOG_TYPES[f] == 'int' else f for f in LOG_FIELDS)}
FROM play_log
WHERE (coalesce(userId, '') = '' OR (regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS INTEGER) IS NOT NULL))
  AND {' AND '.join(f"({f} IS NULL OR TRY_CAST({f} AS INTEGER) IS NOT NULL)" for f in ('itemInSession', 'sessionId', 'status'))}
  AND {' AND '.join(f"coalesce(strlen({f}), 0) <= {WAREHOUSE_TEXT_BYTES}" for f in _TEXT_FIELDS)}
"""
