"""Table specs: the raw log and catalogue fields, and the staging schemas of the profiles.

Three load profiles build the same star schema with different rules:

* ``warehouse`` stages typed rows, cuts catalogue text to 500 bytes, numbers fact rows, and
  appends on every run;
* ``lake`` writes partitioned Parquet datasets and overwrites them on every run;
* ``hourly`` restages and replaces the dimensions each run, appends the fact, rounds
  catalogue numbers to whole values and limits text to 256 bytes.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 fields of a log record, in staging-column order.
LOG_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId",
]

# Raw JSON types of the log fields, as a JSON reader infers them.
RAW_LOG_TYPES = {
    "artist": "string", "auth": "string", "firstName": "string", "gender": "string",
    "itemInSession": "bigint", "lastName": "string", "length": "double", "level": "string",
    "location": "string", "method": "string", "page": "string", "registration": "double",
    "sessionId": "bigint", "song": "string", "status": "bigint", "ts": "bigint",
    "userAgent": "string", "userId": "string",
}

# Warehouse staging types of the log fields.
WAREHOUSE_LOG_TYPES = {
    **{f: "string" for f in LOG_FIELDS},
    "itemInSession": "int", "length": "double", "registration": "double", "sessionId": "int",
    "status": "int", "ts": "bigint", "userId": "int",
}

# Hourly staging columns (lower-case names) and types of the log fields, in order.
HOURLY_LOG_COLUMNS = [f.lower() for f in LOG_FIELDS]
HOURLY_LOG_TYPES = {
    **{f.lower(): "string" for f in LOG_FIELDS},
    "iteminsession": "int", "length": "decimal(18,0)", "registration": "decimal(18,0)",
    "sessionid": "int", "status": "int", "ts": "bigint", "userid": "int",
}

# The ten fields of a catalogue file, in warehouse staging order.
SONG_FIELDS = [
    "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
    "artist_name", "song_id", "title", "duration", "year",
]
RAW_SONG_TYPES = {
    "num_songs": "bigint", "artist_id": "string", "artist_latitude": "double",
    "artist_longitude": "double", "artist_location": "string", "artist_name": "string",
    "song_id": "string", "title": "string", "duration": "double", "year": "bigint",
}
WAREHOUSE_SONG_TYPES = {**RAW_SONG_TYPES, "num_songs": "int", "year": "int"}
# The hourly profile moves artist_name to third place.
HOURLY_SONG_COLUMNS = [
    "num_songs", "artist_id", "artist_name", "artist_latitude", "artist_longitude",
    "artist_location", "song_id", "title", "duration", "year",
]
HOURLY_SONG_TYPES = {
    **RAW_SONG_TYPES, "num_songs": "int", "year": "int", "artist_latitude": "decimal(18,0)",
    "artist_longitude": "decimal(18,0)", "duration": "decimal(18,0)",
}

# Column widths in UTF-8 bytes.
WAREHOUSE_TEXT_BYTES = 500
HOURLY_TEXT_BYTES = 256

# Pages of the log with a meaning for the jobs.
PLAY_PAGE = "NextSong"
CANCEL_PAGE = "Cancellation Confirmation"


def schema_of(types: dict[str, str], columns: list[str] | None = None) -> T.StructType:
    """A ``StructType`` of the given columns (default: all, in dict order)."""
    cols = columns or list(types)
    return T.StructType.fromJson({
        "type": "struct",
        "fields": [{"name": c, "type": T._parse_datatype_string(types[c]).jsonValue(),
                    "nullable": True, "metadata": {}} for c in cols],
    })


def raw_log_schema(with_src_file: bool = True) -> T.StructType:
    cols = (["src_file"] if with_src_file else []) + LOG_FIELDS
    return schema_of({"src_file": "string", **RAW_LOG_TYPES}, cols)


# Star-schema tables of the warehouse and hourly profiles: column types in order, and the
# columns that must not be null.
WAREHOUSE_TABLES = {
    "staging_events": {"eventId": "bigint", **{f: WAREHOUSE_LOG_TYPES[f] for f in LOG_FIELDS}},
    "staging_songs": {f: WAREHOUSE_SONG_TYPES[f] for f in SONG_FIELDS},
    "songplays": {"songplay_id": "bigint", "start_time": "timestamp_ntz", "user_id": "int",
                  "level": "string", "song_id": "string", "artist_id": "string",
                  "session_id": "int", "location": "string", "user_agent": "string"},
    "users": {"user_id": "int", "first_name": "string", "last_name": "string",
              "gender": "string", "level": "string"},
    "songs": {"song_id": "string", "title": "string", "artist_id": "string", "year": "int",
              "duration": "double"},
    "artists": {"artist_id": "string", "name": "string", "location": "string",
                "latitude": "double", "longitude": "double"},
    "time": {"start_time": "timestamp_ntz", "hour": "int", "day": "int", "week": "int",
             "month": "int", "year": "int", "weekday": "int"},
}
HOURLY_TABLES = {
    "staging_events": {c: HOURLY_LOG_TYPES[c] for c in HOURLY_LOG_COLUMNS},
    "staging_songs": {c: HOURLY_SONG_TYPES[c] for c in HOURLY_SONG_COLUMNS},
    "songplays": {"playid": "string", "start_time": "timestamp_ntz", "userid": "int",
                  "level": "string", "songid": "string", "artistid": "string",
                  "sessionid": "int", "location": "string", "user_agent": "string"},
    "users": {"userid": "int", "first_name": "string", "last_name": "string",
              "gender": "string", "level": "string"},
    "songs": {"songid": "string", "title": "string", "artistid": "string", "year": "int",
              "duration": "decimal(18,0)"},
    "artists": {"artistid": "string", "name": "string", "location": "string",
                "latitude": "decimal(18,0)", "longitude": "decimal(18,0)"},
    "time": {"start_time": "timestamp_ntz", "hour": "int", "day": "int", "week": "int",
             "month": "string", "year": "int", "weekday": "string"},
}
HOURLY_REQUIRED = {"songplays": ["playid", "start_time", "userid"], "users": ["userid"], "songs": ["songid"],
                   "artists": ["artistid"], "time": ["start_time"]}
REQUIRED_COLUMNS = {
    "songplays": ["start_time", "user_id", "playid", "userid"],
    "users": ["user_id", "userid"], "songs": ["song_id", "songid"],
    "artists": ["artist_id", "artistid"], "time": ["start_time"],
}
