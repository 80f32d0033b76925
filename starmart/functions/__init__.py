"""Column expressions shared by the jobs.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from starmart.functions.time import (
    EPOCH_NTZ, ms_div_1000, epoch_ms_to_text, epoch_ms_to_timestamp, epoch_ms_to_whole_second, iso_week,
    utc_date, weekday_from_one, weekday_from_zero, year_month,
)
from starmart.functions.keys import hash_key, play_hash_key, user_id_int, user_id_strict
from starmart.functions.text import octet_length, truncate_utf8
from starmart.functions.numbers import round_whole
