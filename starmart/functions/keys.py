"""Key expressions: typed user ids and the hash key of the hourly song-play fact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.time import epoch_ms_to_whole_second


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_id_int(user_id="userId") -> Column:
    """The text user id as an integer; '' and null give null (so does text that is no number)."""
    return F.trim(_col(user_id)).try_cast("int")


def user_id_strict(user_id="userId") -> Column:
    """The user id as an integer only when it is written in decimal digits, else null."""
    u = _col(user_id)
    return F.when(u.rlike(r"^[0-9]+$"), u.try_cast("int"))


def hash_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts concatenated as text; null if any part is null."""
    return F.md5(F.concat(*parts))


def play_hash_key(session_id="sessionId", ts="ts") -> Column:
    """MD5 of the session id's decimal text followed by the whole-second start time as
    ``yyyy-MM-dd HH:mm:ss``; two plays of one session in the same second share it."""
    start = F.date_format(epoch_ms_to_whole_second(ts), "yyyy-MM-dd HH:mm:ss")
    return hash_key(_col(session_id).cast("string"), start)
