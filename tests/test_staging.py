from collections import Counter

import pytest

from starmart.plans import staging
from starmart.specs import (
    HOURLY_LOG_COLUMNS, HOURLY_LOG_TYPES, LOG_FIELDS, WAREHOUSE_LOG_TYPES,
)
from tests import plain_json_rules as ref
from tests.compare import assert_same_rows

WAREHOUSE_FIELDS = [(c, c, WAREHOUSE_LOG_TYPES[c]) for c in LOG_FIELDS]

# Made-up log lines for the test: each one exercises a loading rule.
ODD_LINES = [
    '{"artist":"A","auth":"Logged In","userId":"12","sessionId":"348","ts":1541105830796}',
    '{"userId":12,"sessionId":348,"ts":1541105830796,"length":232.82543}',
    '{"ts":1541105830796,"userId":""}',
    '{"UserID":5,"ts":1}',
    '{"userId":"guest-7","ts":1}',
    '{"sessionId":99999999999,"ts":1}',
    '{"itemInSession":12.5,"ts":1}',
    '{"itemInSession":12.0,"ts":1}',
    '{"status":true}',
    '{"ts":1}{"ts":2}',
    '{"ts":1},{"ts":2}',
    '[{"ts":1}]',
    '{"ts":1,"song":"cut off',
    '   ',
    '',
    '{"ts":1,"ts":2}',
    '  {"ts":3, "clientVersion":"2.1"}  ',
    '{"userAgent":"' + "é" * 251 + '"}',
    '{"userAgent":"' + "é" * 250 + '"}',
    '{"song":"caf\\u00e9","artist":"テスト"}',
    '{"registration":"1533256345284.0","length":""}',
    '"just text"',
]


@pytest.fixture(scope="module")
def odd_lines(spark):
    rows = [("log_data/2018/11/2018-11-01-events-000.json", i, line)
            for i, line in enumerate(ODD_LINES)]
    return spark.createDataFrame(rows, "src_file string, line_no int, line string")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if v is not None and type(v).__name__ == "Decimal":
        return int(v)
    return v


def _expected(lines, fields, text_bytes):
    out = []
    for src, no, line in lines:
        if ref.is_blank(line):
            continue
        reason, values = ref.load(line, fields, text_bytes)
        out.append((src, no, reason, tuple(_norm(v) for v in values) if reason is None else None))
    return Counter(out)


def _got(loaded, columns):
    return Counter((r["src_file"], r["line_no"], r["reason"],
                    tuple(_norm(r[c]) for c in columns) if r["reason"] is None else None)
                   for r in loaded.collect())


def test_odd_lines_by_name(odd_lines):
    loaded = staging.load_log_lines_by_name(odd_lines)
    rows = [(r.src_file, r.line_no, r.line) for r in odd_lines.collect()]
    assert _got(loaded, LOG_FIELDS) == _expected(rows, WAREHOUSE_FIELDS, 500)


def test_odd_lines_reasons(odd_lines):
    reasons = {r.line_no: r.reason for r in staging.load_log_lines_by_name(odd_lines).collect()}
    assert reasons[0] is None and reasons[1] is None and reasons[2] is None
    assert reasons[4] == "bad_value" and reasons[5] == "bad_value" and reasons[6] == "bad_value"
    assert reasons[7] is None
    assert all(reasons[i] == "malformed" for i in (9, 10, 11, 12, 15, 21))
    assert 13 not in reasons and 14 not in reasons
    assert reasons[17] == "too_long" and reasons[18] is None


def test_by_name_matches_python(spark, sf01):
    lines = staging.log_lines(spark, sf01)
    rows = [(r.src_file, r.line_no, r.line) for r in lines.collect()]
    assert _got(staging.load_log_lines_by_name(lines), LOG_FIELDS) == _expected(
        rows, WAREHOUSE_FIELDS, 500)


def test_by_path_matches_python(spark, sf01):
    lines = staging.log_lines(spark, sf01)
    paths = staging.ordered_paths(staging.log_json_paths(spark, sf01))
    keys = [p[3:-2] for p in paths]
    fields = [(c, k, HOURLY_LOG_TYPES[c]) for c, k in zip(HOURLY_LOG_COLUMNS, keys)]
    rows = [(r.src_file, r.line_no, r.line) for r in lines.collect()]
    assert _got(staging.load_log_lines_by_path(lines, paths), HOURLY_LOG_COLUMNS) == _expected(
        rows, fields, 256)


def test_stage_events_replaces_and_numbers(spark, sf01):
    staged = staging.stage_events_by_name(spark, sf01)
    assert staged.columns == LOG_FIELDS
    lines = [(r.src_file, r.line_no, r.line) for r in staging.log_lines(spark, sf01).collect()]
    good = sum(1 for _, _, l in lines
               if not ref.is_blank(l) and ref.load(l, WAREHOUSE_FIELDS, 500)[0] is None)
    assert staged.count() == good


def test_quarantine_and_validation_agree(spark, sf01):
    q = staging.quarantine_log_lines(spark, sf01)
    assert q.columns == ["src_file", "line_no", "line", "reason"]
    v = staging.validate_log_lines(spark, sf01).collect()
    for r in v:
        assert r.total_lines == r.blank_lines + r.malformed_lines + r.bad_records + r.good_records
    by_reason = Counter(r.reason for r in q.collect())
    assert by_reason["malformed"] == sum(r.malformed_lines for r in v)
    assert by_reason["bad_value"] + by_reason["too_long"] == sum(r.bad_records for r in v)


def test_infer_log_schema_matches_python(spark, sf01):
    lines = [r.line for r in staging.log_lines(spark, sf01).collect()]
    kinds = {}
    for line in lines:
        obj = None if ref.is_blank(line) else ref.one_object(line)
        if obj is None:
            continue
        for k, v in obj.items():
            if v is None:
                kind = "null"
            elif isinstance(v, ref._Num):
                kind = "int" if all(ch in "+-0123456789" for ch in v) and \
                    -(2 ** 63) <= int(v) < 2 ** 63 else "num"
            elif isinstance(v, bool):
                kind = "bool"
            else:
                kind = "other"
            kinds.setdefault(k, []).append(kind)
    want = {}
    for k, ks in kinds.items():
        vals = [x for x in ks if x != "null"]
        if not vals:
            t = "string"
        elif all(x == "int" for x in vals):
            t = "bigint"
        elif all(x in ("int", "num") for x in vals):
            t = "double"
        elif all(x == "bool" for x in vals):
            t = "boolean"
        else:
            t = "string"
        want[k] = (t, len(ks), ks.count("null"))
    got = {r.field: (r.data_type, r.present, r.nulls)
           for r in staging.infer_log_schema(spark, sf01).collect()}
    assert got == want


def test_song_files_by_name(spark, sf01):
    files = staging.song_files(spark, sf01)
    from starmart.specs import SONG_FIELDS, WAREHOUSE_SONG_TYPES
    fields = [(c, c, WAREHOUSE_SONG_TYPES[c]) for c in SONG_FIELDS]
    got = staging.stage_songs_from_files(spark, sf01)
    want = []
    for r in files.collect():
        reason, values = ref.load(r.body, fields, None)
        if reason is None:
            values = [v.encode("utf-8")[:500].decode("utf-8", "ignore") if isinstance(v, str)
                      else v for v in values]
            want.append(tuple(_norm(v) for v in values))
    assert Counter(tuple(_norm(r[c]) for c in SONG_FIELDS) for r in got.collect()) == Counter(want)


def test_conformed_log_matches_sql_and_rejects_the_rest(spark, sf01):
    good = staging.conform_play_log_types(spark, sf01)
    assert_same_rows(good, sf01, staging.CONFORM_PLAY_LOG_TYPES_SQL)
    conformed = staging.conform_log_types(staging.play_log(spark, sf01))
    assert conformed.where("reason IS NULL").count() == good.count()
    assert {r.reason for r in conformed.select("reason").distinct().collect()} <= {None, "bad_value", "too_long"}
