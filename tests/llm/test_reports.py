"""The columns of whole reports over a small data folder, against plain Python."""

import hashlib
import re

import pytest

from starmart.llm import decontamination, licences, near_duplicates, pieces
from starmart.session import scratch_path

# Documents made up for these tests.
TEXTS = [None, "", "Under the MIT License; MIT license too", "apache license and GENERAL public license", "one two three four five six",
         "one two three four five six", "a short item " + "x " * 60, "a short item é"]
ITEMS = [(3, "A short ITEM"), (20, "short item"), (5, None), (4, "not there")]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def folder(spark):
    path = scratch_path(spark, "report-tables")
    spark.createDataFrame([*enumerate(TEXTS)], "doc_id bigint, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows(report, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in report.collect()}


def test_piece_digests(spark, folder):
    library = pieces.PieceEncoder(pieces.read_model()).library
    expected = {}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_eos=True)
        expected[i] = (len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids)))
    assert rows(pieces.piece_digests(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_licence_report(spark, folder):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    expected = {}
    for i, text in enumerate(TEXTS):
        own = words(text)
        found = [(j, label) for p, label in phrases.items() for j in range(len(own)) if tuple(own[j:j + len(p)]) == p]
        starts = [j for j, _ in found]
        expected[i] = (len(own), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found})))
    report = licences.licence_report(spark, folder)
    assert rows(report, "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")} for r in report.collect())


def test_contamination_report(spark, folder):
    none = sha256("")
    expected = {i: (len(words(t)), 0, 0, none, False) for i, t in enumerate(TEXTS)}
    expected[6] = (63, 3, 2, sha256("20,3"), False)  # 3 of 63 words are under a twentieth
    expected[7] = (4, 3, 2, sha256("20,3"), True)
    report = decontamination.contamination_report(spark, folder)
    assert rows(report, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_near_duplicate_report(spark, folder):
    found = rows(near_duplicates.near_duplicate_report(spark, folder), "n_shingles", "component_id")
    assert found == {0: (0, 0), 1: (0, 1), 2: (3, 2), 3: (2, 3), 4: (2, 4), 5: (2, 4), 6: (4, 6), 7: (1, 7)}
