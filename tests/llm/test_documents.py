"""Operators on whole documents against plain Python versions, over rows made up for these tests."""

import random
import re
import time
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import (
    decontamination, licences, near_duplicates, nearest, pieces, private_data, quality, token_totals, toxicity, urls,
)
from starmart.llm.words import WHITE_SPACE, shingle_sets, word_slices
from starmart.session import scratch_path

SCHEMA = "doc_id bigint, text string, lang string, n_words string, size string, label string"


def table(spark, texts):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, None, "own", "own", "own") for i, t in enumerate(texts)], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}é" for i in range(300)] + ["The", "of", "MIT", "license"]
    out = [None, "", "  \n ", "one", "one two three", "one two three", "Licensed under the MIT License.", "x " * 3000, "ab" * 40000]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([4, 8, 30, 120]))
        out.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            base = [w if rng.random() > 0.03 else rng.choice(vocabulary) for w in base]
            out.append("\n".join(base))
    return out


@pytest.mark.parametrize("together", [1500, 5])
def test_near_duplicates(spark, texts, monkeypatch, together):
    monkeypatch.setattr(near_duplicates, "TEXTS_TOGETHER", together)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    sets = []
    for t in texts:
        w = re.findall("[^\x20\x09-\x0D]+", lower(t))
        sets.append({tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    kept = near_duplicates.drop_near_duplicates(table(spark, texts))
    assert kept.columns == table(spark, texts).columns
    assert {r.doc_id for r in kept.collect()} == set(label)


def test_a_common_footer_ties_no_documents(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TEXTS_TOGETHER", 20)
    compared, verify = [], near_duplicates.tied_texts
    monkeypatch.setattr(near_duplicates, "tied_texts", lambda *a: compared.append(verify(*a)) or compared[-1])
    footer = " ".join(f"footer{i}" for i in range(40))
    own = [" ".join(f"w{i}x{j}" for j in range(25)) for i in range(300)]
    docs = table(spark, [f"{t} {footer}" for t in own] + [f"{own[7]} {footer} more"])
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: 7 if i == 300 else i for i in range(301)}
    sizes = [r["count"] for r in compared[0].groupBy("component").count().collect()]
    assert sum(sizes) == 301 and max(sizes) == 2


@pytest.mark.parametrize("set_bytes", [1 << 24, 100])
def test_test_passages(spark, texts, monkeypatch, set_bytes):
    monkeypatch.setattr(decontamination, "ITEM_SET_BYTES", set_bytes)
    items = [(1, " ".join(words(texts[12])[:20])), (2, "one two"), (3, None), (None, "one"), (4, ""), (2, "one two"), (5, texts[-1])]
    marked = decontamination.mark_test_passages(
        table(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"), into="label").collect()
    assert len(marked) == len(texts)
    for row in marked:
        own, hit, held = words(texts[row.doc_id]), set(), set()
        for item, text in items:
            w = words(text)
            size = min(13, len(w))
            if item is None or not w:
                continue
            windows = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)}
            for j in range(len(own) - size + 1):
                if tuple(own[j:j + size]) in windows:
                    hit.update(range(j, j + size))
                    held.add(item)
        assert row.label.n_words == len(own) and row.n_words == "own"
        assert {x for s in row.label.spans for x in range(s.start, s.stop)} == hit
        assert row.label["items"] == sorted(held)


def test_licences(spark, texts):
    found = licences.licence_passages(table(spark, texts)).where("exact").collect()
    expected = {(i, j) for i, t in enumerate(texts) for w in [words(t)] for j in range(len(w)) if w[j:j + 2] == ["mit", "license"]}
    assert {(r.doc_id, r.start) for r in found} == expected
    altered = "Permission is hereby granted, free of charge, to any person obtaining one copy of this software"
    assert [r.label for r in licences.licence_passages(table(spark, [altered])).collect()] == ["mit"]


def test_standard_licence_notices(spark):
    cc = "This work is licensed under a Creative Commons {} International License."
    notices = {
        cc.format("Attribution 4.0"): {"cc-by"}, cc.format("Attribution-NonCommercial 4.0"): {"cc-by-nc"},
        cc.format("Attribution-ShareAlike 4.0"): {"cc-by-sa"}, cc.format("Attribution-NonCommercial-ShareAlike 4.0"): {"cc-by-nc-sa"},
        cc.format("Attribution-NonCommercial-NoDerivatives 4.0"): {"cc-by-nc-nd"}, "Licensed under CC BY-NC-SA 4.0": {"cc-by-nc-sa"},
        "modify it under the terms of the GNU Lesser General Public License as published": {"gpl", "lgpl"},
        "modify it under the terms of the GNU General Public License as published": {"gpl"},
    }
    found = licences.licence_passages(table(spark, list(notices))).collect()
    assert [{r.label for r in found if r.doc_id == i} for i in range(len(notices))] == list(notices.values())


def test_pieces_equal_the_library(spark, texts):
    model = pieces.read_model()
    odd = [*texts, "  two  spaces ", "▁▁x ▁", "漢字かな" * 30, "🙂👍🏽", "<s>x</s>", "a\x00b", "\t\n x "]
    encoder = pieces.PieceEncoder(model)
    expected = encoder.library.encode([t or "" for t in odd], add_eos=True)
    assert encoder.encode([t or "" for t in odd]).to_pylist() == expected
    assert encoder.pieces("▁" + "w12é" * 30) == encoder.encode(["w12é" * 30]).to_pylist()[0][:-1]
    back = {r.doc_id: r.text for r in pieces.through_pieces(table(spark, odd), model).collect()}
    assert back == {i: t if t is None else encoder.library.decode(expected[i]) for i, t in enumerate(odd)}


def test_passages_are_the_best_segments():
    import numpy as np

    def best(s, low):  # the best segment, then the same left and right of it
        options = [(-(sum(s[a:b])), b - a, a, b) for a in range(len(s)) for b in range(a + 1, len(s) + 1) if sum(s[a:b]) > 0]
        if not options:
            return []
        total, _, a, b = min(options)
        return [*best(s[:a], low), (low + a, low + b, -total), *best(s[b:], low + b)]

    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.choice([-3.0, -1.25, -0.5, 0.75, 2.0, 3.125]) for _ in range(rng.randrange(14))]
        found = toxicity.passages(np.array(scores))
        assert sum(x[2] for x in found) == pytest.approx(sum(x[2] for x in best(scores, 0)))
        scores = [rng.uniform(-2, 1.5) for _ in range(rng.randrange(14))]  # no ties, so the passages are the same
        found = toxicity.passages(np.array(scores))
        assert found == [(a, b, pytest.approx(total)) for a, b, total in best(scores, 0)]


def test_passages_of_a_very_long_text():
    import numpy as np

    scores = np.where(np.arange(1_000_000) % 2, -1.0, 0.9)
    start = time.process_time()
    assert len(toxicity.passages(scores)) == 500_000
    assert len(toxicity.passages(-scores)) == 1
    assert time.process_time() - start < 60


def test_classifiers_learn_and_hold_on_new_texts(spark):
    rng = random.Random(5)
    plain = [f"word{i}" for i in range(200)]
    text = lambda bad: " ".join(rng.choices(plain, k=40) + ["awfulness"] * 3 * bad)
    rows = spark.createDataFrame([(text(i % 3 == 0), int(i % 3 == 0)) for i in range(300)], "text string, label int")
    new = table(spark, [text(i % 2) for i in range(40)] + [None, ""])
    model = toxicity.fit_toxicity(rows)
    scores = [r.s for r in new.orderBy("doc_id").select(model.score(F.col("text"))["score"].alias("s")).collect()]
    assert all((s > 0.5) == bool(i % 2) for i, s in enumerate(scores[:40])) and max(scores[40:]) < 0.5
    shouted = spark.createDataFrame([(t.upper() if i % 2 else t, i % 2) for i, t in enumerate(text(0) for _ in range(300))], "text string, label int")
    network = quality.fit_quality(shouted)
    new = table(spark, [text(0).upper() if i % 2 else text(0) for i in range(40)] + [None, "", "X" * 600_000])
    scores = [r.s for r in new.orderBy("doc_id").select(network.score(F.col("text")).alias("s")).collect()]
    assert all((s > 0.5) == bool(i % 2) for i, s in enumerate(scores[:40])) and all(0 <= s <= 1 for s in scores)
    for fit in (toxicity.fit_toxicity, quality.fit_quality):
        scored = new.select(fit(rows.limit(0)).score(F.col("text"))).collect()
        assert len(scored) == 43


def test_toxic_words_are_weighed_by_the_whole_corpus(spark):
    rows = spark.createDataFrame([(f"plain{i} " + "awfulness" * (i % 2), i % 2) for i in range(60)], "text string, label int")
    score = lambda corpus: toxicity.fit_toxicity(rows, table(spark, corpus)).scores.max()
    assert score(["awfulness", None]) > 0 > score(["other", None])


@pytest.mark.parametrize("at_once", [20_000, 3])
def test_nearest(spark, monkeypatch, at_once):
    monkeypatch.setattr(nearest, "QUERIES_AT_ONCE", at_once)
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(20)]) for i in range(80)]
    rows += [(100, None), (101, [None] * 20), (102, [float("nan")] * 20), (103, rows[0][1]), (104, [1.0])]
    vectors = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    found = sorted(tuple(r) for r in nearest.top_products(vectors, vectors.where("vec_id % 10 = 0"), 5).collect())
    good = {i: [int(1024 * x) for x in v] for i, v in rows if v and v[0] is not None and v[0] == v[0] and len(v) == 20}
    expected = []
    for q in (i for i in good if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert found == sorted(expected)


def test_urls(spark):
    rows = {
        "http://Example.com/en/1?x": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.net/es/4": ("a.net", "/es/4", "net/es/", "block"), "ftp://b.com": ("b.com", "", None, None),
        "http://b.com/": ("b.com", "/", "com/", "allow"), "no address": ("", "", None, None), None: ("", "", None, None),
        "http://a.org/x#y": ("a.org", "/x", None, None), "http://xcom/": ("xcom", "/", None, None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(rows)], "page_id bigint, url string")
    found = urls.judge_urls(pages).collect()
    assert len(found) == len(rows)
    for r in found:
        host, path, rule, verdict = rows[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"])
    assert {r.verdict for r in urls.judge_urls(pages, {}).collect()} == {"allow"}


def test_url_templates_tell_deeper_folders_apart(spark):
    rules = {"a.test/en/casino/": "block", "a.test/en/docs/": "allow"}
    paths = [f"en/{kind}/{user}/{i}" for kind in ("casino", "docs") for i, user in enumerate("abcdefghijklmnopqrstuvwxyz")]
    pages = spark.createDataFrame([(i, f"http://{host}/{p}") for host in ("a.test", "b.test") for i, p in enumerate(paths)],
                                  "page_id bigint, url string")
    found = urls.judge_urls(pages, rules).where("host = 'b.test'").collect()
    assert {(r.template, r.verdict) for r in found} == {("b.test/en/casino/*/*", "block"), ("b.test/en/docs/*/*", "allow")}


def test_private_data(spark):
    # Entities made up for this test.
    old = ["Ask Jo.Doe@mail.test or JO.DOE@MAIL.TEST.", "Call +1 (407) 555-7710 or 407-555-7710, not 407-555-7711.",
           "At 10.20.30.40, card 1234 5678 9012 3456", "Mrs. Lovelace met Mr. Lovelace2", None, "", "version 2.0 of 1999", "Госпожа Иванова"]
    found = {r.doc_id: r for r in private_data.replace_private_data(table(spark, old), "k", into="size").collect()}
    new = [found[i].text for i in range(len(old))]
    first, second = re.findall(r"[\w.]+@[\w.]+\w", new[0])
    assert first.lower() == second.lower() != "jo.doe@mail.test" and found[0]["size"] == 2
    a, b, c = re.fullmatch(r"Call \+1 \((\d{3}\) \d{3}-\d{4}) or (\d{3}-\d{3}-\d{4}), not (\d{3}-\d{3}-\d{4})\.", new[1]).groups()
    digits = lambda x: re.sub(r"\D", "", x)
    assert digits(a) == digits(b) != digits(c) and "555-77" not in new[1]
    assert re.fullmatch(r"At (\d{1,3}\.){3}\d{1,3}, card \d{4} \d{4} \d{4} \d{4}", new[2]) and "10.20.30.40" not in new[2]
    assert re.match(r"Mrs\. [A-Z][a-z]+na met Mr\. [A-Z]", new[3]) and re.fullmatch("Госпожа [А-Я][а-я]+на", new[7])
    assert new[4:7] == old[4:7] and found[4]["size"] == 0


def test_full_names(spark):
    # People made up for this test.
    old = ["Mr John Smith came. Then Mr. J. Smith and Mr. K. Smith left, and Mr Smith's dog.", "Mr John Brown", "Mrs Smith",
           "Herr Prof. Dr. Karl-Heinz von der Aue ging", "When Mr Smith I know met Mr Smith Mrs O'Hara", "Monsieur Jean DUPONT Jr."]
    new = {r.doc_id: r.text for r in private_data.replace_private_data(table(spark, old), "k").collect()}
    w = "([A-Z][a-z]+)"
    john, smith, j, smith_2, k, smith_3, smith_4 = re.fullmatch(
        rf"Mr {w} {w} came\. Then Mr\. ([A-Z])\. {w} and Mr\. ([A-Z])\. {w} left, and Mr {w}'s dog\.", new[0]).groups()
    assert smith == smith_2 == smith_3 == smith_4 and len({"J", "K", j, k}) >= 3 and j != k and j != "J"
    other, brown = re.fullmatch(rf"Mr {w} {w}", new[1]).groups()
    assert brown != smith and other == john and new[2] == f"Mrs {smith}a"
    assert re.fullmatch(rf"Herr Prof\. Dr\. {w} von der {w} ging", new[3])
    assert re.fullmatch(rf"When Mr {smith} I know met Mr {smith} Mrs {w}na", new[4])
    assert re.fullmatch(rf"Monsieur {w} [A-Z]+ Jr\.", new[5])
    assert not re.search("John|Smith|Brown|Karl|Heinz|Aue|Hara|Jean|DUPONT", " ".join(new.values()))


def test_phones_accounts_and_numbers_of_other_layouts(spark):
    # Numbers made up for this test.
    old = ["+44 20 7946 0958, +44 (0)20 7946 0958 and +43 20 7946 0958", "+33 1 23 45 67 89 12 times", "+49 30 1234567 10.20.30.40",
           "DE89370400440532013000 is DE89 3704 0044 0532 0130 00 AND", "GB29 NWBK 6016 1331 9268 19", "a,1234567890123456,123-45-6789,b",
           "9" * 25, "7" * 40 + "x", "1.4142135623731"]
    new = {r.doc_id: r.text for r in private_data.replace_private_data(table(spark, old), "k").collect()}
    shape = lambda text: re.sub("[0-9]", "0", text)
    assert all(shape(new[i]) == shape(old[i]) for i in (0, 1, 3, 5, 6, 7))
    digits = lambda text: re.sub(r"\D", "", text)
    first, again, other = re.split(", | and ", new[0])
    assert first.startswith("+44 ") and again.startswith("+44 (0)") and other.startswith("+43 ")
    assert digits(again.replace("(0)", "")) == digits(first) != "442079460958" and digits(other)[2:] != digits(first)[2:]
    assert new[1].startswith("+33 ") and new[1].endswith(" 12 times") and "23 45 67" not in new[1]
    assert re.fullmatch(r"\+49 \d\d \d{7} (\d{1,3}\.){3}\d{1,3}", new[2]) and "1234567" not in new[2] and "10.20.30.40" not in new[2]
    joined, spaced = new[3].removesuffix(" AND").split(" is ")
    assert joined == spaced.replace(" ", "") != "DE89370400440532013000" and joined.startswith("DE")
    assert re.fullmatch(r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d", new[4]) and new[4] != old[4]
    assert "1234567890123456" not in new[5] and "123-45-6789" not in new[5]
    assert new[6] != old[6] and new[7][:20] != "7" * 20 and new[8] == old[8]


def test_names_without_titles_and_ordinary_numbers(spark):
    # People and numbers made up for this test.
    old = ["Contact John Smith today", "Dr. Anna Meier and Mr Smith", "Ring 01 23 45 67 89 now", "The fund holds 1234567890 shares",
           "Account no. 1234567890", "card 4111111111111111 or 4111 1111 1111 1111", "DE89370400440532013000", "John went. Anna and Paul stay"]
    new = {r.doc_id: r.text for r in private_data.replace_private_data(table(spark, old), "k").collect()}
    w = "([A-Z][a-z]+)"
    smith = re.fullmatch(f"Contact {w} {w} today", new[0])[2]
    anna = re.fullmatch(rf"Dr\. {w} {w} and Mr {smith}", new[1])[1]
    assert anna.endswith("na") and not re.search("John|Smith|Anna|Meier", new[0] + new[1])
    assert re.fullmatch(r"Ring 0\d \d\d \d\d \d\d \d\d now", new[2]) and new[2] != old[2]
    assert new[3] == old[3] and new[7] == old[7] and re.fullmatch(r"Account no\. \d{10}", new[4]) and new[4] != old[4]
    joined, spaced = new[5].removeprefix("card ").split(" or ")
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(joined))]
    assert joined == spaced.replace(" ", "") != "4" + "1" * 15 and joined[0] == "4" and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0
    assert int("".join(str(int(c, 36)) for c in new[6][4:] + new[6][:4])) % 97 == 1 and new[6] != old[6]


def test_later_documents_keep_earlier_replacements(spark, monkeypatch):
    # With few names to draw from, whose replacement is taken depends on who came first.
    monkeypatch.setattr(private_data, "SYLLABLES", {script: own[:1] * 15 + own[1:2] for script, own in private_data.SYLLABLES.items()})
    path = scratch_path(spark, "dictionary")
    people = [f"Mr {a}{b}" for a in ("Ba", "Ko", "Mi") for b in ("rt", "lm", "nd", "st")]
    replaced = lambda own: {own[r.doc_id]: r.text for r in private_data.replace_private_data(table(spark, own), "k", dictionary=path).collect()}
    first = replaced(people[6:])
    second = replaced(people)
    assert {p: second[p] for p in first} == first and len(set(second.values())) == len(people)
    assert replaced(people) == second


def test_token_totals(spark):
    rng = random.Random(8)
    path = scratch_path(spark, "totals")
    schema = "source string, lang string, tokenizer string, action string, n_tokens bigint, old_tokens bigint, documents string"
    committed = {}
    assert token_totals.token_totals(spark, path).count() == 0
    for batch in ["one", "two", "one", "three", "two", "two"]:
        rows = [(rng.choice("ab"), rng.choice(["en", None]), "v1", rng.choice(["insert", "delete", "revise"]),
                 rng.choice([None, 3, 10]), rng.choice([None, 2]), "own") for _ in range(rng.choice([1, 20]))]
        committed[batch] = rows if len(committed) < 3 else []  # an emptied batch takes its old sums away
        token_totals.commit_changes(spark.createDataFrame(committed[batch], schema), path, batch)
        expected = {}
        for source, lang, version, action, n, old, _ in (r for own in committed.values() for r in own):
            total = expected.setdefault((source, lang, version), [0, 0])
            total[0] += {"insert": 1, "delete": -1, "revise": 0}[action]
            total[1] += {"insert": n or 0, "delete": -(n or 0), "revise": (n or 0) - (old or 0)}[action]
        found = {tuple(r)[:3]: [*r[3:]] for r in token_totals.token_totals(spark, path).collect()}
        assert found == {k: v for k, v in expected.items() if any(v)}
    with pytest.raises(Exception, match="unknown action"):
        token_totals.commit_changes(spark.createDataFrame([("a", "en", "v1", "drop", 1, 1, "own")], schema), path, "four")
    assert {tuple(r)[:3]: [*r[3:]] for r in token_totals.token_totals(spark, path).collect()} == found


def test_tokens_of_long_texts(spark, monkeypatch):
    count = lambda texts: [r.n for r in table(spark, texts).orderBy("doc_id").select(
        token_totals.count_tokens(F.col("text")).alias("n")).collect()]
    assert count([None, "", " " * 2_000_000]) == [0, 0, 2_000_000]
    text = "It's 12 odd  words,\n\n isn't it?   Yes!! " * 40
    whole = count([text])[0]
    monkeypatch.setattr(token_totals, "PART", 30)
    assert "".join(token_totals.text_parts(text)) == text and len([*token_totals.text_parts(text)]) > 20
    encoded = token_totals.vocabulary()
    assert sum(len(encoded.encode_ordinary(part)) for part in token_totals.text_parts(text)) == whole


def test_empty_tables_give_empty_results(spark):
    none = table(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id bigint, text string")
    model = pieces.read_model()
    results = [near_duplicates.near_duplicate_classes(none), near_duplicates.drop_near_duplicates(none),
               decontamination.drop_contaminated(none, items), licences.licence_passages(none), pieces.through_pieces(none, model),
               private_data.replace_private_data(none, "k"),
               urls.judge_urls(spark.createDataFrame([], "page_id bigint, url string"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_corpus_pipeline(spark, texts):
    import corpus_pipeline

    folder = scratch_path(spark, "tables")
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(len(texts))], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "one two three")], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == docs.columns
    kept = {r.doc_id for r in out.collect()}
    assert {0, 1, 3} <= kept and not {4, 5} & kept


def test_memory_for_shingles_depends_on_a_slice_of_the_text_only():
    texts = pa.array([f"{i} songs were played on day {i % 31}, and {i * 7} on the next one" for i in range(150_000)])
    tracemalloc.start()
    try:
        found = sum(len(shingle_sets(words, 5)[0]) for words in word_slices(texts, WHITE_SPACE))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 150_000 * 9
    assert most < 40_000_000
