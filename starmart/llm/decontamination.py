"""Finds test-set passages in training documents, to keep evaluations honest.

Every run of `window` consecutive words of a test item is a pattern; an item of fewer words is
one pattern.  Documents are searched for all patterns at once by the Wu-Manber method, over words
instead of letters: a shift table indexed by the hash of the last two words says how far the
search may jump, places with shift 0 select a bucket of patterns by their last and first words,
and the words themselves are then compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.llm.words import NOT_ALPHANUMERIC, Words, mix, word_slices
from starmart.session import checkpoint_root
from starmart.sources.tables import read_table

WINDOW = 13
#: Test items are searched for in sets of about this much text, so that a set always fits a task.
ITEM_SET_BYTES = 16 << 20
#: Slots of the shift table, as a power of two.
SHIFT_BITS = 20
#: Places of a document that one search pointer covers; pointers move in step.
LANE = 256

HITS = "n_words: bigint, spans: array<struct<start: bigint, stop: bigint>>, items: array<bigint>"


class Patterns:
    """Distinct word patterns of one length, and the items that hold each."""

    def __init__(self, windows: np.ndarray, owners: np.ndarray):
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        key = self._key(windows[:, :self.block], windows[:, -self.block:])
        order = np.lexsort([owners, *windows.T[::-1], key])
        windows, owners, key = windows[order], owners[order], key[order]
        new = np.ones(len(windows), bool)
        new[1:] = (windows[1:] != windows[:-1]).any(axis=1)
        self.windows, self.key = windows[new], key[new]
        self.owners, self.owned = owners, np.append(np.flatnonzero(new), len(owners))
        self.shift = np.full(1 << SHIFT_BITS, self.length - self.block + 1, np.uint8)
        for end in range(self.block, self.length + 1):
            np.minimum.at(self.shift, self._slot(self.windows[:, end - self.block:end]),
                          np.uint8(self.length - end))

    @staticmethod
    def _slot(words: np.ndarray) -> np.ndarray:
        h = words[:, 0] if words.shape[1] == 1 else mix(words[:, 0] * np.uint64(3) + words[:, 1])
        return (h & np.uint64((1 << SHIFT_BITS) - 1)).astype(np.int64)

    @staticmethod
    def _key(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
        out = np.zeros(len(head), np.uint64)
        for column in (*head.T, *tail.T):
            out = mix(out * np.uint64(5) + column)
        return out

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(place of the first word, pattern) of every occurrence within one text."""
        size, h, back = self.length, words.hashes, np.arange(1 - self.block, 1)
        places = np.maximum(words.counts - size + 1, 0)
        lanes = -(-places // LANE)
        text = np.repeat(np.arange(len(places)), lanes)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = words.first[text] + size - 1 + nth * LANE
        stop = np.minimum(at + LANE, words.first[text + 1])
        ends = [np.zeros(0, np.int64)]
        while len(at):
            shift = self.shift[self._slot(h[at[:, None] + back])]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        start = np.concatenate(ends) - size + 1
        key = self._key(h[start[:, None] + np.arange(self.block)], h[start[:, None] + size - 1 + back])
        low, high = np.searchsorted(self.key, key), np.searchsorted(self.key, key, side="right")
        start = np.repeat(start, high - low)
        pattern = np.arange(len(start)) - np.repeat(np.cumsum(high - low) - high, high - low)
        same = (h[start[:, None] + np.arange(size)] == self.windows[pattern]).all(axis=1)
        return start[same], pattern[same]


def patterns_of(texts: pa.Array, window: int) -> list[Patterns]:
    """The patterns of test items, by length; items are named by their position."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    base = 0
    for words in word_slices(texts, NOT_ALPHANUMERIC):
        for i, n in enumerate(words.counts):
            if size := min(int(n), window):
                own = words.hashes[words.first[i]:words.first[i + 1]]
                windows = np.lib.stride_tricks.sliding_window_view(own, size)
                found.setdefault(size, []).append((windows, np.full(len(windows), base + i)))
        base += len(words.counts)
    return [Patterns(np.concatenate([w for w, _ in x]), np.concatenate([o for _, o in x]))
            for _, x in sorted(found.items())]


def _lists(owner: np.ndarray, values: pa.Array, n: int) -> pa.ListArray:
    """One list for each of n texts, from values ordered by their owner."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)


def _search(words: Words, patterns: list[Patterns], ids: np.ndarray) -> pa.StructArray:
    n = len(words.counts)
    none = np.zeros(0, np.int64)
    cover, texts, items = np.zeros(len(words.hashes) + 1, np.int64), [none], [none]
    for p in patterns:
        start, pattern = p.find(words)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + p.length, -1)
        size = p.owned[pattern + 1] - p.owned[pattern]
        owner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - p.owned[pattern], size)
        texts.append(np.repeat(words.text_of(start), size))
        items.append(ids[p.owners[owner]])
    hit = np.zeros(len(cover) + 1, bool)
    hit[1:] = np.cumsum(cover) > 0
    begin, end = hit[1:-1] & ~hit[:-2], hit[1:-1] & ~hit[2:]
    edges = words.first[(words.first > 0) & (words.first < len(words.hashes))]
    begin[edges] |= hit[edges + 1]
    end[edges - 1] |= hit[edges]
    begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
    text = words.text_of(begin)
    spans = pa.StructArray.from_arrays(
        [pa.array(begin - words.first[text]), pa.array(end - words.first[text])], ["start", "stop"])
    pairs = np.unique(np.array([np.concatenate(texts), np.concatenate(items)]), axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(words.counts, pa.int64()), _lists(text, spans, n), _lists(pairs[0], pa.array(pairs[1]), n)],
        ["n_words", "spans", "items"])


def _hits(text: Column, ids: np.ndarray, texts: pa.Array, window: int) -> Column:
    patterns = patterns_of(texts, window)

    @F.arrow_udf(HITS)
    def search(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([_search(words, patterns, ids) for words in word_slices(column, NOT_ALPHANUMERIC)])

    return search.asNondeterministic()(text)


def mark_test_passages(docs: DataFrame, items: DataFrame, into: str = "test_passages",
                       window: int = WINDOW) -> DataFrame:
    """Adds to each document the word ranges that occur in test items, and those items' ids.

    docs: any table with `text`; items: `item_id` and `text`.  Adds the struct column `into`
    (replacing a column of that name): n_words, spans (start and stop in words, merged where
    patterns overlap) and items (distinct ids, ascending).  Null or wordless texts have no words
    and no spans; so have all documents if there are no items.  Items without an id or text are
    left out; repeated items count once.  Row count, order and other columns stay.

    The items are gathered in sets of bounded size.  Past one set, documents pass once for each,
    with their marks so far kept in the checkpoint folder.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = 1 + size // ITEM_SET_BYTES
    names = [f"{into} of set {i}" for i in range(sets)]
    for i, name in enumerate(names):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(sets)) == i).toArrow()
        docs = docs.withColumn(name, _hits(
            F.col("text"), own["item_id"].to_numpy(), own["text"].combine_chunks(), window))
        if i < sets - 1:
            checkpoint_root(spark)
            docs = docs.checkpoint()
    if sets == 1:
        return docs.drop(into).withColumnRenamed(names[0], into)
    part = [F.col(f"`{n}`") for n in names]
    merged = F.struct(part[0]["n_words"].alias("n_words"),
                      _union(F.flatten(F.array(*[p["spans"] for p in part]))).alias("spans"),
                      F.array_sort(F.array_distinct(F.flatten(F.array(*[p["items"] for p in part])))).alias("items"))
    return docs.withColumn(into, merged).drop(*names)


def _union(spans: Column) -> Column:
    """Word ranges with overlapping and touching ones merged."""
    last = lambda done: F.element_at(done, -1)
    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), lambda done, x: F.when(
        (F.size(done) > 0) & (x["start"] <= F.get(done, F.size(done) - 1)["stop"]),
        F.concat(F.slice(done, F.lit(1), F.size(done) - 1),
                 F.array(F.struct(last(done)["start"].alias("start"),
                                  F.greatest(last(done)["stop"], x["stop"]).alias("stop")))))
        .otherwise(F.concat(done, F.array(x))))


def hit_words(marks: Column) -> Column:
    """How many words of a document lie in test passages."""
    return F.aggregate(marks["spans"], F.lit(0).cast("bigint"), lambda n, x: n + x["stop"] - x["start"])


def is_contaminated(marks: Column) -> Column:
    """At least one word in twenty lies in a test passage."""
    n = hit_words(marks)
    return (n > 0) & (20 * n >= marks["n_words"])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's share of words that occur in benchmark items, and a digest of those items."""
    docs = mark_test_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                              read_table(spark, data_dir, "benchmark"))
    marks = F.col("test_passages")
    names = F.array_sort(marks["items"].cast("array<string>"))
    return docs.select(
        "doc_id", marks["n_words"].alias("n_words"), hit_words(marks).alias("n_hit"),
        F.size(names).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        is_contaminated(marks).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that don't repeat test passages, with their columns as they were."""
    name = "test passages of the document"
    return mark_test_passages(docs, items, into=name).where(~is_contaminated(F.col(f"`{name}`"))).drop(name)
