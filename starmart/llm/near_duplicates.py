"""Finds all documents that share at least three quarters of their word 5-grams (Jaccard join).

Two sets that are alike enough must share elements among the first ones of each, in any one order
for all sets.  The join works on these prefixes:

1. Documents with the same prefix and set size form one group, so copies cost no more than one text.
2. Only prefix elements that several documents hold matter.  A group with too few of them has no
   partner; of the others' the rarest are compared, and groups that share one are tied together.
3. Tied groups are expanded to their distinct texts.  Where these are too many to compare, such as the
   pages of a site with one long footer, step 2 is repeated with their whole sets.  A footer ties no texts
   then unless it makes up most of them.
4. Texts that are still tied are verified against each other exactly, in blocks of bounded size.

Groups are tied to the smallest group that holds an element, and verified texts to the smallest one
that they are linked with, so the number of rows never grows with the pairs within a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.llm.components import connected_components
from starmart.llm.words import WHITE_SPACE, mix, shingle_sets, word_slices
from starmart.session import scratch_path
from starmart.sinks.datasets import remove_own
from starmart.sources.tables import read_table

WORDS = 5
#: Two sets are alike when this share (in hundredths) of their union is common.
ALIKE = 75
#: Prefixes are longer than one common element needs, by this share of the set, so that more must be common.
EXTRA = 0.12
#: Texts and shingles verified together.
TEXTS_TOGETHER, SHINGLES_TOGETHER = 1500, 1_500_000
#: Chosen texts are sent to all tasks up to this number of ids, and joined by a shuffle beyond it.
IDS_TO_ALL = 300_000
#: Elements held by more texts than this are compared as a matrix, others pair by pair.
FEW = 12


def _least_common(size: np.ndarray | Column) -> np.ndarray | Column:
    """Prefix elements that a set of this size shares with any partner; a partner may be smaller by ALIKE."""
    if isinstance(size, Column):
        return F.greatest(F.lit(1), F.floor(F.ceil(size * (ALIKE / 100) - 1e-9) * EXTRA)).cast("int")
    return np.maximum(1, np.floor(size * EXTRA)).astype(np.int64)


def _sets(text: Column, whole: bool = False) -> Column:
    """Set size, two hashes of the whole set, one of its group, and the prefix, or else the whole set."""
    @F.arrow_udf("size: bigint, one: bigint, two: bigint, group: bigint, prefix: array<bigint>")
    def sets(column: pa.Array) -> pa.Array:
        parts = []
        for words in word_slices(column, WHITE_SPACE):
            values, at = shingle_sets(words, WORDS)
            size = np.diff(at)
            length = size if whole else np.minimum(size, size - np.ceil(size * ALIKE / 100).astype(np.int64) + _least_common(size))
            start = np.cumsum(length) - length
            own = np.arange(length.sum()) + np.repeat(at[:-1] - start, length)
            total = lambda v, a, b: (c := np.concatenate([np.zeros(1, np.uint64), np.cumsum(v, dtype=np.uint64)]))[b] - c[a]
            one, two = (total(mix(values * np.uint64(k)), at[:-1], at[1:]) for k in (3, 5))
            prefix = values[own]
            group = mix(total(mix(prefix * np.uint64(7)), start, start + length) + size.astype(np.uint64))
            parts.append(pa.StructArray.from_arrays(
                [pa.array(size), *(pa.array(x.view(np.int64)) for x in (one, two, group)),
                 pa.ListArray.from_arrays(pa.array(np.append(start, length.sum()), pa.int32()), pa.array(prefix.view(np.int64)))],
                ["size", "one", "two", "group", "prefix"]))
        return pa.concat_arrays(parts)

    return sets.asNondeterministic()(text)


def _tied_groups(groups: DataFrame, common: Column) -> DataFrame:
    """(node, component) of groups that may hold alike texts: `common` elements of theirs at least."""
    spark = groups.sparkSession
    elements = groups.select("group", "size", F.explode("prefix").alias("element"))
    shared = elements.groupBy("element").agg(F.count("*").alias("n")).where("n > 1")
    held = F.array_sort(F.collect_set(F.struct("n", "element")))
    rare = (elements.join(shared, "element").groupBy("group", "size").agg(held.alias("held"))
            .where(F.size("held") >= common)
            .select("group", F.explode(F.slice("held", F.lit(1), F.size("held") - common + 1)["element"]).alias("element")))
    path = scratch_path(spark, "rare-elements")
    rare.write.parquet(path)
    rare = spark.read.parquet(path)
    first = rare.groupBy("element").agg(F.min("group").alias("first"))
    tied = connected_components(rare.join(first, "element").select("group", "first"))
    remove_own(spark, path)  # the components have their own tables
    return tied


def tied_texts(docs: DataFrame, full: DataFrame, texts: DataFrame) -> DataFrame:
    """(component, first_id, size) of every distinct text; only texts of one component can be alike."""
    tied = _tied_groups(full.select("group", "size", "prefix"), _least_common(F.col("size")))
    path = scratch_path(docs.sparkSession, "tied-texts")
    texts.join(tied, texts["group"] == tied["node"], "left").select(
        F.coalesce("component", "group").alias("component"), "first_id", "size").write.parquet(path)
    members = docs.sparkSession.read.parquet(path)
    crowded = members.groupBy("component").count().where(F.col("count") > TEXTS_TOGETHER).select("component")
    if crowded.isEmpty():
        return members
    path = scratch_path(docs.sparkSession, "whole-sets")
    docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(
        members.join(crowded, "component").select(F.col("first_id").alias("doc_id")), "doc_id").select(
        F.col("doc_id").alias("group"), _sets(F.col("text"), whole=True).alias("s")).select(
        "group", "s.size", "s.prefix").write.parquet(path)
    whole = docs.sparkSession.read.parquet(path)
    again = _tied_groups(whole, F.ceil(F.col("size") * (ALIKE / 100) - 1e-9).cast("int"))
    remove_own(docs.sparkSession, path)
    return members.join(crowded, "component", "left_anti").unionByName(
        members.join(crowded, "component").join(again.select(F.col("node").alias("first_id"), F.col("component").alias("closer")),
                                                "first_id", "left").select(
            F.xxhash64(F.lit("whole sets"), F.coalesce("closer", "first_id")).alias("component"), "first_id", "size"))


def _linked(table: pa.Table) -> pa.Table:
    """(a, b): each text of a block with links, and the smallest id that it is linked with through others."""
    ids, of = table["doc_id"].to_numpy(), table["component"].to_numpy()
    order = np.argsort(of, kind="stable")
    table, ids, of = table.take(pa.array(order)), ids[order], of[order]
    values, at = [], [np.zeros(1, np.int64)]
    for words in word_slices(table["text"].combine_chunks(), WHITE_SPACE):
        v, a = shingle_sets(words, WORDS)
        values.append(v)
        at.append(a[1:] + at[-1][-1])
    values, at = np.concatenate(values), np.concatenate(at)
    edges = []
    starts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
    for low, high in zip(starts, np.append(starts[1:], len(of)), strict=True):
        if high - low > 1:
            a, b = _alike(values[at[low]:at[high]], at[low:high + 1] - at[low])
            label = np.arange(high - low)
            while len(a):
                least, new = np.minimum(label[a], label[b]), label.copy()
                np.minimum.at(new, a, least)
                np.minimum.at(new, b, least)
                if np.array_equal(new, label):
                    break
                label = new
            smallest = np.full(len(label), np.iinfo(np.int64).max)
            np.minimum.at(smallest, label, ids[low:high])
            own = ids[low:high] != smallest[label]
            edges.append(np.stack([ids[low:high][own], smallest[label][own]]))
    a, b = np.concatenate([*edges, np.zeros((2, 0), np.int64)], axis=1)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _alike(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of sets that are alike enough."""
    n = len(at) - 1
    size, owner = np.diff(at), np.repeat(np.arange(n), np.diff(at))
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    held = np.diff(np.append(first, len(values)))
    common = np.zeros((n, n), np.float32)
    few = np.repeat((held > 1) & (held <= FEW), held)
    element, own = np.repeat(np.arange(len(first)), held)[few], owner[few]
    for step in range(1, FEW):
        same = np.flatnonzero(element[step:] == element[:-step])
        if not len(same):
            break
        np.add.at(common, (own[same], own[same + step]), 1)
    many = np.flatnonzero(held > FEW)
    for i in range(0, len(many), 2048):
        part = many[i:i + 2048]
        row = np.repeat(np.arange(len(part)), held[part])
        place = np.arange(len(row)) - np.repeat(np.cumsum(held[part]) - held[part] - first[part], held[part])
        table = np.zeros((n, len(part)), np.float32)
        table[owner[place], row] = 1
        common += np.triu(table @ table.T, 1)
    either = size[:, None] + size - common
    return np.nonzero((common > 0) & (100 * common >= ALIKE * either))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    docs: `doc_id` (a whole number) and `text`; other columns are ignored.  component_id is the
    smallest id that a document is linked with, directly or through others, itself included; links
    are exact.  A text of one to four words has one shingle of all its words.  Null and wordless
    texts have none and are linked with nothing.  Rows that repeat an id are linked by either text.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "shingle-sets")
    docs.select("doc_id", _sets(F.col("text")).alias("s")).select("doc_id", "s.*").write.parquet(path)
    sets = spark.read.parquet(path)
    full = sets.where("size > 0")
    texts = full.groupBy("one", "two").agg(
        F.min("doc_id").alias("first_id"), F.first("group").alias("group"), F.first("size").alias("size"))
    members = tied_texts(docs, full, texts)
    blocks = members.groupBy("component").agg(F.count("*").alias("texts"), F.sum("size").alias("shingles")).where("texts > 1")
    part, parts = F.pmod(F.xxhash64("first_id"), F.col("parts")), F.ceil(F.greatest(
        F.col("texts") / TEXTS_TOGETHER, F.col("shingles") / SHINGLES_TOGETHER)).cast("int")
    total = blocks.agg(F.sum("shingles")).first()[0] or 0
    small = F.pmod(F.xxhash64("component"), F.lit(8 + 4 * total // SHINGLES_TOGETHER))
    chosen = members.join(blocks.withColumn("parts", parts), "component").select(
        "component", "first_id", F.explode(F.when(F.col("parts") == 1, F.array(F.struct(small.alias("i"), F.lit(-1).cast("bigint").alias("j"))))
                                           .otherwise(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
                                               F.least(part, other).cast("bigint").alias("i"), F.greatest(part, other).cast("bigint").alias("j"))))).alias("block"))
    path = scratch_path(spark, "texts-to-verify")
    chosen.write.parquet(path)
    chosen = spark.read.parquet(path)
    if chosen.count() <= IDS_TO_ALL:
        chosen = F.broadcast(chosen)
    links = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
             .join(chosen, F.col("doc_id") == F.col("first_id"))
             .groupBy(F.when(F.col("block.j") >= 0, F.col("component")), "block")
             .applyInArrow(_linked, "a bigint, b bigint"))
    found = connected_components(links)
    texts = texts.select("one", "two", "first_id").join(found, F.col("first_id") == F.col("node"), "left").select(
        "one", "two", F.coalesce("component", "first_id").alias("component_id"))
    return full.select("doc_id", F.col("size").alias("n_shingles"), "one", "two").join(texts, ["one", "two"]).select(
        "doc_id", "n_shingles", "component_id").unionAll(
            sets.where("size = 0").select("doc_id", F.col("size"), F.col("doc_id")))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and the smallest id among its near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; others stay as they are."""
    extra = near_duplicate_classes(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])
