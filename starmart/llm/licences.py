"""Finds licence names and notices in documents, also where a few words were added or left out.

Every pair of neighbouring words is hashed and joined with the word pairs of known phrases.  A
match votes for the diagonal "place in the document minus place in the phrase".  Exact phrases
collect all their votes on one diagonal; for longer notices, neighbouring diagonals are merged and
the passage is then verified by how much of the notice it covers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starmart.llm.words import NOT_ALPHANUMERIC, rolling, word_slices
from starmart.sources.tables import read_table

#: Names that decide a licence by themselves, with their labels; only exact occurrences count.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Notices that are also recognised when slightly altered, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license version 3": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is dedicated to the public domain": "public-domain",
    "under the terms of the gnu lesser general public license": "lgpl",
    "under the terms of the gnu library general public license": "lgpl",
    "under the terms of the gnu affero general public license": "agpl",
    "permission to use copy modify and distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "public-domain",
    "cc0 1 0 universal": "public-domain",
}
#: The Creative Commons licences, with the ways to write their conditions in words.
CREATIVE_COMMONS = {
    "by": ["attribution"],
    "by sa": ["attribution sharealike", "attribution share alike"],
    "by nc": ["attribution noncommercial", "attribution non commercial"],
    "by nd": ["attribution noderivatives", "attribution noderivs", "attribution no derivatives"],
    "by nc sa": ["attribution noncommercial sharealike", "attribution non commercial share alike"],
    "by nc nd": ["attribution noncommercial noderivatives", "attribution noncommercial noderivs",
                 "attribution non commercial no derivatives"],
}
# What follows the conditions is part of each notice, so that a licence isn't taken for one with fewer conditions.
for _short, _long in CREATIVE_COMMONS.items():
    for _version in ("4 0", "3 0", "2 5", "2 0", "1 0"):
        NOTICES[f"licensed under cc {_short} {_version}"] = "cc-" + _short.replace(" ", "-")
    for _words in _long:
        for _end in ("4 0", "3 0", "2 5", "2 0", "1 0", "license"):
            NOTICES[f"creative commons {_words} {_end}"] = "cc-" + _short.replace(" ", "-")
#: Diagonals at most this far apart belong to one passage.
NEAR = 2
#: The share of a notice's word pairs that a passage must hold.
LEAST_SHARE = 0.85


def _pairs(text: Column) -> Column:
    @F.arrow_udf("n_words: bigint, pairs: array<bigint>")
    def hashed(column: pa.Array) -> pa.Array:
        parts = []
        for words in word_slices(column, NOT_ALPHANUMERIC):
            n = np.maximum(words.counts - 1, 0)
            at = np.concatenate([[0], np.cumsum(n)])
            own = np.arange(at[-1]) + np.repeat(words.first[:-1] - at[:-1], n)
            pairs = rolling(words.hashes, 2)[own].view(np.int64)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(pairs))],
                ["n_words", "pairs"]))
        return pa.concat_arrays(parts)

    return hashed(text)


def _phrases(spark: SparkSession) -> DataFrame:
    """One row for each word pair of each known phrase: a fixed, small table."""
    rows = []
    for exact, phrases in ((True, NAMES), (False, NOTICES)):
        for phrase, label in phrases.items():
            [words] = word_slices(pa.array([phrase]), NOT_ALPHANUMERIC)
            pairs = rolling(words.hashes, 2).view(np.int64).tolist()
            rows += [(p, at, phrase, label, exact, len(pairs)) for at, p in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "pair bigint, at bigint, phrase string, label string, exact boolean, n_pairs bigint")


def licence_passages(docs: DataFrame) -> DataFrame:
    """All passages that name or quote a licence.

    docs: `doc_id` and `text`; other columns are ignored.  Returns doc_id, text_hash (which tells
    apart different texts under one id), label, exact, start and stop (in words, from 0) and share
    (of the phrase that the passage holds).  Null, empty and one-word texts have no passage.  Equal
    rows give their passages once.  A null id is kept as null.
    """
    pairs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.posexplode(_pairs(F.col("text"))["pairs"]).alias("place", "pair"))
    key = ["doc_id", "text_hash", "phrase", "label", "exact", "n_pairs"]
    diagonal = (pairs.join(F.broadcast(_phrases(docs.sparkSession)), "pair")
                .withColumn("diagonal", F.col("place") - F.col("at"))
                .groupBy(*key, "diagonal").agg(F.collect_set("at").alias("votes")))
    names = diagonal.where(F.col("exact") & (F.size("votes") == F.col("n_pairs"))).select(
        *key[:2], "label", "exact", F.col("diagonal").alias("start"),
        (F.col("diagonal") + F.col("n_pairs") + 1).alias("stop"), F.lit(1.0).alias("share"))
    along = Window.partitionBy(*key).orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > NEAR, F.lit(True))
    notices = (diagonal.where(~F.col("exact")).withColumn("far", far.cast("int"))
               .withColumn("passage", F.sum("far").over(along))
               .groupBy(*key, "passage").agg(
                   F.min(F.col("diagonal") + F.array_min("votes")).alias("start"),
                   F.max(F.col("diagonal") + F.array_max("votes") + 2).alias("stop"),
                   F.size(F.array_distinct(F.flatten(F.collect_set("votes")))).alias("held"))
               .withColumn("share", F.col("held") / F.col("n_pairs"))
               .where((F.col("share") >= LEAST_SHARE) & (F.col("stop") - F.col("start") <= 2 * F.col("n_pairs")))
               .select(*key[:2], "label", "exact", "start", "stop", "share"))
    return names.unionByName(notices)


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes, and where their names stand."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    exact = F.col("exact")
    labels = lambda which: F.concat_ws(",", F.array_sort(F.collect_set(which)))
    found = licence_passages(docs).groupBy("doc_id", "text_hash").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).alias("first_word"),
        F.max(F.when(exact, F.col("start"))).alias("last_word"),
        labels(F.when(exact, F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"),
        F.max("share").alias("score"))
    every = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"),
                        _pairs(F.col("text"))["n_words"].alias("n_words"))
    return every.join(found, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("n_base", F.lit(0).cast("bigint")).alias("n_base"),
        "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
