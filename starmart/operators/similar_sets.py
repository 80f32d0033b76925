"""Finds items with similar sets of members, such as songs with nearly the same listeners.

Comparing every two items of a member costs the square of its items, so items are compared only if
they were filed under the same pair of members.  Each item is filed under a fixed number of pairs at
most, which min-hashing picks: the members with the smallest values of two hash functions.  Similar
sets have many such members in common, and small sets are filed under nearly all of their pairs.
What is found is then counted exactly.

Popular items share a pair with many others that are hardly alike, and counting costs as much as such
a set has members.  So of two large sets, the chosen members are compared first: the share of hash
functions that chose the same member estimates the similarity.

Items with equal sets are compared as one.  Where more items share a pair than can be compared with
each other, they are filed again under triples, and neighbours by size are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import scratch_path

#: Hash functions, and so the most pairs that an item is filed under.
HASHES = 64
#: The most different sets that are compared with each other under one pair.
SHELF = 256
#: The part of the wanted similarity that the estimate for two large sets must reach for them to be counted.
ESTIMATED = 2 / 3
_LOW = (1 << 32) - 1


def _smallest(member: str) -> list[Column]:
    """For each hash function, its smallest value with the member it belongs to in the lower half."""
    own = F.xxhash64(member).bitwiseAND(F.lit(_LOW))
    return [F.min(F.shiftleft(F.hash(member, F.lit(i)).cast("bigint"), 32).bitwiseOR(own)).alias(f"_m{i}")
            for i in range(HASHES)]


def _filed(sets: DataFrame) -> DataFrame:
    """(set_id, size, sketch, key): each set under pairs of members, or triples where a pair has too many sets.

    ``sketch`` has seven bits of each chosen member; sets of up to HASHES members have none."""
    def key(*members: Column) -> Column:
        return F.xxhash64(F.array_sort(F.array(*members)))

    after = F.concat(F.slice("chosen", 2, HASHES - 1), F.slice("chosen", 1, 1))
    pairs = F.filter(F.arrays_zip(F.col("chosen").alias("a"), after.alias("b")), lambda p: p["a"] != p["b"])
    sketch = F.when(F.col("size") > HASHES, F.transform("chosen", lambda m: m.bitwiseAND(F.lit(127)).cast("tinyint"))).alias("sketch")
    by_pair = sets.select("set_id", "size", sketch, F.explode(F.array_distinct(
        F.transform(pairs, lambda p: key(p["a"], p["b"])))).alias("key"))
    crowded = by_pair.groupBy("key").count().where(F.col("count") > SHELF).select("key")
    by_triple = by_pair.join(crowded, "key", "left_semi").join(sets.select("set_id", "chosen"), "set_id").select(
        "set_id", "size", "sketch", F.explode(F.array_distinct(F.transform(
            "chosen", lambda m: F.xxhash64(F.col("key"), m)))).alias("key"))
    return by_pair.join(crowded, "key", "left_anti").unionByName(by_triple)


def _candidates(filed: DataFrame, least: float) -> DataFrame:
    """Pairs (small, large) of sets that share a shelf and whose sizes and sketches allow the similarity."""
    place = F.row_number().over(Window.partitionBy("key").orderBy("size", "set_id"))
    shelved = filed.withColumn("shelf", F.floor((place - 1) / SHELF))
    a = shelved.select("key", "shelf", F.col("set_id").alias("small"), F.col("size").alias("small_size"),
                       F.col("sketch").alias("small_sketch"))
    b = shelved.select("key", "shelf", F.col("set_id").alias("large"), F.col("size").alias("large_size"),
                       F.col("sketch").alias("large_sketch"))
    same = F.size(F.filter(F.zip_with("small_sketch", "large_sketch", lambda x, y: x == y), lambda equal: equal))
    alike = F.col("small_sketch").isNull() | (same >= ESTIMATED * least * HASHES)
    first = F.struct("small_size", "small") < F.struct("large_size", "large")
    return a.join(b, ["key", "shelf"]).where(first & (F.col("small_size") >= least * F.col("large_size")) & alike).select(
        "small", "small_size", "large", "large_size").distinct()


def most_similar(pairs: DataFrame, item: list[str], member: str, best: int = 5, least: float = 0.3,
                 least_common: int = 2) -> DataFrame:
    """The ``best`` most similar other items of each item, by common members over members of either.

    ``pairs`` holds item and member columns, without nulls; repeats count once.  Returns the item
    columns, the same as ``similar_<name>``, ``common``, ``similarity`` and ``rank``.  Rows have at
    least ``least_common`` (2 or more) common members and ``least`` similarity, both exact; a few
    may be missing."""
    spark = pairs.sparkSession
    folder = scratch_path(spark, "similar-sets")
    members = pairs.select(*item, member).distinct()
    set_id = F.concat(F.hex(F.bit_xor(F.xxhash64(member))), F.lit("-"), F.hex(F.bit_xor(F.xxhash64(F.lit(1), member))))
    (members.groupBy(*item).agg(F.count("*").alias("size"), set_id.alias("set_id"), *_smallest(member))
     .where(F.col("size") >= least_common)
     .select(*item, "size", "set_id", F.array(*[F.col(f"_m{i}").bitwiseAND(F.lit(_LOW)) for i in range(HASHES)])
             .alias("chosen")).write.parquet(f"{folder}/items"))
    items = spark.read.parquet(f"{folder}/items")

    # a few items stand for all that have the same set: one more than are wanted, as an item skips itself
    place = F.row_number().over(Window.partitionBy("set_id").orderBy(*item))
    items.withColumn("place", place).where(F.col("place") <= best + 1).write.parquet(f"{folder}/examples")
    examples = spark.read.parquet(f"{folder}/examples")
    sets = examples.where("place = 1")

    # the smaller set's members are looked up in the larger one, so no set is ever held as a whole
    held = members.join(sets.select(*item, "set_id"), item).select("set_id", member)
    candidates = _candidates(_filed(sets), least)
    common = (candidates.join(held.withColumnRenamed("set_id", "small"), "small")
              .join(held.withColumnRenamed("set_id", "large"), ["large", member])
              .groupBy("small", "small_size", "large", "large_size").agg(F.count("*").alias("common")))
    similarity = F.col("common") / (F.col("small_size") + F.col("large_size") - F.col("common"))
    common.withColumn("similarity", similarity).where(
        (F.col("similarity") >= least) & (F.col("common") >= least_common)).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    both = links.select(F.col("small").alias("set_id"), F.col("large").alias("other"), "common", "similarity").unionAll(
        links.select("large", "small", "common", "similarity"))
    names = examples.select(F.col("set_id").alias("other"), "size", *[F.col(c).alias(f"similar_{c}") for c in item])
    order = [F.desc("similarity"), *[f"similar_{c}" for c in item]]
    elsewhere = both.join(names.drop("size"), "other").withColumn(
        "place", F.row_number().over(Window.partitionBy("set_id").orderBy(*order))).where(F.col("place") <= best)
    columns = ["set_id", *[f"similar_{c}" for c in item], "common", "similarity"]
    near = elsewhere.select(*columns).unionByName(names.select(
        F.col("other").alias("set_id"), *columns[1:-2], F.col("size").alias("common"), F.lit(1.0).alias("similarity")))
    itself = F.lit(True)
    for c in item:
        itself = itself & (F.col(c) == F.col(f"similar_{c}"))
    ranked = items.select(*item, "set_id").join(near, "set_id").where(~itself).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*item).orderBy(*order)))
    return ranked.where(F.col("rank") <= best).select(*item, *[f"similar_{c}" for c in item], "common", "similarity", "rank")
