"""Finds pairs of texts that differ by a few typing errors, such as titles with their artists.

If a text is cut into one part more than it has errors, one part at least is free of them.  Listed
pairs are therefore filed under their parts, and an asked pair looks under the parts it would have in
common with them, at the few places to which errors can have moved these.  The errors are shared out
between the two texts in every possible way, and each way looks for a part of both texts at once, so
the many titles of one artist, or the many songs of one title, aren't all compared with each other.
What is found is then measured exactly; nothing within the limit is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _part(length: Column, i: int, parts: int) -> Column:
    """Where part ``i`` of a text of this length begins, from 0."""
    return F.floor(length * i / parts).cast("int")


def _filed_parts(text: str, errors: int) -> Column:
    """A hash for each of the ``errors`` + 1 parts of a text, with its number and the text's length."""
    n, parts = F.length(text), errors + 1
    return F.array(*[
        F.xxhash64(F.lit(i), n, F.col(text).substr(_part(n, i, parts) + 1, _part(n, i + 1, parts) - _part(n, i, parts)))
        for i in range(parts)])


def _sought_parts(text: str, errors: int) -> Column:
    """The hashes under which texts with at most ``errors`` differences from this one can be filed.

    Errors before a part move it, and so do those after it, seen from the end.  A part that moved
    further than there are parts on that side leaves another part without errors, which is found instead."""
    parts, found = errors + 1, []
    for longer in range(-errors, errors + 1):  # by how much this text is longer than the filed one
        n = F.length(text) - longer
        for i in range(parts):
            for moved in range(-i, i + 1):
                if abs(moved - longer) <= errors - i:
                    start, size = _part(n, i, parts) + moved, _part(n, i + 1, parts) - _part(n, i, parts)
                    fits = (n >= 0) & (start >= 0) & (start + size <= F.length(text))
                    found.append(F.when(fits, F.xxhash64(F.lit(i), n, F.col(text).substr(start + 1, size))))
    return F.array_compact(F.array(*found))


def _with_keys(pairs: DataFrame, parts_of, texts: tuple[str, str], errors: int) -> DataFrame:
    """A row for each key of a pair: for each way to share out the errors, a part of one text with one of the other."""
    def way(first: int) -> Column:
        return F.flatten(F.transform(f"parts_0_{first}", lambda a: F.transform(
            f"parts_1_{errors - first}", lambda b: F.xxhash64(F.lit(first), a, b))))

    parts = {f"parts_{i}_{n}": parts_of(text, n) for i, text in enumerate(texts) for n in range(errors + 1)}
    keys = F.array_distinct(F.flatten(F.array(*[way(first) for first in range(errors + 1)])))
    return pairs.withColumns(parts).select(*texts, F.explode(keys).alias("key"))


def closest_pairs(asked: DataFrame, listed: DataFrame, texts: tuple[str, str], errors: int) -> DataFrame:
    """The listed pairs of texts nearest to each asked pair, if at most ``errors`` characters differ.

    Both tables have the two text columns; rows with a null there match nothing and repeated rows count
    once.  Characters inserted, deleted or replaced count, in both texts together.  Returns the asked
    pair, the listed one as ``near_<name>``, and ``distance``; pairs equally near all stay."""
    near = tuple(f"near_{c}" for c in texts)
    # A pair has many keys, so even few pairs are spread over all tasks.
    tasks = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = asked.select(*texts).dropna().repartition(tasks, *texts).distinct()
    listed = listed.select(*[F.col(c).alias(n) for c, n in zip(texts, near)]).dropna().distinct()
    apart = [F.levenshtein(F.col(c), F.col(n), errors) for c, n in zip(texts, near)]  # -1: more than that
    total = apart[0] + apart[1]
    found = (_with_keys(asked, _sought_parts, texts, errors)
             .join(_with_keys(listed, _filed_parts, near, errors), "key")
             .where((apart[0] >= 0) & (apart[1] >= 0) & (total <= errors)))
    once = found.groupBy(*texts, *near).agg(F.first(total).alias("distance"))
    place = F.rank().over(Window.partitionBy(*texts).orderBy("distance"))
    return once.withColumn("place", place).where(F.col("place") == 1).select(*texts, *near, "distance")
