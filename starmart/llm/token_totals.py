"""Keeps token totals by source, language and tokenizer version current as documents change.

Each batch of changes is reduced to signed sums.  These are stored and added to the stored totals, so a
commit reads the last totals and its own batch, however many batches came before.  The totals carry the
names of the batches that they hold: committing a batch again takes its old sums out and puts the new
ones in, so a job that was cut off can simply run again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.sinks.datasets import exists

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]
SUMS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
#: Longer texts are counted in parts of about this many characters, each ending before white space.
PART = 100_000
#: Where a text can be cut without changing its tokens.
CUT = re.compile(r"(?<=\S)(?=\s)")


def text_parts(text: str) -> Iterator[str]:
    """The text in parts that have the same tokens as the whole.

    Only a run of characters without a place to cut for twice PART is cut inside, since the
    tokenizer can't take runs of any length.
    """
    at = 0
    while len(text) - at > 2 * PART:
        cut = CUT.search(text, at + PART, at + 2 * PART)
        end = cut.start() if cut else at + 2 * PART
        yield text[at:end]
        at = end
    yield text[at:]


def _ranks(folder: str | None, name: str) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("counted", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def vocabulary(folder: str | None = None, name: str = RANKS) -> tiktoken.Encoding:
    """A byte-level vocabulary from a folder of tokenizers."""
    return _encoding(_ranks(folder, name))


def count_tokens(text: Column, folder: str | None = None, name: str = RANKS) -> Column:
    """Tokens of each text with a byte-level vocabulary from a folder of tokenizers; null has none."""
    ranks = _ranks(folder, name)

    @F.arrow_udf("bigint")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks)
        for column in columns:
            yield pa.array([sum(len(encoding.encode_ordinary(part)) for part in text_parts(x))
                            for x in column.fill_null("").to_pylist()], pa.int64())

    return count.asNondeterministic()(text)


def _latest(spark: SparkSession, path: str) -> int:
    """The number of the last finished totals, 0 before any."""
    if not exists(spark, path):
        return 0
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [f.getPath().getName() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    return max((int(n) for n in names if n.isdigit() and exists(spark, f"{path}/{n}/totals/_SUCCESS")), default=0)


def commit_changes(changes: DataFrame, path: str, batch: str) -> None:
    """Adds a batch of changes to the totals; under the name of an earlier batch, it takes that one's place.

    changes: source, lang, tokenizer, action, n_tokens and old_tokens; other columns are ignored.  An
    insert adds a document and its n_tokens, a delete takes both away, and a revision adds the
    difference between n_tokens and old_tokens.  Null counts are 0, and a null source, language or
    tokenizer is a group of its own.  Any other action is an error, which leaves the totals as they were.

    Each commit writes one numbered folder: the batch's sums, the batches held, and last the new totals,
    which make it count.  One job may commit at a time.
    """
    spark = changes.sparkSession
    n, old = (F.coalesce(F.col(c), F.lit(0)) for c in ("n_tokens", "old_tokens"))
    action = F.col("action")
    documents = F.when(action == "insert", 1).when(action == "delete", -1).when(action == "revise", 0).otherwise(
        F.raise_error(F.concat(F.lit("unknown action: "), F.coalesce(action, F.lit("null")))).cast("int"))
    tokens = F.when(action == "insert", n).when(action == "delete", -n).otherwise(n - old)
    last = _latest(spark, path)
    own = f"{path}/{last + 1}"
    changes.groupBy(*GROUP).agg(F.sum(documents).alias("documents"), F.sum(tokens).alias("tokens")).write.mode(
        "overwrite").parquet(f"{own}/sums")
    parts = [spark.read.schema(SUMS).parquet(f"{own}/sums")]
    held = spark.createDataFrame([(batch, last + 1)], "batch string, number int")
    if last:
        before = spark.read.schema("batch string, number int").parquet(f"{path}/{last}/batches")
        replaced = before.where(F.col("batch") == batch).first()
        if replaced:
            parts.append(spark.read.schema(SUMS).parquet(f"{path}/{replaced.number}/sums").withColumns(
                {c: -F.col(c) for c in ("documents", "tokens")}))
        parts.append(spark.read.schema(SUMS).parquet(f"{path}/{last}/totals"))
        held = held.unionByName(before.where(F.col("batch") != batch))
    held.coalesce(1).write.mode("overwrite").parquet(f"{own}/batches")
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    total.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents <> 0 or tokens <> 0").write.mode("overwrite").parquet(f"{own}/totals")


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all committed batches; empty groups are left out."""
    last = _latest(spark, path)
    return spark.read.schema(SUMS).parquet(f"{path}/{last}/totals") if last else spark.createDataFrame([], SUMS)
