"""Labelled documents for training, split into folds by a hash of their ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: The most labelled documents that a model is trained on, and their longest total text.
MOST_ROWS = 12_000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, use: Column, rows: int = MOST_ROWS) -> DataFrame:
    """(text, label) of at most about `rows` labelled documents, spread evenly over ids by hash.

    `use` says which labels may be learned, as a condition on doc_id.  Null labels are left out and
    null texts count as empty.  The chosen labels are few, so they are sent to the documents, and
    no text is shuffled.
    """
    own = labels.where(use & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    share = rows / max(1, own.count())
    if share < 1:
        own = own.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(own), "doc_id").select("text", "label")
