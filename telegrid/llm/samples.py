"""Bounded samples of labelled texts for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: dict[tuple[int, ...], int], learn: Column | None = None) -> DataFrame:
    """``doc_id, text`` and the label of at most ``most[values]`` documents whose label is one of ``values``.

    The documents with the smallest hashes of doc_id are taken, so reruns agree.  They are
    chosen by id alone; only their texts are read.  ``learn`` may rule out ids.  Rows without
    doc_id, text or label are left out.
    """
    known = docs.select("doc_id").join(labels.select("doc_id", F.col(label).cast("int").alias(label)), "doc_id").distinct()
    known = known.where(learn) if learn is not None else known
    chosen = [known.where(F.col(label).isin(*values)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for values, n in most.items()]
    for more in chosen[1:]:
        chosen[0] = chosen[0].unionByName(more)
    # As many rows as ``most`` allows.
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0]), "doc_id").where(F.col("text").isNotNull())
