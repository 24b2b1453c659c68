"""Prepares a corpus of documents for training, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame that is written as
Parquet and read again as the documents of the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from telegrid.llm.jaccard import jaccard_components
from telegrid.llm.mixing import mix_documents
from telegrid.llm.packing import pack_documents
from telegrid.llm.secret_scan import find_secrets, mask_secrets
from telegrid.llm.toxicity import fit_toxicity, harmless, held_out
from telegrid.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is not likely toxic, by a model learnt from the labels."""
    return harmless(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out()))


def with_chosen(docs: DataFrame, key: Column, chosen: DataFrame) -> DataFrame:
    """``doc``, a row of ``docs`` as a struct, with the columns of ``chosen`` for its key.

    ``chosen`` has a row for each wanted ``key`` and ``n``, how many rows of ``docs`` have it.  Of
    several, one is returned; only those are shuffled for it.
    """
    found = docs.select(F.struct("*").alias("doc"), key.alias("key")).join(chosen, "key")
    return found.where("n = 1").unionByName(found.where("n > 1").dropDuplicates(["key"]))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Rows are told apart by a hash of all their columns, as doc_ids may be null or repeated; the
    smallest hash of a group stays, and rows equal in all columns stay once.
    """
    key = F.xxhash64(*docs.columns)
    groups = jaccard_components(docs.select(key.alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("key")).agg(F.count("*").alias("n"))
    return with_chosen(docs, key, written(kept, "near-copies-kept")).select("doc.*")


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    masked = docs.withColumn("text", F.transform(F.array(find_secrets(F.col("text"))), lambda s: mask_secrets(F.col("text"), s))[0])
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    Rows equal in doc_id, source and text count as one that is taken as often as they are together.
    """
    taken = mix_documents(docs).groupBy(F.xxhash64("doc_id", "source", "text_hash").alias("key")).agg(
        F.count("*").alias("n"), F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    found = with_chosen(docs, F.xxhash64("doc_id", "source", F.xxhash64("text")), written(taken, "mix-taken"))
    return found.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' tokens, placed in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("secrets", mask_found_secrets),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Takes the documents of a folder through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
