"""Prepare a text corpus for training: drop toxic and duplicate text, mix sources, pack.

Each stage maps a table of documents to the next and works on all that the stage before it
kept; ``run`` writes every stage's result to shared storage and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import best_fit, mixing, near_duplicates, substrings, toxicity
from ledgerline.session import materialize
from ledgerline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose chance of being toxic is below 0.3."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.keep_clean(docs, toxicity.train(docs.select("doc_id", "text"), labels), threshold=0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles.

    Every row is a document of its own, also if its id is null or repeated.  The row with the
    least id stays.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered")
    groups = near_duplicates.near_duplicate_groups(rows.select("row", "document.text"), width=5, percent=80, id_column="row")
    ids = rows.select("row", "document.doc_id")
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that also stand elsewhere."""
    out = substrings.remove_repeats(docs, width=35, carried=docs.columns)
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return out.select(*(new.get(c, F.col(f"carried.`{c}`")).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.repeat_documents(docs, weights=(1, 2, 3), most=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every document with their places in training sequences."""
    return best_fit.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
