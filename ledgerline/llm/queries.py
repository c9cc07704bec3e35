"""Corpus jobs over the tables below a folder, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import backoff, best_fit, importance, lines, maxscore, mixing, near_duplicates, neighbours, substrings, suffixes, toxicity, warc
from ledgerline.sources.tables import read_table


def passage_removal(spark: SparkSession, path: str) -> DataFrame:
    """Words left in each document once passages of 35 repeated words are gone."""
    out = substrings.remove_repeats(read_table(spark, path, "documents"), width=35)
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def byte_repeat_removal(spark: SparkSession, path: str) -> DataFrame:
    """Bytes left in each document once strings of 200 repeated bytes are gone."""
    out = suffixes.remove_repeated_bytes(read_table(spark, path, "documents"), width=200)
    return out.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate group of each document: three-word shingles, similarity 0.85 or more."""
    return near_duplicates.near_duplicate_groups(read_table(spark, path, "documents"), width=3, percent=85)


def language_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Log-probability of every document; a fifth of the documents, by id, is held out of training."""
    return backoff.score_texts(read_table(spark, path, "documents"), lambda doc_id: F.crc32(doc_id.cast("string")) % 5 == 1)


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """Words that each document gives to a mix of sources weighted 1, 2, 3 in turn."""
    return mixing.mix_sources(read_table(spark, path, "documents"), weights=(1, 2, 3), most=3).select("doc_id", "size", "source_size", "target", "taken", "copies")


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Place of every document in training sequences of 512 to 8192 words."""
    return best_fit.pack_documents(read_table(spark, path, "documents"))


def best_inner_products(spark: SparkSession, path: str) -> DataFrame:
    """The ten embeddings with the highest inner product, for every hundredth embedding."""
    return maxscore.top_k(read_table(spark, path, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter of the ids are held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    out = toxicity.classify(read_table(spark, path, "documents"), read_table(spark, path, "labels"), held_out, threshold=0.3)
    return out.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Archive all pages as WARC bundles, and describe the records read back from them."""
    records = warc.read_records(warc.write_bundles(read_table(spark, path, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """The five nearest embeddings by cosine, for every fiftieth embedding."""
    return neighbours.nearest(read_table(spark, path, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def shared_line_removal(spark: SparkSession, path: str) -> DataFrame:
    """What is left of each document once lines held by five documents stay in one of them only."""
    documents = read_table(spark, path, "documents")
    out = lines.keep_lines(documents, lines.repeated_lines(documents, min_length=40, min_documents=5))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, path: str) -> DataFrame:
    """Likeness of every document to the benchmark texts, and the tenth that is drawn for it."""
    out = importance.resample(read_table(spark, path, "documents"), read_table(spark, path, "benchmark"), percent=10, min_words=20, longest=1, buckets=10_000, seed=2024)
    return out.select("doc_id", "n_features", "weight", "score", "rank")
