"""The corpus steps applied to whole tables, each with its production settings.

Every function takes a session and a folder with one Parquet table per name.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm import (clustering, decontamination, language_model, line_dedup, packing, page_text, quality_rules,
                        simhash, token_records, varied_pieces, vector_search, web_archive, whitening)
from plexus.llm.frames import read
from plexus.llm.token_ids import tokenizer_path
from plexus.session import work_path

SEQUENCE_TOKENS = 2048


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and verdict for every document."""
    return quality_rules.judged(read(spark, tables_dir, "documents", "doc_id", "text"),
                                read(spark, tables_dir, "labels", "doc_id", "quality")).drop("text")


def document_pieces(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Every document as SentencePiece ids, with merges dropped at random by ``seed``."""
    pieces = varied_pieces.encode_pieces(read(spark, tables_dir, "documents", "doc_id", "text"),
                                         varied_pieces.model_path(), dropout=0.1, seed=seed)
    return pieces.select("doc_id", F.size("pieces").cast("bigint").alias("n_pieces"), "pieces")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the packed training sequences."""
    return packing.plan_sequences(read(spark, tables_dir, "documents", "doc_id", "text"), tokenizer_path(), SEQUENCE_TOKENS)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = page_text.extract_text(read(spark, tables_dir, "pages", "page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to record files, and describe what the files hold."""
    folder, index = work_path(spark, "token-records"), work_path(spark, "token-index")
    token_records.write_tokens(read(spark, tables_dir, "documents", "doc_id", "text"), folder, tokenizer_path())
    token_records.write_index(spark, folder, index)
    return (token_records.with_corpus_start(spark.read.parquet(index))
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and the smallest id among its near-duplicates."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text").withColumn("key", F.lit(0).cast("bigint"))
    return simhash.near_duplicates(docs, shingle_words=3, bits=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors of every 50th one, by inner product in 1/256 steps."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = read(spark, tables_dir, "embeddings", "vec_id", "embedding").where(finite).select("vec_id", whole.alias("vector"))
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability by a model that learns from six sevenths of them.

    The seventh held out has 2 as the remainder of its id's CRC-32; documents
    without an id are learned from.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    return (language_model.score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages of three lines that came before."""
    return line_dedup.without_repeated_lines(read(spark, tables_dir, "documents", "doc_id", "text"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, and describe the captures assembled from them."""
    folder = work_path(spark, "web-archive")
    web_archive.write_archive(read(spark, tables_dir, "pages", "page_id", "url", "html"), folder,
                              datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    captures = web_archive.captures(web_archive.read_records(spark, folder, payloads=False))
    return captures.select(F.col("metadata.fields")["page-id"].cast("bigint").alias("page_id"),
                           "response.payload_bytes", "response.payload_digest",
                           F.col("response.kind").alias("record_type"),
                           F.col("metadata.fields")["refers-to-page-id"].cast("bigint").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of ten words that a benchmark item has too."""
    found = decontamination.contaminated(read(spark, tables_dir, "documents", "doc_id", "text"),
                                         read(spark, tables_dir, "benchmark", "item_id", "text"), window=10)
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def whole_steps(spark: SparkSession, tables_dir: str, steps: int, offset: int = 0) -> DataFrame:
    """``vec_id, vector`` of the embeddings without null or non-finite values, in steps of 1/``steps``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(steps * x.cast("double")) + offset)
    return read(spark, tables_dir, "embeddings", "vec_id", "embedding").where(finite).select("vec_id", whole.alias("vector"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 8 strongest components of every vector, with unit variance, a row each."""
    found = whitening.whiten(whole_steps(spark, tables_dir, 1024, 100_000), components=8)
    return (found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained",
                    "identity_error"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of 64 values, out of 16."""
    found = clustering.clusters(whole_steps(spark, tables_dir, 64), size=64, k=16, rounds=3, seed=1)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
