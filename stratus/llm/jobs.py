"""Runnable corpus jobs: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.language_id import identify_language, learn_languages
from stratus.llm.line_quality import RESULTS, judge_lines
from stratus.llm.near_duplicates import duplicate_groups
from stratus.llm.nearest_vectors import nearest_vectors
from stratus.llm.piece_encoding import encode_pieces
from stratus.llm.ranked_search import similar_documents
from stratus.llm.repeated_windows import remove_repeated_windows
from stratus.llm.scratch import Scratch, prepare_workers
from stratus.llm.source_mixing import mix_sources, word_count
from stratus.llm.subword_scoring import score_texts
from stratus.llm.suffix_ranks import remove_repeated_bytes
from stratus.llm.vector_codes import compress_vectors
from stratus.llm.warc import archive_pages, page_of


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare_workers(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words stand in 50-word passages that a smaller
    doc_id also has, and a digest of the words that are left."""
    cut = remove_repeated_windows(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spaced = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share over 80 % of their four-word shingles."""
    groups = duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=4)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts per document, and whether it survives without the lines
    that its source repeats."""
    judged = judge_lines(_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return judged.select("doc_id", *RESULTS)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    return mix_sources(docs, "size").select("doc_id", "size", "source_size", "target",
                                            (F.col("size") * F.col("copies")).alias("taken"))


def held_out(share: int, part: int) -> Column:
    """Whether a document is one of the ``share``-th set aside for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % share == part


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    parsers = learn_languages(docs.where(~held_out(4, 2)))
    return (identify_language(docs.select("doc_id", "text"), parsers)
            .select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score"))


def subword_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under models learned from four fifths."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = score_texts(docs, training=~held_out(5, 1))
    return scores.select("doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, and whether they decode to the same text."""
    encoded = encode_pieces(_table(spark, tables_dir, "documents").select("doc_id", "text"), verify=True)
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "exact")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, storing equal payloads once, and list the archives'
    records as read back."""
    folder = Scratch(spark, "page-archive").root
    archive_pages(_table(spark, tables_dir, "pages"), folder, date="2026-09-01T00:00:00Z")
    listed = ("record_id string, record_type string, payload_digest string, payload_bytes long, refers_to string")
    return (spark.read.format("warc").schema(listed).load(folder)
            .select(page_of("record_id").alias("page_id"), "payload_bytes",
                    F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
                    page_of("refers_to").alias("refers_to")))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes stand in 100-byte strings that occurred
    earlier, and a digest of the bytes that are left."""
    cut = remove_repeated_bytes(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each twentieth one."""
    return similar_documents(_table(spark, tables_dir, "documents"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors nearest to each hundredth one."""
    return nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's code and error, the error of its label's vectors together,
    and a digest of the codebooks."""
    coded, books = compress_vectors(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    coded = Scratch(spark, "coded").store(coded)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
