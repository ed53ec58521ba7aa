"""Prepare a training corpus from the ``documents`` table.

Every stage takes what the one before kept: texts without a letter go and missing
languages are filled in, one document stays of each group of near-duplicates,
passages that an earlier document has are cut, the sources are mixed to their
shares, and the texts become piece ids. ``run`` writes each stage's documents to
the folder that ``spark.checkpoint.dir`` names and reads them back for the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.language_id import identify_language, learn_languages
from stratus.llm.near_duplicates import drop_near_duplicates
from stratus.llm.piece_encoding import encode_pieces
from stratus.llm.repeated_windows import remove_repeated_windows
from stratus.llm.scratch import Scratch
from stratus.llm.source_mixing import mix_sources, word_count


OWN = ("doc_id", "text", "lang", "source", "n_chars")


def _apart(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Keep columns that a stage does not know out of its way: their names could be
    those of an operator's results."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = {c: f"other {i}" for i, c in enumerate(docs.columns) if c not in OWN}
        done = stage(spark, docs.withColumnsRenamed(others), sf_dir)
        return done.withColumnsRenamed({aside: c for c, aside in others.items()})
    return run


@_apart
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null or have no letter, and give every other text without
    a language the one it reads like; ``und`` if no text of the corpus has a language."""
    found = identify_language(docs.where(F.col("text").rlike(r"\p{L}")), learn_languages(docs))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


@_apart
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near-duplicates."""
    return drop_near_duplicates(docs)


@_apart
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that a document of smaller id has; a
    document of which nothing is left goes."""
    cut = remove_repeated_windows(docs).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@_apart
def mix_to_shares(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their shares."""
    mixed = mix_sources(docs.withColumn("n_words", word_count()), "n_words")
    return (mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
            .select(docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into ids of the piece vocabulary."""
    return encode_pieces(docs).select("doc_id", "source", "lang", "piece_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_shares),
    ("piece_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
