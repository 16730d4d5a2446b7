"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the table directory described in :mod:`orderloom.llm.queries`. All but the last stage
return ``DOCUMENT_COLUMNS``, and every stage drops extra input columns. Null, empty and duplicate
rows are handled as documented by each operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from orderloom.llm.jaccard_join import drop_near_duplicates
from orderloom.llm.line_dedup import dedupe_lines
from orderloom.llm.mixing import mix_sources
from orderloom.llm.piece_codec import encode_texts
from orderloom.llm.quality import apply_quality_rules, calibrate_cutoffs
from orderloom.llm.queries import read_table
from orderloom.llm.words import has_word
from orderloom.session import new_work_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules, with cutoffs calibrated on the ``labels`` table."""
    cutoffs = calibrate_cutoffs(docs, read_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, cutoffs).filter("kept").select(DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines (keep first), update ``n_chars``, and drop documents with no words left."""
    deduped_df = dedupe_lines(docs).filter(has_word(col("text")))
    return deduped_df.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document per cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), words_per_shingle=5, threshold=0.8
    )


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and upsampling small ones."""
    return mix_sources(docs).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids, with parity and round-trip decoding checks."""
    return encode_texts(docs.select(DOCUMENT_COLUMNS))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_by_temperature),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output under ``work_dir``.

    ``work_dir`` defaults to a new directory in ``spark.checkpoint.dir``.
    """
    work_dir = work_dir or new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
