"""Named queries that run the corpus operators on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html), each stored
as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, size

from orderloom.llm.embedding_dedup import dedupe_embeddings
from orderloom.llm.frames import fingerprint
from orderloom.llm.jaccard_join import jaccard_groups
from orderloom.llm.line_dedup import dedupe_lines
from orderloom.llm.mixing import mix_sources
from orderloom.llm.passage_dedup import dedupe_passages
from orderloom.llm.piece_codec import encode_texts
from orderloom.llm.quality import (
    apply_quality_rules,
    calibrate_cutoffs,
    with_text_statistics,
)
from orderloom.llm.sharding import assign_shards
from orderloom.llm.warc import read_captures, write_archive
from orderloom.session import checkpointed, new_work_dir

# Per-document storage overhead in a shard, in addition to the text itself.
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within one character or one word of an earlier line."""
    deduped = dedupe_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.withColumn("n_removed_lines", size("removed_lines"))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized training mix, using temperature to even out the source weights."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "n_tokens", "source_weight", "epoch", "mix_position"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality result, using per-language cutoffs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    text = col("text")
    stats = checkpointed(
        with_text_statistics(docs, text).withColumn("text", fingerprint(text))
    )
    cutoffs = calibrate_cutoffs(
        stats, read_table(spark, data_dir, "labels"), counted=True
    )
    return apply_quality_rules(stats, cutoffs, counted=True).drop("text", "lang")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component within its label, at cosine >= 0.98."""
    clustered = dedupe_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_groups(docs, words_per_shingle=3, threshold=0.9)


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with parity and round-trip checks."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, model_path)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report their positions."""
    return dedupe_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Build a manifest of shards that are balanced by byte size and co-locate identical texts.

    Null text is treated as empty. ``law`` names the balancing metric. ``grown_shard`` is null,
    since bin packing does not determine where a document would go if a shard were added.
    """
    content = coalesce("text", lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("bytes").alias("law"),
        fingerprint(content).alias("content"),
    )
    assigned = assign_shards(
        manifest, size=col("size"), group=col("content"), shards=num_shards
    )
    return assigned.drop("content").withColumn("grown_shard", lit(None).cast("int"))


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read each back by URL and return its record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = archive_dir or new_work_dir(spark, "archive")
    write_archive(pages, archive_dir)
    return read_captures(pages, archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
