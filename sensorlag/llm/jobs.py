"""Ready-made jobs over a folder of tables: each applies one operator to a whole table.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlag.llm import (
    chat,
    clusters,
    credentials,
    decontaminate,
    jaccard,
    lines,
    mixing,
    quality,
    repeats,
    topk,
    toxicity,
    warc,
)
from sensorlag.session import new_run_dir
from sensorlag.sources.tables import read_table


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives and list the records read back from them."""
    folder = new_run_dir(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), folder)
    return warc.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and how much of them."""
    return decontaminate.contamination_report(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                                              read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with the weaker parts that complete them."""
    return credentials.secret_report(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches in the whole table for every fiftieth vector."""
    return topk.top_k(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), F.pmod("vec_id", F.lit(50)) == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of 1.5 times the corpus, sources weighing 5, 2, 1 in turn."""
    return mixing.mix_sources(mixing.measured(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels by checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return toxicity.toxicity_report(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                                    read_table(spark, data_dir, "labels", ["doc_id", "toxic"]), held_out=held_out)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, its source as host and its language section as path."""
    return quality.score_documents(read_table(spark, data_dir, "documents", ["doc_id", "text", "source", "lang"]),
                                   read_table(spark, data_dir, "labels", ["doc_id", "quality"]))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]), with_text=False)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, and how many it is linked to."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered turn by turn."""
    return chat.repair_and_render(read_table(spark, data_dir, "conversations", ["conv_id", "turn", "role", "text"]))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector of 64 components in one of 40 clusters, after five rounds."""
    found = clusters.cluster_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
    return found.drop("centroid")


def without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten documents or more share."""
    kept = lines.drop_common_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
