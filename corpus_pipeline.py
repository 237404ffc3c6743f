"""Turn a folder of raw tables into a training corpus.

Five stages run in turn over ``documents``, each on all that the one before kept: rejects of
the quality classifier go, one document of every group of near copies stays, documents
that repeat benchmark passages go, secrets are blotted out, and the sources are mixed to
their target weights.  Every stage's result is written as Parquet and read back, so a lost
executor never repeats an earlier stage.

Document ids may be missing or repeated: rows are numbered once, before the first stage, and
every decision is made and applied by that number.  The last stage drops it.

    from corpus_pipeline import run
    corpus = run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlag.llm import credentials, decontaminate, jaccard, mixing, quality
from sensorlag.plans.common import write_table
from sensorlag.sources.tables import read_table

ROW = "corpus_row"


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number of its own for every row, written so that it never changes."""
    if ROW in docs.columns:
        return docs
    return write_table(spark, docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus_rows")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    docs = numbered(spark, docs)
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"]).join(docs.select(ROW, "doc_id"), "doc_id")
    return quality.keep_good(docs, quality.score_documents(docs, labels, doc_id=ROW, draw="doc_id"), ROW)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    docs = numbered(spark, docs)
    found = write_table(spark, jaccard.similar_documents(docs, doc_id=ROW), "corpus_near_copies")
    return jaccard.keep_one_of_each(docs, found, ROW, smallest="doc_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    docs = numbered(spark, docs)
    found = decontaminate.find_passages(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]), doc_id=ROW)
    return decontaminate.drop_documents(docs, found, ROW)


def blot_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    clean = credentials.redact_documents(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share."""
    docs = numbered(spark, docs)
    # Drawn by content: row numbers may differ when the corpus is made again.
    content = F.xxhash64(*[c for c in docs.columns if c != ROW])
    mixed = mixing.mix_sources(mixing.measured(docs, doc_id=ROW, draw=content), draw="draw")
    return mixing.repeat_documents(docs, mixed, ROW).drop(ROW)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", blot_out_secrets),
    ("mixing sources to target weights", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
