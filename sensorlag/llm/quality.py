"""Document quality by hierarchical empirical Bayes.

A document classifier gives evidence from the text's form: letters, symbols, capitals,
word lengths and repetition.  Sites give a second kind: a document from a host, or a path
on it, whose other documents are mostly good is itself likelier to be good.  Expected good
documents are summed per host and path; a path's rate is shrunk toward its host's, a
host's toward the global rate, the more so the fewer documents it has.  How much follows
from the data: if sites differ no more than chance explains, all shrink to the global rate.
The shrunk rate replaces the global prior in the document's odds.

Texts are read once for a dozen numbers each.  The classifier learns from at most
``SAMPLE_ROWS`` labelled documents, picked by a hash of the id; everything else covers all
documents.  Sites are summed before any join, so a host of any size is one row.

Defined cases: an empty or null text has neutral features; null hosts and paths are sites
of their own; without both kinds of label every document gets the global rate 0.5; repeated
documents count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlag.llm.words import find_words, pieces, text_buffer
from sensorlag.plans.common import write_table

SAMPLE_ROWS = 20_000
BINS = 12
LEAST_RATE = 0.02

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_POINT = np.isin(_BYTES, np.frombuffer(b".,;:'\"()-", np.uint8))
_CLASSES = (_UPPER, _LETTER, _DIGIT, _SPACE, _POINT, ~(_LETTER | _DIGIT | _SPACE | _POINT), _BYTES == 10)


def features(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of numbers per text: shares of byte classes, word length and repetition."""
    words, size = find_words(raw, at), np.maximum(np.diff(at), 1)
    counts = [np.diff(np.concatenate([[0], np.cumsum(c[raw])])[at]) for c in _CLASSES]
    n_words = np.diff(words.first)
    rows, some = words.rows(), np.maximum(n_words, 1)
    per_row = lambda flags: np.bincount(rows[:len(flags)], flags, len(n_words))
    order = np.lexsort((words.hashes, rows))
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    echo = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
    distinct = np.bincount(rows[order], fresh, len(n_words))
    return np.column_stack([
        counts[0] / np.maximum(counts[1], 1), *(c / size for c in counts[1:]), per_row(words.ends - words.starts) / some,
        distinct / some, distinct / np.sqrt(some), per_row(echo) / some, np.log1p(n_words)])


def _with_features(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 3):
                values = features(*text_buffer(piece.column(3)))
                lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1],
                                                 pa.array(values.ravel(), pa.float64()))
                yield pa.RecordBatch.from_arrays([*piece.columns[:3], lists], ["doc_id", "host", "path", "features"])

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    return docs.mapInArrow(measure, f"doc_id {kinds['doc_id']}, host string, path string, features array<double>")


class AdditiveClassifier:
    """Logistic regression on binned features: one weight per bin of each feature."""

    def __init__(self, values: np.ndarray, labels: np.ndarray, steps: int = 400, decay: float = 1e-3):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in values.T]
        self.weights, self.rate = np.zeros((values.shape[1], BINS)), float(np.clip(labels.mean(), 0.01, 0.99))
        self.base = np.log(self.rate / (1 - self.rate))
        bins, speed = self._bins(values), np.full_like(self.weights, 1e-8)
        for _ in range(steps):
            error = 1 / (1 + np.exp(-self._logit(bins))) - labels
            slope = np.stack([np.bincount(b, error, BINS) for b in bins.T]) / len(labels) + decay * self.weights
            speed += slope**2
            self.weights -= 0.3 * slope / np.sqrt(speed)

    def _bins(self, values: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, values.T)])

    def _logit(self, bins: np.ndarray) -> np.ndarray:
        return self.base + sum(w[b] for w, b in zip(self.weights, bins.T))

    def logit(self, values: np.ndarray) -> np.ndarray:
        return self._logit(self._bins(values))


def fit_classifier(measured: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveClassifier | None:
    """Learn from at most ``sample_rows`` labelled documents; None if a class is missing."""
    sample = (measured.join(labels.filter("good IN (0, 1)").select("doc_id", "good", "draw"), "doc_id")
              .orderBy(F.xxhash64("draw"), "draw").limit(sample_rows).select("features", "good").toArrow())
    good = sample["good"].to_numpy().astype(float)
    if len(good) == 0 or good.min() == good.max():
        return None
    flat = sample["features"].combine_chunks().flatten().to_numpy()
    return AdditiveClassifier(flat.reshape(len(good), -1), good)


def _shrinkage(sites: DataFrame, rate: Column) -> float:
    """How many documents' worth of trust the parent's rate deserves.

    Compares how far site means lie from their parents' with what chance alone gives.
    """
    spread = F.sum(F.col("n") * (F.col("good") / F.col("n") - rate) ** 2)
    chance = F.sum(rate * (1 - rate))
    found = sites.agg(spread.alias("spread"), chance.alias("chance"), F.sum("n").alias("n"), F.count("*").alias("sites")).first()
    if not found["n"]:
        return 1.0
    within = found["chance"] / found["sites"]
    between = max(0.0, found["spread"] - found["chance"]) / found["n"]
    return float(np.clip(within / between if between > 0 else np.inf, 1.0, 1e6))


def score_documents(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", host: str | Column = "source",
                    path: str | Column = "lang", good: str = "quality", sample_rows: int = SAMPLE_ROWS,
                    draw: str | None = None) -> DataFrame:
    """``(doc_id, host, path, text_quality, host_quality, path_quality, score, keep)``.

    ``labels`` has the document id and 1 for good, 0 for bad in column ``good``; a hash of its
    column ``draw`` (the id, if not given) picks the sample to learn from.
    """
    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    picked = docs.select(F.col(doc_id).alias("doc_id"), as_column(host).cast("string").alias("host"),
                         as_column(path).cast("string").alias("path"), F.col(text).cast("string").alias("text"))
    measured = write_table(docs.sparkSession, _with_features(picked), "quality_features")
    picked_labels = labels.select(F.col(doc_id).alias("doc_id"), F.col(good).alias("good"), F.col(draw or doc_id).alias("draw"))
    model = fit_classifier(measured, picked_labels, sample_rows)
    rate = model.rate if model else 0.5

    @F.pandas_udf("double")
    def evidence(values: pd.Series) -> pd.Series:
        logits = model.logit(np.stack(values.to_numpy())) if model and len(values) else np.zeros(len(values))
        return pd.Series(1 / (1 + np.exp(-logits)))

    scored = write_table(docs.sparkSession, measured.select("doc_id", "host", "path", evidence("features").alias("text_quality")), "quality_scores")
    paths = scored.groupBy("host", "path").agg(F.sum("text_quality").alias("good"), F.count("*").alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    overall = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = overall["good"] / overall["n"] if overall["n"] else rate
    trust = _shrinkage(hosts, F.lit(overall))
    hosts = hosts.select(F.col("host").alias("of_host"), ((F.col("good") + trust * overall) / (F.col("n") + trust)).alias("host_quality"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).drop("of_host")
    trust = _shrinkage(paths, F.col("host_quality"))
    paths = paths.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), "host_quality", "good", "n")
    # The document's own evidence is taken out of its site's, or it would count twice.
    others = (F.col("good") - F.col("text_quality") + trust * F.col("host_quality")) / (F.col("n") - 1 + trust)
    odds = lambda p: F.log(p / (1 - p))
    bounded = lambda p, least: F.least(F.greatest(F.col(p), F.lit(least)), F.lit(1 - least))
    logit = odds(bounded("text_quality", 1e-9)) - float(np.log(rate / (1 - rate))) + odds(bounded("path_quality", LEAST_RATE))
    return (scored.join(paths, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
            .withColumn("path_quality", others).withColumn("score", 1 / (1 + F.exp(-logit)))
            .select("doc_id", "host", "path", "text_quality", "host_quality", "path_quality", "score", (F.col("score") >= 0.5).alias("keep")))


def keep_good(docs: DataFrame, scored: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents that are kept, unchanged."""
    return docs.join(scored.filter("NOT keep").select(F.col("doc_id").alias(doc_id)), doc_id, "left_anti").select(docs.columns)
