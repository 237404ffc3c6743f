"""Mix sources to target weights: how often each document enters the training data.

Every source gets a token budget: its weight's part of the whole, but at most
``max_epochs`` times what it holds; what that leaves over goes to the others by weight.
A budget first pays for complete passes over the source.  The rest is an
Efraimidis-Spirakis sample: each document draws an exponential key scaled by its quality,
and documents are taken in key order while the running total of tokens stays within the
rest.  Keys derive from the document id, or another column that is given, so repeated runs
agree.

A source may hold any part of the corpus: running totals are formed per key range, with
about ``RANGE_ROWS`` documents each, after a small table of range totals.  The ranges follow
from how many documents of each quality the source has, so they stay even however qualities
are spread.  Only the table of sources (one row each) is ever ordered as a whole.

Defined cases: a document without words, or with a null text, has size 0 and takes
nothing; a null source is a source of its own, the last in order; a missing or
non-positive quality counts as the smallest allowed; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlag.plans.common import write_table

RANGE_ROWS = 5_000
LEAST_QUALITY = 1e-3
QUALITY_STEPS = 10  # quality classes for each factor e


def measured(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             draw: Column | None = None) -> DataFrame:
    """``(doc_id, source, size, quality[, draw])``: words between white space, and the share of
    letters in the text's visible characters as quality."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    visible = F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))
    others = F.length(F.regexp_replace(text, r"[\p{L}\x20\x09-\x0D]+", ""))
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                       F.coalesce(words, F.lit(0)).cast("long").alias("size"),
                       (1 - others / F.greatest(visible, F.lit(1))).alias("quality"), *([] if draw is None else [draw.alias("draw")]))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` to ``(source, source_size, ...)``, one row per source.

    Sources in code-point order take the weights in turn.  Budgets rise together, each at
    the speed of its weight, until it meets its cap; ``level`` is where the total is spent.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1)
    whole = Window.partitionBy()
    rising = Window.orderBy("fills_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    spent_then = F.sum("cap").over(rising) + F.col("fills_at") * (F.sum("weight").over(whole) - F.sum("weight").over(rising))
    filled = F.col("spent_then") <= F.col("total")
    left = F.col("total") - F.sum(F.when(filled, F.col("cap")).otherwise(0.0)).over(whole)
    level = left / F.sum(F.when(~filled, F.col("weight"))).over(whole)
    return (sizes.withColumn("weight", turn)
            .withColumn("cap", F.col("source_size") * float(max_epochs))
            .withColumn("fills_at", F.col("cap") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(whole) * float(share))
            .withColumn("spent_then", spent_then)
            .withColumn("target", F.when(filled, F.col("cap")).otherwise(F.least(F.col("cap"), F.col("weight") * level)))
            .drop("weight", "cap", "fills_at", "total", "spent_then"))


def _quality() -> Column:
    return F.greatest(F.coalesce(F.nanvl("quality", F.lit(0.0)), F.lit(0.0)), F.lit(LEAST_QUALITY))


def source_sizes(docs: DataFrame) -> DataFrame:
    """``(source, source_size, source_rows, qualities)``: the last lists how many documents each class of quality has."""
    classes = docs.groupBy("source", F.floor(F.log(_quality()) * QUALITY_STEPS).alias("class")).agg(
        F.sum("size").alias("size"), F.count("*").alias("rows"), F.avg(_quality()).alias("quality"))
    return classes.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum("rows").alias("source_rows"),
                                         F.sort_array(F.collect_list(F.struct("quality", "rows"))).alias("qualities"))


def with_keys(docs: DataFrame, sources: DataFrame, seed: int, range_rows: int, draw: str) -> DataFrame:
    """Add the columns of ``sources``, each document's ``key`` and its ``key_range``; ranges hold about ``range_rows`` each."""
    # Empty documents take nothing, so their place is free: by id, they spread over all ranges.
    drawn = F.when(F.col("size") > 0, F.xxhash64(F.col(draw), F.lit(seed))).otherwise(F.xxhash64(F.col("doc_id"), F.lit(seed)))
    chance = (F.shiftrightunsigned(drawn, 11) + 0.5) / float(2**53)
    # Of documents with quality q, the part exp(-key * q) has a larger key.
    larger = F.aggregate("qualities", F.lit(0.0), lambda total, c: total + c["rows"] * F.exp(-F.col("key") * c["quality"]))
    sources = sources.withColumnRenamed("source", "of_source")
    return (docs.join(sources, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("key", -F.log(chance) / _quality())
            .withColumn("key_range", F.floor((1 - larger / F.col("source_rows")) * F.ceil(F.col("source_rows") / float(range_rows))))
            .drop("of_source", "qualities"))


def mix_sources(docs: DataFrame, *, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: int = 2,
                seed: int = 7, range_rows: int = RANGE_ROWS, draw: str = "doc_id") -> DataFrame:
    """``(doc_id, size, source_size, target, copies, taken)`` for ``(doc_id, source, size, quality)``.

    ``doc_id`` must be unique; keys derive from column ``draw``.
    """
    docs = write_table(docs.sparkSession, docs, "mixing_sizes")
    targets = (source_targets(source_sizes(docs), weights, share, max_epochs)
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    keyed = with_keys(docs, targets, seed, range_rows, draw)
    ranges = keyed.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col("source").alias("of_source"), F.col("key_range").alias("of_range"),
                           F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("ranges_before"))
    within = (Window.partitionBy("source", "key_range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("ranges_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    # The document on the edge enters if at least half of it fits: the nearest whole choice.
    entered = (F.col("size") > 0) & (before + F.col("size") / 2 <= F.col("rest"))
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("key_range") == F.col("of_range"))
    return (keyed.join(ranges, same)
            .withColumn("copies", F.when(F.col("size") > 0, F.col("epochs") + entered.cast("int")).otherwise(0).cast("int"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def repeat_documents(docs: DataFrame, mixed: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The mix itself: each document as often as it was taken, numbered by ``copy``.

    If the documents have a column of that name, as an earlier mix has, the number is
    ``copy_2``, or the next that is free.
    """
    used = {c.lower() for c in docs.columns}
    number = next(name for name in ["copy", *(f"copy_{n}" for n in range(2, len(used) + 3))] if name not in used)
    taken = mixed.filter("copies > 0").select(F.col("doc_id").alias("_taken_id"), F.sequence(F.lit(1), "copies").alias("_taken"))
    return docs.join(taken, F.col(doc_id) == F.col("_taken_id")).select(*docs.columns, F.explode("_taken").alias(number))
