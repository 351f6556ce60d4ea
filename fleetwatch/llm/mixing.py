"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a share of the corpus by its weight, at most ``max_epochs``
times its own size.  A source repeats all its documents for every complete
epoch, then takes a fraction of them: every document draws an exponential key
``-ln(u) / quality`` (Efraimidis and Spirakis), and those with the smallest
keys are taken until their sizes fill what remains of the target.

Running sums over a source's keys are made in two steps, over key ranges and
then inside each range, so that a source with a third of all documents
isn't sorted in one task.  All of it is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.tables import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
#: Key ranges in each source.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    words = F.length(F.regexp_replace(text, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")) - F.when(
        text.rlike(r"^[\x20\x09-\x0D]"), F.length(F.regexp_extract(text, r"^[\x20\x09-\x0D]+", 0))).otherwise(0)
    return F.coalesce(words, F.lit(0)).cast("long")


def quality(text: Column) -> Column:
    """Sampling weight from 1 to 2: the share of a text's length that its letters and spaces make up, plus 1."""
    plain = F.length(F.regexp_replace(text, r"[^\p{L} ]++", ""))
    return F.coalesce(1 + plain / F.greatest(F.length(text), F.lit(1)), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``target`` for each row ``(source, source_size)``.

    Sources in code-point order (null last) take the weights in turn.  The
    targets add up to all sizes; where a target would exceed ``max_epochs``
    sizes it stays there and the others share the excess by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", cycle[(F.row_number().over(order) - 1) % len(weights)])
    limited = ranked.withColumns({"limit": F.col("source_size") * float(max_epochs)})
    limited = limited.withColumn("full_at", F.col("limit") / F.col("weight"))
    # Sources fill up in the order of full_at. With those before a source full, the rest share what is left by weight.
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(filled), F.lit(0.0))
    waiting = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    levels = limited.withColumn("level", left / waiting)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least("limit", F.coalesce(F.col("weight") * level, F.col("limit")))).select(
        "source", "source_size", "target")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    and ``copies``.  Whole documents are taken: the last one counts if more than
    half of it fits, so a source misses its target by half a document at most.
    Draws depend on ``doc_id`` and ``seed`` alone, so reruns agree.  A null text
    has size 0; empty documents come once for each complete epoch.
    """
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 1) / F.lit(2.0**53)
    rows = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              (-F.log(draw) / quality(F.col("text"))).alias("key")), "mix-keys")
    rows = rows.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES))
    ranges = stored(rows.groupBy("source", "range").agg(F.sum("size").alias("held")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("held").alias("source_size")), weights, max_epochs)
    before = F.sum("held").over(Window.partitionBy("source").orderBy("range")) - F.col("held")
    starts = ranges.withColumn("before", before).alias("r").join(
        targets.alias("t"), F.expr("r.source <=> t.source")).select("r.source", "range", "before", "source_size", "target")
    inner = F.sum("size").over(Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = rows.withColumn("inner", inner).alias("d").join(
        starts.alias("s"), F.expr("d.source <=> s.source and d.range = s.range"))
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)))
    rest = F.col("target") - epochs * F.col("source_size")
    return placed.select("doc_id", "d.source", "size", "source_size", "target",
                         (epochs + F.when(F.col("before") + F.col("inner") < rest, 1).otherwise(0)).cast("int").alias("copies"))
