"""Mixing sources by weights that change over the course of training, in built-in functions only.

A schedule gives each source's weight at some points of training progress, from 0 to 1, with
straight lines between them and zero outside. The integral of that curve is the source's claim on
the budget, and its running integral the demand up to any moment. A source meets the demand with its
documents in a fixed random order, starting over for each epoch. A document's position is the moment
at which the demand reaches its middle. Sorting by position thus interleaves the sources as the
schedule asks, although no task ever sees more than a slice of one source.

Windows without a partition see one row per source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.support.frames import compute_shuffled_offsets
from tillhouse.operators.skew import lookup_join
from tillhouse.runtime.scratch import Scratch


def word_count(text: Column) -> Column:
    """The number of stretches between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def build_ramp_schedule(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """A schedule in which all sources start alike and drift apart, with these average weights.

    The sources take the weights in turn, in the order of their code points, with null last.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    average = F.lit([float(weight) for weight in weights])[turn % len(weights)]
    start = F.lit(float(min(weights)))
    knots = F.stack(
        F.lit(2), F.lit(0.0), start, F.lit(1.0), 2 * F.col("average") - start
    )
    sources = docs.select("source").distinct().withColumn("average", average)
    return sources.select("source", knots.alias("progress", "weight"))


def plan_curriculum(
    docs: DataFrame,
    schedule: DataFrame,
    size: Column,
    *,
    share: float = 1.0,
    max_epochs: int = 3
) -> DataFrame:
    """One row per input row: `document`, `size`, `source_size`, `target` and `positions`.

    `document` holds all input columns, whatever they are called, and `positions` the progress at
    which the mix takes it, once for each time. `schedule` has `source`, `progress` and `weight`.
    The budget is `share` times the sum of all sizes. No source's target exceeds `max_epochs` times
    its size; what that cuts off goes to the others by weight. Documents are taken whole, so a
    source misses its target by at most half of one.

    Null is a source like any other. A source that the schedule lacks, and a document whose size is
    null or not positive, are never taken. Knots with a null are ignored, and a negative weight
    counts as zero. The order follows from a hash of `doc_id` and size, so reruns agree; rows that
    are equal in both are interchangeable and each count. No rows give no rows.
    """
    if max_epochs < 1 or share < 0:
        raise ValueError(
            "max_epochs must be at least 1, and share must not be negative"
        )
    scratch = Scratch(docs.sparkSession)
    size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    rows = docs.select(F.struct("*").alias("document"), _source_key(), "doc_id", size)
    lined_up, totals = compute_shuffled_offsets(
        rows, "key", F.col("size"), ["doc_id", "size"], scratch
    )
    sources = totals.toDF("key", "source_size").join(
        _build_weight_curves(schedule), "key", "left"
    )
    sources = scratch.save(_with_targets(sources, share, max_epochs))

    middles = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size")
        + F.col("before")
        + F.col("size") / 2,
    )
    demanded = F.filter(
        middles, lambda middle: (middle < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        demanded, lambda due: _progress_at_area(due / F.col("target") * F.col("claim"))
    )
    return lookup_join(lined_up, sources, ["key"], "inner", skew_like=rows).select(
        "document", "size", "source_size", "target", positions.alias("positions")
    )


def sort_in_training_order(plan: DataFrame) -> DataFrame:
    """The documents that a plan takes, with their own columns, range-sorted by position."""
    taken = plan.select("document", F.explode("positions").alias("position"))
    return taken.orderBy("position", "document.source", "document.doc_id").select(
        "document.*"
    )


def _source_key() -> Column:
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _build_weight_curves(schedule: DataFrame) -> DataFrame:
    """Per source, the area under its weights (`claim`) and the `stretches` that have any."""
    knots = schedule.dropna(subset=["progress", "weight"]).select(
        _source_key(),
        F.col("progress").cast("double").alias("begin"),
        F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
    )
    along = Window.partitionBy("key").orderBy("begin", "weight")
    stretches = (
        knots.withColumn("span", F.lead("begin").over(along) - F.col("begin"))
        .withColumn("rise", F.lead("weight").over(along) - F.col("weight"))
        .withColumn("area", F.col("span") * (F.col("weight") + F.col("rise") / 2))
        .filter(F.col("area") > 0)
        .withColumn("area_before", F.sum("area").over(along) - F.col("area"))
        .withColumn("slope", F.col("rise") / F.col("span"))
    )
    listed = F.sort_array(
        F.collect_list(F.struct("begin", "weight", "slope", "area_before"))
    )
    return stretches.groupBy("key").agg(
        F.sum("area").alias("claim"), listed.alias("stretches")
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Share out the budget by water-filling, in one step.

    Sources hit their caps in the order of cap over claim. Capping any first few of that order gives
    a level for the others, and the highest of these levels is the one that resharing arrives at.
    """
    cap = max_epochs * F.col("source_size")
    claim = F.coalesce("claim", F.lit(0.0))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.try_divide(cap, claim).asc_nulls_last(), "key")
    capped = F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - cap
    open_claims = F.sum(claim).over(
        Window.orderBy(F.try_divide(cap, claim).desc_nulls_first(), F.desc("key"))
    )
    budget = share * F.sum("source_size").over(everything)
    levels = sources.withColumn("level", F.try_divide(budget - capped, open_claims))
    level = F.coalesce(F.max("level").over(everything), F.lit(0.0))
    return levels.withColumn("target", F.least(cap, level * claim)).drop("level")


def _progress_at_area(area: Column) -> Column:
    """The progress at which a source's weights have covered that area: a quadratic's root."""

    def within(earlier: Column, stretch: Column) -> Column:
        rest = area - stretch["area_before"]
        weight = stretch["weight"]
        final_weight = F.sqrt(
            F.greatest(weight * weight + 2 * stretch["slope"] * rest, F.lit(0.0))
        )
        moment = stretch["begin"] + 2 * rest / (weight + final_weight)
        return F.when(rest > 0, moment).otherwise(earlier)

    return F.aggregate("stretches", F.lit(0.0), within)
