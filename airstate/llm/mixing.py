"""Mixing sources to target weights that change in the course of training.

Each source has a weight schedule: its weight at points of training progress
from 0 to 1, joined by straight lines.  The schedule's integral gives the
source's share of the mix; inverting the integral gives the progress at which
each of its words is due.  Documents are placed at their middle word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.llm.staging import written

#: Words of the mix for each word of the sources.
VOLUME = 1.5
#: How often a source's documents may be repeated at most.
MAX_EPOCHS = 2
#: A source is ordered in parts, as many as the square root of its words divided
#: by this, so that neither a part nor the number of parts gets large.
PART_DIVISOR = 50


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rotating_schedule(sources: DataFrame) -> DataFrame:
    """(source, schedule): sources in code-point order, null last, weigh 5, 2
    and 1 in turn.  The heavy ones start high and fall, the light ones rise."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) % 3
    knots = lambda begin, end: F.array(
        *[F.struct(F.lit(at).alias("progress"), F.lit(weight).alias("weight")) for at, weight in ((0.0, begin), (1.0, end))]
    )
    schedule = F.when(place == 1, knots(7.5, 2.5)).when(place == 2, knots(2.0, 2.0)).otherwise(knots(0.5, 1.5))
    return sources.select("source", schedule.alias("schedule"))


_SEGMENTS = """aggregate(
    sequence(1, size(schedule) - 1),
    cast(array() as array<struct<begin double, length double, w0 double, w1 double, before double, area double>>),
    (done, i) -> concat(done, array(named_struct(
        'begin', schedule[i - 1].progress, 'length', schedule[i].progress - schedule[i - 1].progress,
        'w0', schedule[i - 1].weight, 'w1', schedule[i].weight,
        'before', coalesce(try_element_at(done, -1).before + try_element_at(done, -1).area, 0D),
        'area', (schedule[i - 1].weight + schedule[i].weight) / 2 * (schedule[i].progress - schedule[i - 1].progress)))))"""


def source_targets(sized: DataFrame, schedules) -> DataFrame:
    """Per source of ``sized(source, size)``: its words, and its target.  A
    target stops at MAX_EPOCHS times the source's words; the excess goes to the
    others by weight.  Works on one row per source."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = written(sources, "mixing")
    planned = schedules(sources).withColumn("segments", F.expr(_SEGMENTS))
    planned = planned.withColumn("weight", F.expr("aggregate(segments, 0D, (sum, s) -> sum + s.area)"))
    sources = sources.join(planned, sources.source.eqNullSafe(planned.source)).drop(planned.source)
    # Sources fill up in order of capacity for their weight.  The final level is
    # the highest of those that follow from taking the first ones as full.
    capacity = MAX_EPOCHS * F.col("source_size")
    order = Window.orderBy(capacity / F.col("weight"), F.asc_nulls_last("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    left = VOLUME * F.sum("source_size").over(all_rows) - F.coalesce(F.sum(capacity).over(before), F.lit(0))
    sources = sources.withColumn("level", left / F.sum("weight").over(after))
    target = F.least(capacity.cast("double"), F.col("weight") * F.max("level").over(all_rows))
    return written(sources.withColumn("target", target).select("source", "source_size", "target", "weight", "segments"), "mixing")


def plan_copies(docs: DataFrame, schedules=rotating_schedule, id_column: str = "doc_id") -> DataFrame:
    """``docs(source, ...)`` with size, source_size, target, and ``due``: the
    training progress of each copy that the mix takes, an empty array for none.

    A source's documents come in a fixed pseudo-random order, once or more, up
    to its target; one at the end is taken if more than half of it fits.
    Documents without words are taken once.
    """
    if "size" not in docs.columns:
        docs = docs.withColumn("size", word_count(F.col("text")))
    targets = source_targets(docs.select("source", "size"), schedules)
    parts = F.floor(F.sqrt("source_size") / PART_DIVISOR) + 1
    shuffled = F.xxhash64(F.lit("mix"), id_column)
    columns = [c for c in docs.columns if c != "source"]
    docs = docs.withColumn("mix_order", shuffled)
    docs = docs.join(targets, docs.source.eqNullSafe(targets.source)).drop(targets.source).withColumn(
        "mix_part", F.pmod(F.shiftright("mix_order", 20), parts)
    )
    totals = written(docs.groupBy("source", "mix_part").agg(F.sum("size").alias("part_size")), "mixing")
    earlier = Window.partitionBy("source").orderBy("mix_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col("source").alias("part_source"),
        F.col("mix_part").alias("part"),
        F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("part_begin"),
    )
    docs = docs.join(totals, docs.source.eqNullSafe(totals.part_source) & (docs.mix_part == totals.part))
    inside = Window.partitionBy("source", "mix_part").orderBy("mix_order", id_column, "size")
    begin = F.col("part_begin") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    middles = F.expr(
        f"""filter(transform(sequence(0, {MAX_EPOCHS - 1}), k -> k * source_size + mix_begin + size / 2D),
            (middle, k) -> if(size = 0, k = 0, middle <= target))"""
    )
    due = F.expr(
        """transform(transform(mix_middles, m -> least(1D, if(target > 0, m / target, 0D)) * weight),
            demand -> aggregate(segments, 0D, (at, s) -> if(demand >= s.before and s.length > 0,
                s.begin + least(s.length, coalesce(2 * (demand - s.before) / nullif(
                    s.w0 + sqrt(greatest(0D, s.w0 * s.w0 + 2 * (s.w1 - s.w0) * (demand - s.before) / s.length)), 0D), 0D)), at)))"""
    )
    return (
        docs.withColumn("mix_begin", begin)
        .withColumn("mix_middles", middles)
        .withColumn("due", due)
        .select("source", *columns, "source_size", "target", "due")
    )


def mix(docs: DataFrame, schedules=rotating_schedule) -> DataFrame:
    """The columns of ``docs(doc_id, text, source, ...)``, one row per copy that
    the mix takes, in order of training."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    sized = docs.select(F.col("source"), F.col("doc_id"), word_count(F.col("text")).alias("size"), row)
    due = plan_copies(sized, schedules).select("row", "doc_id", F.explode("due").alias("progress"))
    return due.repartitionByRange("progress", "doc_id").sortWithinPartitions("progress", "doc_id").select("row.*")


def mix_report(docs: DataFrame, schedules=rotating_schedule) -> DataFrame:
    """Per document: its size in words, its source's size and target, the words
    taken, repeats counted, and the progress at which each copy is due.  Rows come
    in order of training, by first copy; documents that the mix leaves out come
    first."""
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing")
    taken = F.size("due") * F.col("size")
    report = plan_copies(sized, schedules).select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), "due"
    )
    position = [F.get("due", F.lit(0)), F.col("doc_id")]
    return written(report, "mixing").repartitionByRange(*position).sortWithinPartitions(*position)
