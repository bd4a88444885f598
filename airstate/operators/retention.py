"""Taking old observations out of a history and keeping their counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.functions.buckets import airborne, grounded
from airstate.operators.dashboard import dashboard_groups
from airstate.sources.history_store import HistoryStore

RETENTION_SECONDS = 3 * 86400

#: Figures that a report always has.
HEADLINES = ["total", "airborne", "grounded"]


def figure_counts(observations: DataFrame) -> DataFrame:
    """(figure, label, count): headline figures, countries, and both histograms,
    from one pass."""
    status = F.col("on_ground")
    labels = {
        "total": F.lit(""),
        "airborne": F.when(airborne(status), F.lit("")),
        "grounded": F.when(grounded(status), F.lit("")),
        "country": F.col("country"),
        "velocity": F.col("speed_range"),
        "altitude": F.col("altitude_range"),
    }
    parts = F.array(*[F.struct(F.lit(name).alias("figure"), label.alias("label")) for name, label in labels.items()])
    return (
        dashboard_groups(observations)
        .select(F.inline(parts), "n")
        .where(F.col("label").isNotNull())
        .groupBy("figure", "label")
        .agg(F.sum("n").alias("count"))
    )


def retire_old(store: HistoryStore, as_of: int, retention: int = RETENTION_SECONDS) -> None:
    """Take observations without a contact time, or with one before ``as_of -
    retention``, out of the history and add their counts to its summary.  Both
    changes appear in one version; without such observations there is none."""
    version = store.current_version()
    rows = store.read_version(version)
    old = F.col("last_contact").isNull() | (F.col("last_contact") < as_of - retention)
    expired = rows.where(old)
    if expired.isEmpty():
        return
    counts = figure_counts(expired).unionByName(store.read_summary(version))
    counts = counts.groupBy("figure", "label").agg(F.sum("count").alias("count"))
    store.summarise(store.segments(version), rows.where(~old), counts)


def retention_report(store: HistoryStore) -> DataFrame:
    """Per figure and label: observations in the history, and those that only
    its summary counts.  Both come from the same version."""
    version = store.current_version()
    zero = F.lit(0).cast("long")
    kept = figure_counts(store.read_version(version)).select("figure", "label", F.col("count").alias("kept"), zero.alias("gone"))
    gone = store.read_summary(version).select("figure", "label", zero.alias("kept"), F.col("count").alias("gone"))
    always = store.spark.createDataFrame([(name, "", 0, 0) for name in HEADLINES], "figure string, label string, kept long, gone long")
    return (
        kept.unionByName(gone)
        .unionByName(always)
        .groupBy("figure", "label")
        .agg(F.sum("kept").alias("history_count"), F.sum("gone").alias("summary_count"))
    )
