"""The call-sign forms that the preview and the dashboard table show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.functions.text import cleaned_callsign, display_text


def callsign_cleaning(observations: DataFrame) -> DataFrame:
    """Per distinct call sign (NULL included): how many rows hold it, its
    stripped preview form and its table form.  Values are counted first and
    cleaned after, so the regular expression runs once per distinct value."""
    counts = observations.groupBy("callsign").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "callsign",
        "rows",
        cleaned_callsign(F.col("callsign")).alias("cleaned"),
        display_text(F.col("callsign")).alias("display"),
    )
