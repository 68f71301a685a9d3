"""Drops from Pass to Fail among all predictions of one student."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What is kept of a prediction; in this order, so that sorting puts the oldest first.
SEEN = ["timestamp", "id", "result", "probability"]
ALERTS = ("array<struct<id: bigint, previous_id: bigint, timestamp: timestamp_ntz, "
          "probability_drop: double>>")


def drops(predictions: Column) -> Column:
    """Each prediction of Fail right after a Pass in an array of ``SEEN`` structs, oldest
    first: its id and time, the previous prediction's id, and how far the probability fell."""
    def drop(before: Column, own: Column) -> Column:
        fell = before["probability"] - own["probability"]
        return F.when((before["result"] == "Pass") & (own["result"] == "Fail"), F.struct(
            own["id"].alias("id"), before["id"].alias("previous_id"), own["timestamp"].alias("timestamp"),
            F.when(~F.isnan(fell), fell).alias("probability_drop")))

    size = F.size(predictions)
    return F.array_compact(F.zip_with(F.slice(predictions, 1, size - 1), F.slice(predictions, 2, size), drop))
