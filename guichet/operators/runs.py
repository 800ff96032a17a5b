"""First events after a pause, found by aggregation alone.

Time is cut into slots as long as the pause. Two events of one slot are always
closer than the pause, and events two slots apart never are. So only the first
event of a slot can follow a pause, and the last one of the slot before decides.
A key that holds most events is spread over its slots, and no task has to sort
the events of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_after_pause(events: DataFrame, keys: list[str], time: Column, pause_seconds: int, payload: list[str]) -> DataFrame:
    """``keys`` and ``payload`` of each event whose previous one of the same key is over ``pause_seconds`` older.

    The first event of a key counts too. Events at the same instant are
    ordered by ``payload``. Keys and times must not be null.
    """
    pause = F.lit(pause_seconds * 1_000_000).cast("long")
    micros = F.unix_micros(time)
    slots = (
        events.select(*keys, *payload, micros.alias("_at"), (micros - F.pmod(micros, pause)).alias("_slot"))
        .groupBy(*keys, "_slot")
        .agg(F.min(F.struct("_at", *payload)).alias("_first"), F.max("_at").alias("_last"))
    )
    before = slots.select(*keys, (F.col("_slot") + pause).alias("_slot"), F.col("_last").alias("_previous"))
    joined = slots.join(before, [*keys, "_slot"], "left")
    starts = joined.where(F.col("_previous").isNull() | (F.col("_first._at") - F.col("_previous") > pause))
    return starts.select(*keys, *(F.col(f"_first.{name}").alias(name) for name in payload))
