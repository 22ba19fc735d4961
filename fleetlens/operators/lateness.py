"""Which records a watermark-driven stream drops as late, computed in batch.

The rule: records are taken in arrival order; the watermark met by a record is the
greatest event time among valid records that arrived strictly before it, minus the
delay; a record is late when its window end is at or before that watermark.

A record r with window end e is therefore late exactly when some earlier valid
record q has ``event_ts(q) - delay >= e``.  Window ends are multiples of the window
width, so that condition only depends on q's *cell* ``floor((event_ts(q) - delay) /
width) * width``.  For every window end the arrival of the first record reaching it
is a suffix minimum over cells.  That index has one row per occupied window and
delay -- its size grows with the time span, not with the number of records -- so
it is built with one partially-aggregated pass and joined back by broadcast, and no
sort of the records is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import MICROS_PER_MINUTE, window_start
from fleetlens.session import work_root

# Beyond this many index rows the index is joined by shuffle instead of broadcast.
INDEX_BROADCAST_MAX_ROWS = 2_000_000

ARRIVAL_COLUMNS = ("broker_ts", "topic_partition", "record_offset")


def arrival() -> "F.Column":
    """A record's place in arrival order, as a comparable struct."""
    return F.struct(*[F.col(c) for c in ARRIVAL_COLUMNS])


@dataclass(frozen=True)
class LatenessIndex:
    """Per delay and window end, the arrival of the first record that closes it."""

    cutoffs: DataFrame          # delay_seconds, window_end_us, closed_by
    rows: int
    minutes: int
    max_event_us: int | None    # greatest valid event time (epoch microseconds), prior batches included
    prior_max_event_us: int | None

    def final_watermark(self, delay_seconds: int) -> Column | None:
        """The instant up to which windows are closed; null before any valid record."""
        if self.max_event_us is None:
            return None
        return F.timestamp_micros(F.lit(self.max_event_us - delay_seconds * 1_000_000))


def build_index(valid: DataFrame, minutes: int = 1, delays_seconds: Sequence[int] = (90,),
                prior_max_event_us: int | None = None,
                store: Callable[[DataFrame], DataFrame] | None = None) -> LatenessIndex:
    """Index the valid records (all type ids: unknown types advance the watermark too).

    ``prior_max_event_us`` is the greatest event time of records that arrived before
    all of ``valid`` (the state a stream carries between micro-batches).  ``store`` keeps the
    index's rows; by default they are checkpointed.
    """
    width = minutes * MICROS_PER_MINUTE
    # Delays and windows are whole seconds, so one row for each event second is enough.
    second = F.floor(F.unix_micros("event_ts") / 1_000_000) * 1_000_000
    seconds = valid.groupBy(second.alias("_second")).agg(
        F.min(arrival()).alias("_arrival"), F.max(F.unix_micros("event_ts")).alias("_us"))
    us = F.col("_second")
    end_us = us - F.pmod(us, F.lit(width)) + F.lit(width)
    entries = []
    for d in delays_seconds:
        shifted = us - F.lit(int(d) * 1_000_000)
        cell = shifted - F.pmod(shifted, F.lit(width))
        entries.append(F.struct(F.lit(int(d)).alias("delay_seconds"), cell.alias("key"),
                                F.lit(0).alias("kind"), F.col("_arrival").alias("arrival")))
        entries.append(F.struct(F.lit(int(d)).alias("delay_seconds"), end_us.alias("key"),
                                F.lit(1).alias("kind"), F.lit(None).cast(
                                    "struct<broker_ts:timestamp,topic_partition:int,record_offset:bigint>"
                                ).alias("arrival")))
    exploded = seconds.select(F.explode(F.array(*entries)).alias("e"), "_us").select("e.*", "_us")
    cells = exploded.groupBy("delay_seconds", "key", "kind").agg(
        F.min("arrival").alias("first_arrival"), F.max("_us").alias("max_us"))
    work_root(valid.sparkSession)
    cells = store(cells) if store else cells.checkpoint(eager=True)
    stats = cells.agg(F.count(F.lit(1)).alias("n"), F.max("max_us").alias("m")).first()
    max_us = max((us for us in (stats.m, prior_max_event_us) if us is not None), default=None)
    w = (Window.partitionBy("delay_seconds").orderBy(F.desc("key"), F.asc("kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cutoffs = (cells.withColumn("closed_by", F.min("first_arrival").over(w))
               .where(F.col("kind") == 1)
               .select("delay_seconds", F.col("key").alias("window_end_us"), "closed_by"))
    return LatenessIndex(cutoffs, int(stats.n), minutes, max_us, prior_max_event_us)


def flag_late(rows: DataFrame, index: LatenessIndex) -> DataFrame:
    """Add ``delay_seconds`` and ``late`` to each row (one row per indexed delay)."""
    width = index.minutes * MICROS_PER_MINUTE
    us = F.unix_micros(F.col("event_ts"))
    cut = index.cutoffs
    if index.rows <= INDEX_BROADCAST_MAX_ROWS:
        cut = F.broadcast(cut)
    keyed = rows.withColumn("_end_us", us - F.pmod(us, F.lit(width)) + F.lit(width))
    joined = keyed.join(cut, keyed["_end_us"] == cut["window_end_us"], "inner")
    late = F.coalesce(F.col("closed_by") < arrival(), F.lit(False))
    if index.prior_max_event_us is not None:
        late = late | (F.col("_end_us") <= F.lit(index.prior_max_event_us) - F.col("delay_seconds") * F.lit(1_000_000))
    return joined.withColumn("late", late).drop("_end_us", "window_end_us", "closed_by")


def drop_late(rows: DataFrame, index: LatenessIndex) -> DataFrame:
    """Rows that a stream with this index's single delay would keep."""
    return flag_late(rows, index).where(~F.col("late")).drop("late", "delay_seconds")


def with_window_columns(rows: DataFrame, minutes: int) -> DataFrame:
    ws = window_start(F.col("event_ts"), minutes)
    return rows.withColumn("window_start", ws)
