"""Spells of activity, requests at the same time and lasting shifts of latency, per agent type.

All work on rows combined by type and time, so a busy type's events are never ordered one by
one, and what one task orders is bounded by the time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import window_start

MINUTE_MS = 60_000


def activity_sessions(events: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Each type's unbroken spells: one ends where the next event is ``gap_minutes`` or more later."""
    minutes = events.groupBy("type_id", window_start(F.col("event_ts"), 1).alias("minute")).agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count(F.lit(1)).alias("n"),
        F.sum(F.col("latency_ms").cast("bigint")).alias("latency_sum"))
    # A minute's own session lasts until the gap after its last event is full; sessions that
    # only touch would merge, so it is a microsecond short.
    lasts = F.unix_micros("last") - F.unix_micros("first") + gap_minutes * 60_000_000 - 1
    spells = minutes.groupBy("type_id", F.session_window("first", F.concat(lasts.cast("string"), F.lit(" microseconds")))).agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("events"),
        F.sum("latency_sum").alias("latency_sum"))
    return spells.select("type_id", "session_start", "session_end", "events", (F.col("latency_sum") / F.col("events")).alias("mean_latency_ms"))


def requests_in_flight(requests: DataFrame) -> DataFrame:
    """How many of a type's requests ran at the same time, for each minute in which any did.

    A request runs for ``latency_ms`` up to ``event_ts``, that instant left out.  Starts and
    ends are first summed by millisecond, so a task orders at most the 60,000 of one type and
    minute.  What runs on from earlier minutes is a running sum over one row for each minute.
    """
    end = F.unix_millis("event_ts")
    turn = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"))
    changes = (requests.select("type_id", F.inline(F.array(turn(end - F.col("latency_ms"), 1), turn(end, -1))))
               .groupBy("type_id", "at").agg(F.sum("change").alias("change")).withColumn("minute", F.floor(F.col("at") / MINUTE_MS)))
    within = Window.partitionBy("type_id", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Of equal numbers the earliest moment is wanted, so its time counts negative.
    peak = lambda number, at: F.struct(number.alias("number"), (-at).alias("before"))
    minutes = changes.withColumn("number", F.sum("change").over(within)).groupBy("type_id", "minute").agg(
        F.max(peak(F.col("number"), F.col("at"))).alias("peak"), F.min("at").alias("first"), F.sum("change").alias("net"),
        F.sum(F.col("change") * ((F.col("minute") + 1) * MINUTE_MS - F.col("at"))).alias("time"))
    order = Window.partitionBy("type_id").orderBy("minute")
    upto = F.sum("net").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = minutes.select("*", upto.alias("after"), (upto - F.col("net")).alias("before"), F.lead("minute").over(order).alias("next"))
    start = F.col("minute") * MINUTE_MS
    reached = peak(F.col("before") + F.col("peak.number"), -F.col("peak.before"))
    changing = carried.select("type_id", "minute", F.when(F.col("first") > start, F.greatest(reached, peak(F.col("before"), start))).otherwise(reached).alias("peak"),
                              (F.col("before") * MINUTE_MS + F.col("time")).alias("time"))
    # Minutes in which nothing starts or ends, but something runs.
    steady = (carried.where((F.col("after") > 0) & (F.col("next") > F.col("minute") + 1))
              .select("type_id", F.explode(F.sequence(F.col("minute") + 1, F.col("next") - 1)).alias("minute"), "after")
              .select("type_id", "minute", peak(F.col("after"), start).alias("peak"), (F.col("after") * MINUTE_MS).alias("time")))
    return changing.unionAll(steady).where("peak.number > 0").select(
        F.timestamp_millis(start).alias("window_start"), "type_id", F.col("peak.number").alias("peak_in_flight"),
        F.timestamp_millis(-F.col("peak.before")).alias("peak_at"), (F.col("time") / MINUTE_MS).alias("mean_in_flight"))


def change_points(events: DataFrame, slack: float = 0.5, threshold: float = 5.0) -> DataFrame:
    """Lasting shifts of a type's mean latency, by cumulative sums in both directions.

    ``events`` carries ``window_start``.  Per direction, a window adds its mean's distance
    from the type's mean, in standard errors, less ``slack``, to a score that never falls
    below 0.  That score is the running sum less its least value so far (0 at first), so no
    window has to wait for the one before.  A shift is a run of windows with a score above 0
    that exceeds ``threshold`` at least once.
    """
    windows = events.groupBy("type_id", "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.avg("latency_ms").alias("x"), F.var_pop("latency_ms").alias("v"))
    types = Window.partitionBy("type_id")
    mean = F.sum(F.col("n") * F.col("x")).over(types) / F.sum("n").over(types)
    spread = windows.withColumn("m", mean).withColumn(
        "s", F.sqrt(F.sum(F.col("n") * (F.col("v") + F.pow(F.col("x") - F.col("m"), F.lit(2)))).over(types) / F.sum("n").over(types)))
    steps = spread.where("s > 0").select("type_id", "window_start", F.explode(F.create_map(F.lit("up"), F.lit(1), F.lit("down"), F.lit(-1))).alias("direction", "sign"),
                                         ((F.col("x") - F.col("m")) * F.sqrt("n") / F.col("s")).alias("off"))
    upto = Window.partitionBy("type_id", "direction").orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = steps.withColumn("total", F.sum(F.col("sign") * F.col("off") - slack).over(upto))
    scored = total.withColumn("score", F.col("total") - F.least(F.lit(0.0), F.min("total").over(upto)))
    # Windows with a score of 0 part the runs.
    runs = scored.withColumn("run", F.count_if(F.col("score") <= 0).over(upto)).where("score > 0").groupBy("type_id", "direction", "run").agg(
        F.min("window_start").alias("change_start"), F.min(F.when(F.col("score") > threshold, F.col("window_start"))).alias("detected_at"),
        F.max("window_start").alias("change_end"), F.max("score").alias("peak_score"))
    return runs.where("detected_at is not null").select("type_id", "direction", "change_start", "detected_at", "change_end", "peak_score")
