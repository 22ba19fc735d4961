"""Running aggregates in arrival order without moving all records to one task.

Arrival order is (broker_ts, topic_partition, record_offset).  A running value
over that order is split into levels whose group sizes are bounded by time
resolution rather than by data volume:

  level 0: records of one broker millisecond, ordered by partition and offset
  level 1: milliseconds within one broker second
  level 2: seconds within one broker minute
  level 3: minutes, over the whole span (one row per minute)

Each level computes the aggregate of the entries strictly before each entry in
its group; the carries are joined back down and combined.  Only level 0 shuffles
every record; level 1 has one row per occupied millisecond, so its size is set by
the time span, and a hot partition or a burst second is split by milliseconds.
That table is pinned, so the input is read twice: once for it and once for the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import work_root

TS, PART, OFF = "broker_ts", "topic_partition", "record_offset"


def _before(partition, order):
    w = Window.partitionBy(*partition) if partition else Window
    return w.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _prefix(df: DataFrame, value: str | None, kind: str, out: str) -> DataFrame:
    if kind == "max":
        leaf = lambda: F.max(value)
        roll = F.max
        merge = lambda a, b: F.greatest(F.col(a), F.col(b))
    else:
        leaf = lambda: F.count(F.lit(1))
        roll = F.sum
        merge = lambda a, b: F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))

    rows = df.withColumn("_p0", leaf().over(_before([TS], [PART, OFF])))
    work_root(df.sparkSession)
    t1 = (df.groupBy(TS).agg(leaf().alias("_m1")).checkpoint(eager=True)
          .withColumn("_sec", F.date_trunc("second", F.col(TS))))
    t1 = t1.withColumn("_p1", roll("_m1").over(_before(["_sec"], [TS])))
    t2 = (t1.groupBy("_sec").agg(roll("_m1").alias("_m2"))
          .withColumn("_min", F.date_trunc("minute", F.col("_sec"))))
    t2 = t2.withColumn("_p2", roll("_m2").over(_before(["_min"], ["_sec"])))
    t3 = t2.groupBy("_min").agg(roll("_m2").alias("_m3"))
    t3 = t3.withColumn("_p3", roll("_m3").over(_before([], ["_min"])))
    c2 = t2.join(t3.select("_min", "_p3"), "_min").select("_sec", merge("_p2", "_p3").alias("_c2"))
    c1 = t1.join(c2, "_sec").select(TS, merge("_p1", "_c2").alias("_c1"))
    joined = rows.join(c1, [TS])
    return joined.withColumn(out, merge("_p0", "_c1")).drop("_p0", "_c1")


def prior_max(df: DataFrame, value: str, out: str = "prior_max") -> DataFrame:
    """Add the greatest ``value`` over rows strictly earlier in arrival order (null for the first)."""
    return _prefix(df, value, "max", out)


def arrival_seq(df: DataFrame, out: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... in arrival order (keys must be unique)."""
    numbered = _prefix(df, None, "count", "_before")
    return numbered.withColumn(out, (F.col("_before") + 1).cast("bigint")).drop("_before")
