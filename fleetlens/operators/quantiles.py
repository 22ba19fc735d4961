"""Exact percentiles of wide integers, found by narrowing value ranges.

An exact percentile keeps an entry for each distinct value, which is as many as rows for
latencies.  Here rows are first counted by the upper half of the value's bits.  The counts
show in which range each percentile lies, and only the rows of those ranges are counted by
the lower half.  No aggregate has more than 65,536 entries for each key and percentile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import work_root

LOW_BITS = 16


def exact_percentiles(rows: DataFrame, key: str, value: str, percents: Sequence[int], few_keys: bool = True) -> DataFrame:
    """(key, events, p<percent>...) for 32-bit integers ``value`` that are not negative.

    A percentile is the smallest value that at least so many percent of the key's rows don't
    exceed.  ``rows`` is read twice, so pass stored rows.  With ``few_keys`` the sought ranges,
    one for each key and percentile, are broadcast.
    """
    work_root(rows.sparkSession)
    upto = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    high = F.shiftright(value, LOW_BITS)
    ranges = rows.groupBy(key, high.alias("high")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counted = ranges.withColumns({"upto": F.sum("n").over(upto([key], "high")), "events": F.sum("n").over(Window.partitionBy(key))})
    # The rank is a whole number: 95 percent of 20 rows are 19.
    wanted = counted.select("*", F.explode(F.array(*map(F.lit, percents))).alias("percent")).withColumn(
        "rank", F.expr("(events * percent + 99) div 100"))
    sought = (wanted.where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
              .select(F.col(key).alias("of"), F.col("high").alias("range"), "percent", "events",
                      (F.col("rank") - F.col("upto") + F.col("n")).alias("rest")).checkpoint())
    places = sought.select("of", "range").distinct()
    inside = rows.join(F.broadcast(places) if few_keys else places, (F.col(key) == F.col("of")) & (high == F.col("range")), "left_semi")
    values = inside.groupBy(key, high.alias("high"), value).agg(F.count(F.lit(1)).alias("n"))
    values = values.withColumn("upto", F.sum("n").over(upto([key, "high"], value)))
    found = values.join(sought, (F.col(key) == F.col("of")) & (F.col("high") == F.col("range")))
    return (found.where(F.col("upto") >= F.col("rest")).groupBy(key, "events")
            .agg(*(F.min(F.when(F.col("percent") == p, F.col(value))).alias(f"p{p}") for p in percents)))
