"""Upsert batches for the agent-type dimension: validation, application, audit.

A batch is one all-or-nothing statement.  Whether it is accepted depends only on
its own rows (a null name, a name over the length limit, an id twice), so all
verdicts come from one aggregate; the final dimension takes, per id, the name of
the last accepted batch touching it -- the same result as applying the accepted
batches one after another, without a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.schemas import MAX_TYPE_NAME_CHARS


def batch_verdicts(updates: DataFrame, max_chars: int = MAX_TYPE_NAME_CHARS) -> DataFrame:
    """Per batch_no: rows, accepted and the first failing rule (null if accepted)."""
    per = updates.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("type_name").isNull()).alias("_nulls"),
        F.count_if(F.char_length("type_name") > max_chars).alias("_long"),
        F.count_distinct("id").alias("_ids"),
        F.count("id").alias("_nonnull_ids"))
    reason = (F.when(F.col("_nulls") > 0, F.lit("null_name"))
              .when(F.col("_long") > 0, F.lit("name_too_long"))
              .when(F.col("_ids") < F.col("_nonnull_ids"), F.lit("repeated_id")))
    return per.select("batch_no", "rows", reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted_updates(updates: DataFrame, verdicts: DataFrame) -> DataFrame:
    ok = verdicts.where(F.col("accepted")).select("batch_no")
    return updates.join(F.broadcast(ok), "batch_no", "left_semi")


def apply_updates(current: DataFrame, updates: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The dimension after applying the accepted batches in ascending batch_no."""
    acc = accepted_updates(updates, verdicts)
    last = acc.groupBy("id").agg(F.max_by("type_name", "batch_no").alias("type_name"))
    kept = current.join(last.select("id"), "id", "left_anti")
    return kept.select("id", "type_name").unionByName(last.select("id", "type_name"))


def name_periods(current: DataFrame, updates: DataFrame, verdicts: DataFrame, start: Column, every_minutes: int) -> DataFrame:
    """(id, type_name, valid_from, valid_to): how long each name holds.

    ``current`` holds before any update; batch b takes effect at ``start`` plus b times
    ``every_minutes``, that instant included.  A null end is open.
    """
    at = F.timestamp_micros(F.unix_micros(start) + F.col("batch_no").cast("bigint") * (every_minutes * 60_000_000))
    names = current.select("id", "type_name", F.lit(None).cast("timestamp").alias("valid_from")).unionByName(
        accepted_updates(updates, verdicts).where("id is not null").select("id", "type_name", at.alias("valid_from")))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from")))
    return names.withColumn("valid_to", following)


def enrich_as_of(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Attach the ``type_name`` that ``type_id`` had at ``event_ts``, null if it had none.  Periods
    of an id don't overlap, so no event multiplies."""
    held = ((F.col("type_id") == F.col("id"))
            & (F.col("valid_from").isNull() | (F.col("event_ts") >= F.col("valid_from")))
            & (F.col("valid_to").isNull() | (F.col("event_ts") < F.col("valid_to"))))
    return events.join(periods, held, "left").drop("id", "valid_from", "valid_to")


def batch_effects(current: DataFrame, updates: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per batch: inserts (ids new to the dimension as left by earlier batches) and
    renames (existing ids whose name differs byte for byte); zero when rejected."""
    acc = accepted_updates(updates, verdicts)
    prev = F.lag("type_name").over(Window.partitionBy("id").orderBy("batch_no"))
    chained = acc.withColumn("_prev", prev).join(
        current.select("id", F.col("type_name").alias("_orig")), "id", "left")
    before = F.coalesce(F.col("_prev"), F.col("_orig"))
    effects = chained.groupBy("batch_no").agg(
        F.count_if(before.isNull()).alias("inserts"),
        F.count_if(before.isNotNull() & (before != F.col("type_name"))).alias("renames"))
    out = verdicts.join(effects, "batch_no", "left")
    return out.select("batch_no", "rows", "accepted", "reason",
                      F.coalesce("inserts", F.lit(0)).cast("bigint").alias("inserts"),
                      F.coalesce("renames", F.lit(0)).cast("bigint").alias("renames"))


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per id in either table: name before, name after, and inserted/renamed/unchanged."""
    b = before.select("id", F.col("type_name").alias("before_name"))
    a = after.select("id", F.col("type_name").alias("after_name"))
    j = b.join(a, "id", "full")
    change = (F.when(F.col("before_name").isNull(), F.lit("inserted"))
              .when(F.col("after_name").isNull(), F.lit("removed"))
              .when(F.col("before_name") != F.col("after_name"), F.lit("renamed"))
              .otherwise(F.lit("unchanged")))
    return j.select("id", "before_name", "after_name", change.alias("change"))


def fold_name(name) -> "F.Column":
    """Name with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def name_collisions(dim: DataFrame) -> DataFrame:
    """Folded names shared by two or more ids, with the ids and exact names."""
    g = dim.groupBy(fold_name(F.col("type_name")).alias("folded_name")).agg(
        F.sort_array(F.collect_list(F.struct("id", "type_name"))).alias("_m"),
        F.count(F.lit(1)).alias("count"))
    g = g.where(F.col("count") >= 2)
    return g.select("folded_name", F.col("_m.id").alias("ids"), F.col("_m.type_name").alias("names"), "count")
