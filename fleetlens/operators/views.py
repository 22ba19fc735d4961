"""The dashboard's queries over decoded metric rows, as distributed DataFrame jobs.

Rows carry ``seq`` (arrival order).  The view is: keep the last N distinct time
labels observed, then apply the type show/hide lists; counts, series and the
latest-value table are computed from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A list of labels or names taken from parameters is broadcast up to this size.
PARAMETER_BROADCAST_MAX = 100_000


def split_show_list(text: str | None) -> list[str] | None:
    """Comma-separated type names, each trimmed of surrounding white space."""
    if text is None:
        return None
    return [item.strip() for item in text.split(",")]


def retain_recent(rows: DataFrame, max_rows: int = 5000, order: str = "seq") -> DataFrame:
    """The ``max_rows`` most recent rows by arrival (a distributed top-k)."""
    return rows.orderBy(F.desc(order)).limit(max_rows)


def type_chips(rows: DataFrame) -> DataFrame:
    """Distinct type names in binary order, with their 1-based position."""
    names = rows.select("type_name").distinct()
    # One row per distinct name: bounded by the number of agent types.
    pos = F.row_number().over(Window.orderBy("type_name")).cast("int")
    return names.select(pos.alias("position"), "type_name")


def last_labels(rows: DataFrame, last_n: int = 30, time_col: str = "time") -> DataFrame:
    """Rows whose ``time_col`` is among the ``last_n`` greatest distinct values;
    ``last_n <= 0`` keeps every row.  Observed values count, not a clock range."""
    if last_n <= 0:
        return rows
    labels = rows.select(time_col).distinct().orderBy(F.desc(time_col)).limit(last_n)
    if last_n <= PARAMETER_BROADCAST_MAX:
        labels = F.broadcast(labels)
    return rows.join(labels, time_col, "left_semi").select(*rows.columns)


def filter_types(rows: DataFrame, show: Sequence[str] | None = None,
                 hide: Sequence[str] | None = None) -> DataFrame:
    """Exact-name type filter: keep names in ``show`` (if given) and not in ``hide``."""
    out = rows
    if show is not None:
        out = out.where(F.col("type_name").isin(list(show)))
    if hide:
        out = out.where(~F.col("type_name").isin(list(hide)))
    return out


def dashboard_view(rows: DataFrame, last_n: int = 30, show: Sequence[str] | None = None,
                   hide: Sequence[str] | None = None) -> DataFrame:
    """The filtered rows: the label cut first (over all types), then the type lists."""
    return filter_types(last_labels(rows, last_n), show, hide)


def record_counts(rows: DataFrame, view: DataFrame) -> DataFrame:
    """One row: all decoded rows and rows shown after the filters."""
    marks = rows.select(F.lit(1).alias("_t"), F.lit(0).alias("_s")).unionByName(
        view.select(F.lit(0).alias("_t"), F.lit(1).alias("_s")))
    return marks.agg(F.sum("_t").cast("bigint").alias("total"), F.sum("_s").cast("bigint").alias("shown"))


def metric_series(view: DataFrame, field: str, names: Sequence[str], time_col: str = "time",
                  name_col: str = "type_name") -> DataFrame:
    """Every time in the view crossed with every name of ``names`` present in it; the
    value is the last arrival's ``field`` for that cell, null in gaps.

    Built as a pivot on the (parameter-bounded) name list and an unpivot back to
    long form, so the grid never comes from a join of all pairs.
    """
    names = list(dict.fromkeys(names))
    if not names:
        return view.select(F.col(time_col), F.col(name_col), F.col(field)).limit(0)
    idx = F.array_position(F.array(*[F.lit(n) for n in names]), F.col(name_col)) - 1
    keyed = view.withColumn("_idx", idx.cast("int")).where(F.col("_idx") >= 0)
    wide = keyed.groupBy(time_col).pivot("_idx", list(range(len(names)))).agg(
        F.max_by(F.col(field), F.col("seq")))
    value_cols = [str(i) for i in range(len(names))]
    wide = wide.select(time_col, *[F.col(f"`{c}`").alias(f"v{c}") for c in value_cols])
    long = wide.unpivot([time_col], [f"v{c}" for c in value_cols], "_slot", field)
    name_arr = F.array(*[F.lit(n) for n in names])
    long = long.withColumn(name_col, F.element_at(name_arr, F.expr("int(substring(_slot, 2)) + 1")))
    present = keyed.select(name_col).distinct()
    if len(names) <= PARAMETER_BROADCAST_MAX:
        present = F.broadcast(present)
    return long.join(present, name_col, "left_semi").select(time_col, name_col, field)


def latest_by_type(view: DataFrame, name_col: str = "type_name") -> DataFrame:
    """Per name, the row that arrived last (greatest seq), even if its window is older;
    with the name's 1-based position in binary order."""
    cols = [c for c in view.columns if c != name_col]
    last = view.groupBy(name_col).agg(F.max_by(F.struct(*cols), F.col("seq")).alias("_r"))
    # One row per shown name: bounded by the show list / number of types.
    pos = F.row_number().over(Window.orderBy(name_col)).cast("int")
    return last.select(pos.alias("position"), name_col, "_r.*")
