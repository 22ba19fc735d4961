"""A row-at-a-time Python model of the event rules, used as a brute-force check.

It follows the published rules literally (json.loads, int() style coercion, the
strict time text, running maxima in arrival order) with no Spark involved.
"""

from __future__ import annotations

import json
import math
import re
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pandas as pd

EPOCH = datetime(1970, 1, 1)
INT_RE = re.compile(r"\s*([+-]?[0-9]+)\s*")
TIME_RE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[Tt]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
                     r"\.([0-9]{1,6})[Zz]")
SENTINEL = (-1, EPOCH, -1, -1)


def to_int(x):
    if isinstance(x, bool):
        v = int(x)
    elif isinstance(x, int):
        v = x
    elif isinstance(x, float):
        if not math.isfinite(x):
            return None
        v = int(x)
    elif isinstance(x, str):
        m = INT_RE.fullmatch(x)
        if not m:
            return None
        v = int(m.group(1))
    else:
        return None
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def to_time(s):
    if not isinstance(s, str):
        return None
    m = TIME_RE.fullmatch(s)
    if not m:
        return None
    y, mo, d, h, mi, se, frac = m.groups()
    try:
        return datetime(int(y), int(mo), int(d), int(h), int(mi), int(se),
                        int(frac.ljust(6, "0")[:3]) * 1000)
    except ValueError:
        return None


def parse(value):
    try:
        d = json.loads(value)
    except Exception:
        return SENTINEL
    if not isinstance(d, dict):
        return SENTINEL
    fields = (to_int(d.get("type_id")), to_time(d.get("event_time")),
              to_int(d.get("latency_ms")), to_int(d.get("tool_calls_count")))
    if any(f is None for f in fields):
        return SENTINEL
    return fields


def events_frame(path):
    raw = pd.read_parquet(path)
    raw["broker_ts"] = raw["broker_ts"].dt.tz_convert("UTC").dt.tz_localize(None)
    parsed = [parse(v) if v is not None else SENTINEL for v in raw["value"]]
    raw["type_id"] = [p[0] for p in parsed]
    raw["event_ts"] = [p[1] for p in parsed]
    raw["latency_ms"] = [p[2] for p in parsed]
    raw["tool_calls"] = [p[3] for p in parsed]
    return raw


def floor_window(ts, minutes):
    width = minutes * 60
    secs = (ts - EPOCH) // timedelta(microseconds=1) / 1e6
    return EPOCH + timedelta(seconds=math.floor(secs / width) * width)


def arrival_sorted(df):
    return df.sort_values(["broker_ts", "topic_partition", "record_offset"], kind="mergesort")


def with_watermark(valid, delay_seconds=90):
    """Each valid row's watermark: the greatest event_ts of strictly earlier rows minus delay."""
    ordered = arrival_sorted(valid).copy()
    marks, best = [], None
    for ts in ordered["event_ts"]:
        marks.append(None if best is None else best - timedelta(seconds=delay_seconds))
        best = ts if best is None or ts > best else best
    ordered["watermark"] = marks
    return ordered


def metrics(rows, minutes):
    """rows: iterable of (window_start, type_id, type_name, latency, tool_calls)."""
    groups = defaultdict(list)
    for ws, tid, name, lat, tc in rows:
        groups[(ws, tid, name)].append((lat, tc))
    out = {}
    for (ws, tid, name), vals in groups.items():
        lats = [v[0] for v in vals]
        tcs = [v[1] for v in vals]
        out[(ws, tid)] = (name, ws.strftime("%H:%M"), round(sum(lats) / len(lats), 1),
                          float(statistics.median(tcs)))
    return out
