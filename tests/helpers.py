"""Shared test helpers: landing rows built in the test, and multiset comparison."""

from __future__ import annotations

import collections
import datetime as dt

from strata.schema import LANDING_COLUMNS


def landing_rows(spark, rows, extra=("landing_path", "landing_mtime")):
    """A landing DataFrame from dicts; missing landing fields are a constant text."""
    full = []
    for r in rows:
        rec = {c: r.get(c, "x") for c in LANDING_COLUMNS}
        rec["landing_path"] = r.get("landing_path", "f.parquet")
        rec["landing_mtime"] = r.get("landing_mtime", dt.datetime(2024, 1, 1))
        full.append(rec)
    schema = ", ".join(f"{c} string" for c in LANDING_COLUMNS) + ", landing_path string, landing_mtime timestamp_ntz"
    return spark.createDataFrame([tuple(r[c] for c in LANDING_COLUMNS + list(extra)) for r in full], schema)


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


def multiset(rows):
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def as_runs(spark, times):
    """A calendar of runs at ``times``."""
    return spark.createDataFrame([(t,) for t in times], "as_of timestamp_ntz")
