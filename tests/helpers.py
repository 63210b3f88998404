"""Small builders of envelope rows for hand-computed test cases."""

from __future__ import annotations

import json
from datetime import datetime

from chalkline.sources.tables import ENVELOPE_SCHEMA


def env_row(name, doc, *, tenant="t1", year=2024, pulled="2023-09-01 02:00:00", file=None, row=1):
    """One envelope row; ``doc`` may be a dict (serialized) or raw text (kept as given)."""
    ts = datetime.fromisoformat(pulled)
    file = file or f"landing/raw/tenant_code={tenant}/api_year={year}/{name}/{ts:%Y%m%dT%H%M%S}-p00.jsonl"
    v = json.dumps(doc) if isinstance(doc, dict) else doc
    return (file, row, tenant, year, ts.date(), ts, name, "7.1", "3.3.1-b", v)


def envelope(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "is_finite"):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)
