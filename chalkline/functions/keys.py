"""Surrogate keys built from natural key columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: Column | str) -> Column:
    """Stable 32-hex key of the given parts.

    Each part is cast to text and written as ``<length>:<text>``, a null part
    as ``~`` (which no length prefix can produce), so a null differs from the
    empty string and a separator inside a part cannot shift the boundaries.
    The key depends only on the values, never on the run or the partitioning.
    """
    parts = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        s = c.cast("string")
        parts.append(F.when(s.isNull(), F.lit("~")).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s)))
    return F.md5(F.concat_ws("|", *parts))
