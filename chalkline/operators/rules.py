"""Applying rule tables (crosswalks) to data."""

from __future__ import annotations

from pyspark.sql import DataFrame


def small_rows(rules: DataFrame) -> list:
    """Rows of a configuration table, whose values become part of a query."""
    return rules.collect()
