"""School-year arithmetic; a school year is named for its spring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def school_year(date: Column | str, first_month: int = 7) -> Column:
    """Spring year of the school year holding ``date`` (July starts a year)."""
    d = F.col(date) if isinstance(date, str) else date
    return F.when(F.month(d) >= first_month, F.year(d) + 1).otherwise(F.year(d))


def school_year_bounds(api_year: Column | str) -> tuple[Column, Column]:
    """First and last day of a school year: July 1 to June 30."""
    y = F.col(api_year) if isinstance(api_year, str) else api_year
    return F.make_date(y - 1, F.lit(7), F.lit(1)), F.make_date(y, F.lit(6), F.lit(30))
