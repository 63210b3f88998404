"""API resource names to table names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def snake_case(name: Column | str) -> Column:
    """camelCase resource name to snake_case table name.

    A word starts at each capital that follows a lower-case letter or digit,
    and a run of capitals is one word whose last capital starts the next word
    when a lower-case letter follows it:
    ``studentCTEProgramAssociations`` gives ``student_cte_program_associations``.
    """
    c = F.col(name) if isinstance(name, str) else name
    step1 = F.regexp_replace(c, r"([A-Z]+)([A-Z][a-z])", "$1_$2")
    step2 = F.regexp_replace(step1, r"([a-z0-9])([A-Z])", "$1_$2")
    return F.lower(step2)


def snake_case_text(name: str) -> str:
    """The same rule on a Python string, for naming output folders."""
    import re

    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return s.lower()
