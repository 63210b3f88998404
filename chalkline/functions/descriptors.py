"""Descriptor values: ``namespace + Kind + "Descriptor#" + code``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_of(descriptor: Column | str) -> Column:
    """Code of a descriptor URI: the text after its last '#'.

    A value without '#' is taken as a bare code.
    """
    return F.substring_index(_col(descriptor), "#", -1)


def descriptor_namespace(descriptor: Column | str) -> Column:
    """Namespace root of a descriptor URI, the text up to the descriptor kind.

    ``uri://ed-fi.org/AttendanceEventCategoryDescriptor#Tardy`` gives
    ``uri://ed-fi.org/``.  Null when the value has no '/' before its '#'.
    """
    d = _col(descriptor)
    head = F.substring_index(d, "#", 1)
    ns = F.regexp_extract(head, r"^(.*/)[^/]*$", 1)
    return F.when(d.contains("#") & (ns != ""), ns)


def split_descriptor(descriptor: Column | str) -> tuple[Column, Column]:
    """(namespace, code) split at the last '#', as code lists store them.

    ``uri://ed-fi.org/SexDescriptor#Male`` gives
    (``uri://ed-fi.org/SexDescriptor``, ``Male``).
    """
    d = _col(descriptor)
    pos = F.length(d) - F.locate("#", F.reverse(d)) + 1
    has = F.locate("#", d) > 0
    ns = F.when(has, d.substr(F.lit(1), pos - 1))
    return ns, F.when(has, F.substring_index(d, "#", -1))
