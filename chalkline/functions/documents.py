"""Parsing and reading the JSON document column ``v``.

Documents are parsed once into Spark's binary VARIANT and read with
``try_variant_get``, so every field access stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object(v: Column | str) -> Column:
    """True when the text is exactly one JSON object. Null text is not an object."""
    return parse_document(v).isNotNull()


def parse_document(v: Column | str) -> Column:
    """VARIANT of a document that is one JSON object, else null.

    ``try_parse_json`` stops at the end of the first value, so the text is parsed as the only
    element of a list: what follows the object then makes the list invalid or longer. The list is read
    twice outside any condition, as Spark computes only such repeated expressions once.
    """
    v = _col(v)
    trimmed = F.btrim(v, F.lit(" \t\r\n"))
    braces = trimmed.startswith("{") & trimmed.endswith("}")
    listed = F.when(braces, F.try_parse_json(F.concat(F.lit("["), v, F.lit("]"))))
    longer = F.try_variant_get(listed, "$[1]", "variant").isNotNull()
    return F.get(F.array(F.try_variant_get(listed, "$[0]", "variant")), longer.cast("int"))


def quote_numbers(v: Column | str) -> Column:
    """A JSON document with each number as a string, so that functions that read it keep its digits."""
    # Control characters can't occur in a document, so they may mark the ends of numbers on the way.
    marked = F.regexp_replace(_col(v), r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][-+.0-9eE]*+)', "$1\u0001$2\u0001")
    return F.translate(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), "\u0001", '"')


def jget(doc: Column | str, path: str, type_: str = "string") -> Column:
    """Typed value at a JSON path; null when missing or not castable."""
    return F.try_variant_get(_col(doc), path, type_)
