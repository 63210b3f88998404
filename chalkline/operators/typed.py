"""Typed columns for the documents of a resource, as inferred from the documents themselves.

Spark infers a type per group of documents; :func:`merge_types` brings the types of several
groups, or of a stored table and new documents, together. A field of several kinds becomes
text, so that no document is lost whatever it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DataType, DecimalType, DoubleType, LongType, NullType, StringType, StructField, StructType,
)

TY = ["tenant_code", "api_year"]
# Columns of a typed table that don't come from the document.
OWN = ["record_id", "pull_timestamp", "versions"]
DIGITS = 38


def _digits(t: DataType) -> tuple[int, int]:
    """Digits before and after the decimal point."""
    return (19, 0) if isinstance(t, LongType) else (t.precision - t.scale, t.scale)


def merge_types(a: DataType, b: DataType) -> DataType:
    """The narrowest type that holds the values of both; text if they are of different kinds."""
    if a == b or isinstance(b, NullType):
        return a
    if isinstance(a, NullType):
        return b
    if isinstance(a, StructType) and isinstance(b, StructType):
        types = {f.name: f.dataType for f in a}
        for f in b:
            types[f.name] = merge_types(types[f.name], f.dataType) if f.name in types else f.dataType
        return StructType([StructField(n, types[n]) for n in sorted(types)])
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(merge_types(a.elementType, b.elementType))
    numbers = (LongType, DecimalType, DoubleType)
    if isinstance(a, numbers) and isinstance(b, numbers):
        if isinstance(a, DoubleType) or isinstance(b, DoubleType):
            return DoubleType()
        whole, part = (max(x) for x in zip(_digits(a), _digits(b), strict=True))
        return DecimalType(whole + part, part) if whole + part <= DIGITS else DoubleType()
    return StringType()


def storable(t: DataType) -> DataType:
    """The type as a column: text where the kind is mixed or unknown, or where names differ in case only."""
    if isinstance(t, StructType):
        names = {f.name.lower() for f in t}
        return StructType([StructField(f.name, storable(f.dataType)) for f in t]) if len(names) == len(t.fields) > 0 else StringType()
    if isinstance(t, ArrayType):
        return ArrayType(storable(t.elementType))
    if isinstance(t, DecimalType):
        return DecimalType(DIGITS, t.scale)
    return t if isinstance(t, (LongType, DoubleType)) or t.simpleString() == "boolean" else StringType()


def document_types(current: DataFrame) -> dict[str, StructType]:
    """Fields of the documents of each resource. Only one type per resource comes to the driver."""
    found = current.groupBy("name").agg(F.expr("schema_of_variant_agg(parse_json(v))").alias("fields"))
    return {r["name"]: DataType.fromDDL(r["fields"].replace("OBJECT<", "STRUCT<")) for r in found.collect() if "<" in r["fields"]}


def columns(fields: StructType) -> dict[str, tuple[str, DataType]]:
    """Column name and type for each field; a name that is taken, in whatever case, gets underscores."""
    taken, found = {c.lower() for c in [*TY, *OWN, "stored_version"]}, {}
    for f in fields:
        name = f.name
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found[f.name] = name, storable(f.dataType)
    return found


def typed_columns(current: DataFrame, fields: StructType) -> DataFrame:
    """Records of one resource with a column for each field of their documents."""
    found = columns(fields)
    doc = F.from_json("v", StructType([StructField(f, t) for f, (_, t) in found.items()]))
    docs = current.select(*TY, *OWN, doc.alias("doc"))
    return docs.select(*TY, *OWN, *[F.col("doc").getField(f).alias(name) for f, (name, _) in found.items()])
