"""References from one record to another, and whether a current record defines them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.documents import parse_document

# Entities whose references are checked; a reference is named ENTITY + "Reference", the records ENTITY + "s".
ENTITIES = (
    "student", "staff", "school", "section", "session", "course", "courseOffering", "calendar", "gradingPeriod",
    "location", "program", "parent", "contact", "disciplineIncident", "studentAcademicRecord", "studentSectionAssociation",
)
TY = ["tenant_code", "api_year"]


def _fields(value: Column) -> Column:
    """Fields of a JSON object as a map; null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def _plain_fields(value: Column) -> Column:
    """(name, JSON text) of an object's fields in order of name, less those that are objects themselves."""
    plain = F.filter(F.map_entries(_fields(value)), lambda e: _fields(e["value"]).isNull())
    parts = F.transform(plain, lambda e: F.struct(e["key"], F.when(~F.is_variant_null(e["value"]), F.to_json(e["value"]))))
    return F.array_sort(parts).cast("array<struct<field:string,value:string>>")


def references(current: DataFrame) -> DataFrame:
    """One row per record and reference it holds: the entity, and the names and values of the reference's fields."""
    entries = F.filter(F.map_entries(_fields(parse_document("v"))), lambda e: (
        e["key"].isin([f"{entity}Reference" for entity in ENTITIES]) & _fields(e["value"]).isNotNull()))
    rows = current.select(*TY, "name", "record_id", F.explode(entries).alias("e"))
    rows = rows.select(
        *TY, "name", "record_id", F.col("e.key").alias("reference"), _plain_fields(F.col("e.value")).alias("parts"))
    return rows.select(
        *TY, "name", "record_id", "reference", F.concat(F.regexp_replace("reference", "Reference$", ""), F.lit("s")).alias("defined_by"),
        F.col("parts.field").alias("fields"), F.col("parts.value").alias("values"))


def definitions(current: DataFrame, shapes: DataFrame) -> DataFrame:
    """Every combination of values under which a record can be referred to.

    ``shapes`` has one row per kind of record with the lists of field names that references to it
    use. They come from the API's layout, so there are few, and every task gets them all: records
    dealt out by name would put each kind whole into one task. A field may stand at the
    top of the document or in one of its references, with different values; each counts.
    """
    known = current.join(F.broadcast(shapes), current["name"] == shapes["defined_by"]).select(
        *TY, "defined_by", "shapes", F.map_entries(_fields(parse_document("v"))).alias("top"), parse_document("v").alias("doc"))
    inner = F.flatten(F.transform(
        F.filter("top", lambda e: e["key"].endswith("Reference") & _fields(e["value"]).isNotNull()), lambda e: _plain_fields(e["value"])))
    known = known.select(
        *TY, "defined_by", F.explode("shapes").alias("fields"),
        F.array_distinct(F.concat(_plain_fields(F.col("doc")), inner)).alias("parts"))

    def extend(found: Column, field: Column) -> Column:
        values = F.filter("parts", lambda p: (p["field"] == field) & p["value"].isNotNull())
        return F.flatten(F.transform(found, lambda one: F.transform(values, lambda p: F.concat(one, F.array(p["value"])))))

    combined = F.aggregate("fields", F.array(F.array().cast("array<string>")), extend)
    return known.select(*TY, "defined_by", "fields", F.explode(combined).alias("values")).distinct()


def unresolved(found: DataFrame, current: DataFrame) -> DataFrame:
    """References that no current record defines, those without values or with a null among them included."""
    usable = (F.size("fields") > 0) & ~F.exists("values", lambda x: x.isNull())
    shapes = found.where(usable).groupBy("defined_by").agg(F.collect_set("fields").alias("shapes"))
    defined = definitions(current, shapes)
    # Definitions have neither nulls nor empty lists, so references with these find none.
    return found.join(defined, [*TY, "defined_by", "fields", "values"], "left_anti").select(found.columns)
