"""Typed tables of staged records: inferred columns, new fields, and incremental runs."""

from pyspark.sql.types import DataType

from chalkline.operators.current import current_records
from chalkline.operators.typed import merge_types, storable
from chalkline.plans.staging import stage_typed_tables
from chalkline.sinks.warehouse import read_stored
from tests.helpers import env_row, envelope, rows_of


def records(spark, rows):
    return current_records(envelope(spark, rows), envelope(spark, []), keep_text=True, count_versions=True)


def stored(spark, root, name):
    return read_stored(spark, f"{root}/{name}").drop("stored_version")


def as_text(df):
    return sorted(df.selectExpr(f"to_json(struct({', '.join(f'`{c}`' for c in sorted(df.columns))})) AS t").collect())


def test_incremental_tables_equal_those_of_a_full_run(spark, scratch):
    first = [
        env_row("students", {"id": "a", "name": {"first": "Ana"}, "credits": 2, "Record_ID": "x"}),
        env_row("students", {"id": "b", "name": {"first": None}, "flags": []}, year=2023),
        env_row("schools", {"id": "s", "schoolId": 7}),
    ]
    second = [*first[1:],
              env_row("students", {"id": "a", "name": {"first": "Ana", "last": "Li"}, "credits": 2.5, "Record_ID": "x"}, pulled="2023-10-01 02:00:00"),
              env_row("students", {"id": "c", "flags": [{"code": "f"}], "mixed": 1}, pulled="2023-10-01 02:00:00", row=2),
              env_row("students", {"id": "d", "mixed": "one"}, pulled="2023-10-01 02:00:00", row=3)]
    stage_typed_tables(records(spark, first), f"{scratch}/a")
    before = stored(spark, f"{scratch}/a", "students")
    assert dict(before.dtypes)["credits"] == "bigint" and "Record_ID_" in before.columns
    changed = spark.createDataFrame([("t1", 2024)], "tenant_code string, api_year int")
    stage_typed_tables(records(spark, second), f"{scratch}/a", changed)
    stage_typed_tables(records(spark, second), f"{scratch}/b")
    for name in ("students", "schools"):
        one, other = (stored(spark, f"{scratch}/{x}", name) for x in "ab")
        assert sorted(one.dtypes) == sorted(other.dtypes) and as_text(one) == as_text(other)
    after = stored(spark, f"{scratch}/a", "students")
    assert dict(after.dtypes)["mixed"] == "string" and dict(after.dtypes)["name"] == "struct<first:string,last:string>"
    assert rows_of(after, ["record_id", "credits", "mixed"]) == [("a", 2.5, None), ("b", None, None), ("c", None, "1"), ("d", None, "one")]


def test_types_of_both_sides_hold_all_values():
    def merged(a, b):
        return storable(merge_types(DataType.fromDDL(a), DataType.fromDDL(b))).simpleString()

    assert merged("bigint", "decimal(5,2)") == "decimal(38,2)"
    assert merged("double", "bigint") == "double"
    assert merged("void", "void") == "string"
    assert merged("bigint", "struct<a:string>") == "string"
    assert merged("array<void>", "array<struct<a:bigint>>") == "array<struct<a:bigint>>"
    assert merged("struct<a:bigint>", "struct<A:bigint>") == "string"  # columns differ in more than case
