from pyspark.sql import functions as F

from chalkline.functions import code_of, descriptor_namespace, json_object, snake_case, split_descriptor, surrogate_key
from chalkline.functions.documents import parse_document
from chalkline.functions.naming import snake_case_text


def test_snake_case_handles_acronyms(spark):
    names = ["studentCTEProgramAssociations", "studentTitleIPartAProgramAssociations", "students",
             "localEducationAgencies", "grades"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(snake_case("name")).collect()]
    assert got == ["student_cte_program_associations", "student_title_i_part_a_program_associations",
                   "students", "local_education_agencies", "grades"]
    assert [snake_case_text(n) for n in names] == got


def test_descriptor_parts(spark):
    df = spark.createDataFrame([("uri://ed-fi.org/SexDescriptor#Male",), ("Male",), (None,)], "d string")
    r = df.select(code_of("d").alias("c"), descriptor_namespace("d").alias("n"),
                  *[c.alias(f"s{i}") for i, c in enumerate(split_descriptor("d"))]).collect()
    assert (r[0].c, r[0].n, r[0].s0, r[0].s1) == ("Male", "uri://ed-fi.org/", "uri://ed-fi.org/SexDescriptor", "Male")
    assert (r[1].c, r[1].n, r[1].s0) == ("Male", None, None)
    assert r[2].c is None


def test_json_object_rejects_scalars_truncation_and_trailing_text(spark):
    # made-up document texts for the test, including deliberately broken ones
    vals = ['{"id":"a"}', ' {"id": "b"} ', '\n{"id": "b"}\t\r\n', '{"id": "x"', '"scalar"', '[1]', '{"a":1} x', '{"a":1} {"b":2}',
            '{"a":1},{"b":2}', '{"a":1},{"b":', '', None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(F.coalesce(json_object("v"), F.lit(False))).collect()]
    assert got == [True] * 3 + [False] * 9


def test_surrogate_key_laws(spark):
    rows = [("a", "b"), ("a", "b"), ("a|", "b"), ("a", "|b"), (None, "b"), ("", "b"), ("~", "b"), ("a", None)]
    df = spark.createDataFrame(rows, "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[0] == keys[1]
    assert len(set(keys[1:])) == len(rows) - 1
    again = [r[0] for r in df.repartition(3).select(surrogate_key("x", "y")).collect()]
    assert sorted(again) == sorted(keys)


def test_documents_are_parsed_once(spark):
    text = F.concat(F.lit('{"id": '), "id", F.lit("}"))
    rows = spark.range(1).select(text.alias("v")).select(parse_document("v").alias("doc"))
    code = spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "codegen")
    assert code.count("variant.VariantExpressionEvalUtils.parseJson(") == 1
