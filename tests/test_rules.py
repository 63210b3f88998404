import pytest

from chalkline.rules import DEFAULT_PARAMS
from chalkline.sources.crosswalk import DuplicateRuleKey, crosswalk_report, rule_rows_from_text, rule_table_from_text


def test_rule_text_normalization(spark):
    text = "program_name,indicator_name,is_active,is_annual,is_ever\n" \
           " Special Education ,special_ed,TRUE,true,True\nTitle I,title_i,false,,NULL\n"
    rows = rule_rows_from_text(text, "xwalk_student_programs.csv")
    assert rows[0] == {"program_name": "Special Education", "indicator_name": "special_ed",
                       "is_active": True, "is_annual": True, "is_ever": True}
    assert rows[1]["is_annual"] is None and rows[1]["is_ever"] is None and rows[1]["is_active"] is False
    df = rule_table_from_text(spark, text, "xwalk_student_programs.csv")
    assert dict(df.dtypes)["is_active"] == "boolean" and df.count() == 2


def test_duplicate_keys_rejected_and_header_only_accepted(spark):
    with pytest.raises(DuplicateRuleKey):
        rule_rows_from_text("a,b\nx,1\nx,2\n", "xwalk_thing.csv")
    assert rule_rows_from_text("a,b\nx,1\nx,2\n", "xwalk_thing.csv", on_duplicate="first") == [{"a": "x", "b": "1"}]
    assert rule_table_from_text(spark, "a,b\n", "xwalk_empty.csv").count() == 0


def test_crosswalk_report(spark):
    lines = [
        ("x.csv", 1, "k,v"), ("x.csv", 2, "a,1"), ("x.csv", 3, " a ,null"), ("x.csv", 4, "b,"),
        ("empty.csv", 1, "k,v"),
        ("xwalk_network_association_types.csv", 1, "p,t,n"),
        ("xwalk_network_association_types.csv", 2, "P,Member,x"),
        ("xwalk_network_association_types.csv", 3, "P,Other,y"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = {r.file_name: tuple(r)[1:] for r in crosswalk_report(df).collect()}
    assert got["x.csv"] == (3, 2, 1, False)
    assert got["empty.csv"] == (0, 0, 0, True)
    assert got["xwalk_network_association_types.csv"] == (2, 0, 0, True)


def test_default_params():
    assert DEFAULT_PARAMS.chronic_threshold == 90 and DEFAULT_PARAMS.chronic_min_days == 20
    assert DEFAULT_PARAMS.excluded_withdraw_codes == ("No show", "Invalid enrollment")
