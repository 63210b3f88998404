"""Models that write their results: what is stored, and what happens when a write fails."""

import pytest
from pyspark.sql import functions as F

from chalkline.plans import attendance, edorg, outcomes, students
from chalkline.plans.context import Deployment
from chalkline.plans.staging import gate_domains
from chalkline.rules import RuleParams
from chalkline.sinks.warehouse import materialize, read_stored, superseded_versions, write_with_audit
from chalkline.sources.crosswalk import DuplicateRuleKey, rule_rows_from_text


def test_daily_attendance_is_stored_and_read_by_later_models(spark, data_root):
    dep = Deployment(spark, data_root)
    daily = attendance.daily_attendance(spark, data_root, dep)
    assert daily.inputFiles() and set(attendance.attendance_rates(spark, data_root, dep).inputFiles()) == set(daily.inputFiles())


def test_failed_model_is_on_record_and_fails_the_build(spark, scratch):
    broken = spark.range(3).select(F.raise_error(F.lit("made up for the test")).alias("x"))
    with pytest.raises(Exception, match="made up"):
        write_with_audit({"m": (broken, f"{scratch}/m"), "n": (spark.range(4), f"{scratch}/n")}, f"{scratch}/audit")
    audit = spark.read.parquet(f"{scratch}/audit").collect()
    assert sorted((r.model, r.status, r.rows) for r in audit) == [("m", "failed", None), ("n", "success", 4)]
    assert spark.read.parquet(f"{scratch}/n").count() == 4


def test_disabled_program_leaves_no_records(spark, data_root):
    def names(**switches):
        dep = Deployment(spark, data_root, params=RuleParams(**switches))
        return {r["name"] for r in gate_domains(spark, data_root, dep).select("name").distinct().collect()}

    program = "studentSpecialEducationProgramAssociations"
    from chalkline.rules import PROGRAM_RESOURCES

    assert names() - names(disabled_programs=(dict(PROGRAM_RESOURCES)[program],)) == {program}


def test_repeated_rule_rows_collapse_and_conflicting_ones_are_refused():
    text = "grade_level,grade_level_integer\nFirst,1\nFirst,1\n"
    assert len(rule_rows_from_text(text, "xwalk_grade_levels.csv")) == 1
    with pytest.raises(DuplicateRuleKey):
        rule_rows_from_text(text + "First,2\n", "xwalk_grade_levels.csv")


def test_only_changed_tenant_years_are_written(spark, scratch):
    def model(rows):
        return spark.createDataFrame(rows, "tenant_code string, api_year int, x int")

    first = materialize(model([("a", 2023, 1), ("a", 2024, 2), ("007", 2023, 3)]), scratch)
    changed = model([("a", 2023, 0), ("a", 2024, 0)])
    second = materialize(model([("a", 2023, 9), ("007", 2023, 8)]), scratch, changed=changed)
    # a/2024 has no rows any more; 007 was not to be rebuilt.
    assert sorted(map(tuple, read_stored(spark, scratch).select("tenant_code", "api_year", "x", "stored_version").collect())) == [
        ("007", 2023, 3, first), ("a", 2023, 9, second)]
    assert superseded_versions(spark, scratch) == []
    materialize(model([("b", 2025, 5)]), scratch, full_refresh=True)
    assert superseded_versions(spark, scratch) == [first]  # the second still says that a/2024 is empty
    assert [r.x for r in read_stored(spark, scratch).collect()] == [5]


def test_deployment_without_rule_files_has_no_rules(spark, data_root):
    dep = Deployment(spark, data_root)
    dep._tables["seed_files"] = dep.table("seed_files").limit(0)
    for job in (
        edorg.dim_school, edorg.course_identifiers_wide, edorg.course_level_flags, edorg.staff_identifiers_wide,
        edorg.network_membership, students.student_identifiers_wide, students.student_indicators_wide,
        students.student_characteristic_flags, students.program_flags, students.contact_points_wide, students.dim_student,
        outcomes.most_severe_behavior, outcomes.normalize_assessment_scores, outcomes.normalize_objective_scores, outcomes.assessment_subjects,
    ):
        job(spark, data_root, dep).limit(1).collect()


def test_special_education_dates_can_come_from_other_fields(spark, data_root):
    from chalkline.plans.students import special_ed_status

    dep = Deployment(spark, data_root, params=RuleParams(special_ed_begin_field="$.noSuchField"))
    assert special_ed_status(spark, data_root, dep).where("is_special_education_active").isEmpty()
    assert not special_ed_status(spark, data_root).where("is_special_education_active").isEmpty()
