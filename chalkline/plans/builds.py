"""Build jobs: storing models as versioned tables, incremental rebuilds,
publishing a warehouse version at once, auditing and log retention."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators import runlog as RL
from chalkline.plans import attendance, edorg, outcomes, staging, students
from chalkline.plans.context import Deployment, stage_current
from chalkline.session import new_work_dir
from chalkline.sinks import warehouse as W
from chalkline.sources.crosswalk import write_accepted_crosswalks

TY = ["tenant_code", "api_year"]
# Models that a build stores just as the job of that name returns them.
STAGING_JOBS = (
    students.stage_students, students.union_programs, students.union_contacts, students.student_identifiers_wide,
    students.student_indicators_wide, students.student_characteristic_flags, students.contact_points_wide,
    edorg.course_identifiers_wide, edorg.course_level_flags, edorg.staff_identifiers_wide, staging.resolve_descriptors,
)
WAREHOUSE_JOBS = (
    students.special_ed_status, students.program_flags, attendance.absence_bands, outcomes.most_severe_behavior,
    outcomes.classify_participants, outcomes.normalize_assessment_scores, outcomes.normalize_objective_scores, outcomes.assessment_subjects,
)


def _summary(spark: SparkSession, root: str, version: str, models) -> DataFrame:
    """Rows per model and tenant-year as stored in one version."""
    parts = []
    for m in models:
        df = spark.read.parquet(f"{root}/version={version}/{m}")
        parts.append(df.groupBy(*TY).agg(F.count("*").alias("rows")).select(
            F.lit(m).alias("model"), F.lit(version).alias("version"), *TY, "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def materialize_models(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Store models as tables, then rebuild only the tenant-years loaded since their last build.

    A full refresh writes the first version; the incremental run replaces the
    changed tenant-years (clearing those whose rows are all gone) and leaves
    the others as they are.  Returns rows and version per model and tenant-year.
    """
    dep = dep or Deployment(spark, root)
    out = new_work_dir(spark, "models")
    models = {
        "daily_attendance": attendance.daily_attendance(spark, root, dep),
        "unweighted_gpa": outcomes.O.unweighted_gpa(outcomes.final_grades_of(dep)),
        "fact_enrollment": students.fact_enrollment_of(dep),
    }
    changed = RL.changed_partitions(dep.table("run_log"))
    parts = []
    for name, df in models.items():
        W.materialize(df, f"{out}/{name}", full_refresh=True)
        W.materialize(df, f"{out}/{name}", changed=changed)
        parts.append(W.read_stored(spark, f"{out}/{name}").groupBy(F.lit(name).alias("model"), F.col("stored_version").alias("version"), *TY).agg(
            F.count("*").alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def publish_warehouse_swap(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Build the attendance, grade and student models aside, then switch readers to them at once."""
    dep = dep or Deployment(spark, root)
    out = new_work_dir(spark, "warehouse")
    models = {
        "attendance_rates": attendance.rates_of(dep),
        "unweighted_gpa": outcomes.O.unweighted_gpa(outcomes.final_grades_of(dep)),
        "stage_students": students.stage_students(spark, root, dep),
    }
    version = W.publish_swap(spark, models, out)
    return _summary(spark, out, version, models)


def warehouse_models(spark: SparkSession, root: str, dep: Deployment | None = None) -> dict[str, dict[str, DataFrame]]:
    """Every staging, rule and warehouse model, by layer."""
    dep = dep or Deployment(spark, root)
    return {
        "build": {
            "school_days": attendance.school_days_of(dep),
            "valid_enrollments": attendance.valid_enrollments_of(dep),
            "classify_attendance_events": attendance.classified_events_of(dep),
            "daily_attendance": attendance.daily_attendance(spark, root, dep),
            "score_letter_grades": outcomes.scored_grades_of(dep),
            "classify_discipline_actions": outcomes.classified_actions_of(dep),
            "student_subgroups": students.subgroups_of(dep),
            **{job.__name__: job(spark, root, dep) for job in STAGING_JOBS},
        },
        "wh": {
            "dim_student": students.student_dimension_of(dep),
            "dim_school": edorg.dim_school(spark, root, dep),
            "dim_calendar_date": edorg.dim_calendar_date(spark, root, dep),
            "dim_section": edorg.dim_section(spark, root, dep),
            "dim_class_period": edorg.dim_class_period(spark, root, dep),
            "dim_program": edorg.dim_program(spark, root, dep),
            "fact_enrollment": students.fact_enrollment_of(dep),
            "fact_staff_assignment": edorg.fact_staff_assignment(spark, root, dep),
            "fact_student_contact": students.fact_student_contact(spark, root, dep),
            "fact_section_attendance": attendance.section_attendance(spark, root, dep),
            "fact_academic_history": outcomes.academic_history(spark, root, dep),
            "attendance_rates": attendance.rates_of(dep),
            "chronic_absence": attendance.A.chronic_absence(attendance.rates_of(dep), dep.params),
            "unweighted_gpa": outcomes.O.unweighted_gpa(outcomes.final_grades_of(dep)),
            "discipline_summary": outcomes.O.discipline_summary(outcomes.classified_actions_of(dep)),
            "network_membership": edorg.network_membership(spark, root, dep),
            **{job.__name__: job(spark, root, dep) for job in WAREHOUSE_JOBS},
        },
    }


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Run every staging, rule and warehouse model and store the build and warehouse layers.

    Independent models are written at the same time, each with an audit row (row count and
    outcome, observed during the write).  Returns the audit rows of this build.
    """
    out = new_work_dir(spark, "build")
    staged = stage_current(Deployment(spark, root), f"{out}/build/current_records")
    dep = Deployment(spark, root, staged=staged)
    write_accepted_crosswalks(spark, dep.table("seed_files"), f"{out}/rules")
    W.write_with_audit({
        f"{layer}.{name}": (df, f"{out}/{layer}/{name}")
        for layer, models in warehouse_models(spark, root, dep).items() for name, df in models.items()
    }, f"{out}/_audit")
    return spark.read.parquet(f"{out}/_audit")


def audit_build_results(spark: SparkSession, root: str) -> DataFrame:
    """Build outcomes per tenant, year and target, with the prod rows appended to an audit table."""
    report = staging.audit_build_results(spark, root)
    out = new_work_dir(spark, "audit")
    W.append_build_audit(report, f"{out}/build_audit")
    return report


def expire_old_runs(spark: SparkSession, root: str, dry_run: bool = False) -> DataFrame:
    """Run-log rows kept by the retention window; the kept log is rewritten unless a dry run.

    The number of expired rows is stored beside it.
    """
    dep = Deployment(spark, root)
    out = new_work_dir(spark, "run-log")
    kept, expired = W.expire_runs(dep.table("run_log"), f"{out}/run_log", dep.params.retention_as_of,
                            dep.params.retention_days, dry_run)
    spark.range(1).select(
        F.lit(dep.params.retention_as_of.isoformat(" ")).alias("as_of"), F.lit(dry_run).alias("dry_run"), F.lit(expired).alias("expired"),
    ).write.parquet(f"{out}/expired")
    return kept if dry_run else spark.read.parquet(f"{out}/run_log")
