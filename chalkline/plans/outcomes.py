"""Outcome jobs: grades and GPA, academic history, discipline and assessments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.descriptors import code_of
from chalkline.operators import outcomes as O
from chalkline.operators import resources as RS
from chalkline.plans.context import Deployment, per_deployment
from chalkline.operators.students import per_subgroup
from chalkline.plans.students import demographics_of

STUDENT = ["tenant_code", "api_year", "student_unique_id"]


def _dep(spark, root) -> Deployment:
    return Deployment(spark, root)


@per_deployment
def scored_grades_of(dep: Deployment) -> DataFrame:
    g = dep.current("outcome_records", "grades", RS.GRADES).withColumn("grade_type", code_of("grade_type_descriptor"))
    return O.score_letter_grades(g, dep.rule("xwalk_letter_grades.csv"))


@per_deployment
def final_grades_of(dep: Deployment) -> DataFrame:
    return scored_grades_of(dep).where(F.col("grade_type") == "Final")


def score_letter_grades(spark: SparkSession, root: str) -> DataFrame:
    """Grade points, GPA exclusion, D/F flag and sort index of each current grade."""
    s = scored_grades_of(_dep(spark, root))
    return s.select(
        "tenant_code", "api_year", "record_id", "student_unique_id", "section_identifier", "grade_type",
        "letter_grade", "letter_key", "points", "exclude_from_gpa", "is_dorf", "grade_sort_index",
    )


def unweighted_gpa(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted GPA over included final grades and the number of D/F grades."""
    return O.unweighted_gpa(final_grades_of(_dep(spark, root)))


def grade_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Final letter grade counts per tenant and year, in letter order."""
    return O.grade_distribution(final_grades_of(_dep(spark, root)))


def gpa_by_subgroup(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Mean GPA and share of students with a D or F, for all students and each subgroup."""
    dep = dep or Deployment(spark, root)
    gpa = O.unweighted_gpa(final_grades_of(dep))
    g = per_subgroup(gpa.join(demographics_of(dep), STUDENT), students=F.count("*"), mean_gpa=F.avg("gpa"),
                     dorf_students=F.count_if(F.col("dorf_grades") > 0))
    return g.withColumn("dorf_rate", F.lit(100.0) * F.col("dorf_students") / F.col("students"))


def academic_history(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Credits attempted and earned, course count, failures and GPA per student and term."""
    dep = dep or Deployment(spark, root)
    t = dep.current("outcome_records", "courseTranscripts", RS.COURSE_TRANSCRIPTS)
    return O.academic_history(t, dep.rule("xwalk_letter_grades.csv"))


@per_deployment
def classified_actions_of(dep: Deployment) -> DataFrame:
    a = dep.current("outcome_records", "disciplineActions", RS.DISCIPLINE_ACTIONS)
    return O.classify_discipline_actions(a, dep.rule("xwalk_discipline_actions.csv"), dep.params)


def classify_discipline_actions(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Severity and suspension, expulsion and minor flags of each discipline action."""
    return classified_actions_of(dep or Deployment(spark, root))


def discipline_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct incidents and actions of each kind per student and year."""
    return O.discipline_summary(classified_actions_of(_dep(spark, root)))


def most_severe_action(spark: SparkSession, root: str) -> DataFrame:
    """The gravest discipline action per student and incident."""
    return O.most_severe_action(classified_actions_of(_dep(spark, root)))


@per_deployment
def behaviors_of(dep: Deployment) -> DataFrame:
    return dep.current("outcome_records", "studentDisciplineIncidentBehaviorAssociations", RS.INCIDENT_BEHAVIORS)


def most_severe_behavior(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """The gravest behaviour per student and incident, ranked by the behaviours rule table."""
    dep = dep or Deployment(spark, root)
    return O.most_severe_behavior(behaviors_of(dep), dep.rule("xwalk_discipline_behaviors.csv"))


def classify_participants(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Offenders separated from victims, witnesses and reporters among incident participants."""
    dep = dep or Deployment(spark, root)
    return O.classify_participants(behaviors_of(dep), dep.params)


def suspension_rate_by_subgroup(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Share of students with an out-of-school or in-school suspension, per subgroup."""
    dep = dep or Deployment(spark, root)
    s = O.discipline_summary(classified_actions_of(dep)).select(*STUDENT, "oss_actions", "iss_actions")
    j = demographics_of(dep).join(s, STUDENT, "left")
    oss = F.coalesce(F.col("oss_actions"), F.lit(0)) > 0
    iss = F.coalesce(F.col("iss_actions"), F.lit(0)) > 0
    # One row per student on both sides: plain counts are distinct counts here.
    g = per_subgroup(j, students=F.count("*"), oss_students=F.count_if(oss), iss_students=F.count_if(iss), _susp=F.count_if(oss | iss))
    return g.select(
        "tenant_code", "api_year", "subgroup_category", "subgroup_value", "students", "oss_students",
        "iss_students", (F.lit(100.0) * F.col("_susp") / F.col("students")).alias("suspended_rate"),
    )


@per_deployment
def sittings_of(dep: Deployment) -> DataFrame:
    return dep.current("outcome_records", "studentAssessments", RS.STUDENT_ASSESSMENTS)


def normalize_assessment_scores(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Vendor score names renamed per assessment and widened to one column per normalized score."""
    dep = dep or Deployment(spark, root)
    return O.normalize_scores(sittings_of(dep), dep.rule_rows("xwalk_assessment_scores.csv"))


def normalize_objective_scores(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Objective scores of each sitting, renamed and widened."""
    dep = dep or Deployment(spark, root)
    s = dep.current("outcome_records", "studentAssessments", RS.OBJECTIVE_ASSESSMENTS)
    return O.normalize_objective_scores(s, dep.rule_rows("xwalk_objective_assessment_scores.csv"))


def assessment_subjects(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Academic subject of each assessment sitting from a score's name and value."""
    dep = dep or Deployment(spark, root)
    return O.assessment_subjects(sittings_of(dep), dep.rule("xwalk_student_assessment_subject.csv"))
