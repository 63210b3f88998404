"""Grades, transcripts, discipline and assessments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.descriptors import code_of, descriptor_namespace
from chalkline.operators.current import last_per
from chalkline.rules import DEFAULT_PARAMS, RuleParams

TY = ["tenant_code", "api_year"]
STUDENT = [*TY, "student_unique_id"]


def letter_key(letter) -> F.Column:
    """Lookup key of a letter grade: case and outer spaces do not matter."""
    return F.lower(F.trim(letter))


def score_letter_grades(grades: DataFrame, letter_rules: DataFrame) -> DataFrame:
    """Grade points, GPA exclusion, D/F flag and sort index of each grade (null when unmapped)."""
    r = (letter_rules.select(
        F.col("letter_grade").alias("letter_key"),
        F.col("unweighted_gpa_points").cast("decimal(9,4)").alias("points"),
        "exclude_from_gpa", "is_dorf", "grade_sort_index",
    ))
    g = grades.withColumn("letter_key", letter_key(F.col("letter_grade")))
    return g.join(r, "letter_key", "left")


def unweighted_gpa(scored: DataFrame) -> DataFrame:
    """Mean points over included grades and the number of D/F grades, per student and year."""
    included = F.col("points").isNotNull() & ~F.coalesce(F.col("exclude_from_gpa"), F.lit(False))
    g = scored.groupBy(*STUDENT).agg(
        F.count("*").alias("graded"),
        F.count_if(included).alias("gpa_grades"),
        F.sum(F.when(included, F.col("points"))).alias("_pts"),
        F.count_if(F.coalesce(F.col("is_dorf"), F.lit(False))).alias("dorf_grades"),
    )
    gpa = F.when(F.col("gpa_grades") > 0, F.col("_pts").cast("double") / F.col("gpa_grades"))
    return g.select(*STUDENT, "graded", "gpa_grades", gpa.alias("gpa"), "dorf_grades")


def grade_distribution(scored: DataFrame) -> DataFrame:
    """Counts per letter in letter order (sort index, nulls last), not alphabetical."""
    g = scored.groupBy(*TY, "letter_key").agg(
        F.count("*").alias("grades"), F.min("grade_sort_index").alias("grade_sort_index")
    )
    return g.select(*TY, "letter_key", "grade_sort_index", "grades").orderBy(
        "tenant_code", "api_year", F.asc_nulls_last("grade_sort_index"), F.asc_nulls_last("letter_key")
    )


def academic_history(transcripts: DataFrame, letter_rules: DataFrame) -> DataFrame:
    """Courses, credits attempted and earned, failures and term GPA per student and term."""
    t = transcripts.withColumn("term", code_of("term_descriptor"))
    t = score_letter_grades(t, letter_rules)
    included = F.col("points").isNotNull() & ~F.coalesce(F.col("exclude_from_gpa"), F.lit(False))
    zero = F.lit(0).cast("decimal(18,4)")
    g = t.groupBy(*STUDENT, "term").agg(
        F.count("*").alias("courses"),
        F.sum(F.coalesce("attempted_credits", zero)).alias("attempted_credits"),
        F.sum(F.coalesce("earned_credits", zero)).alias("earned_credits"),
        F.count_if(code_of("result_descriptor") == "Fail").alias("failed"),
        F.sum(F.when(included, F.col("points"))).alias("_pts"),
        F.count_if(included).alias("_n"),
    )
    return g.select(
        *STUDENT, "term", "courses",
        F.col("attempted_credits").cast("decimal(18,4)").alias("attempted_credits"),
        F.col("earned_credits").cast("decimal(18,4)").alias("earned_credits"),
        "failed",
        F.when(F.col("_n") > 0, F.col("_pts").cast("double") / F.col("_n")).alias("term_gpa"),
    )


def classify_discipline_actions(actions: DataFrame, action_rules: DataFrame, params: RuleParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per listed discipline of each action, with severity and the four action flags."""
    a = actions.select(
        *TY, "record_id", "student_unique_id", "action_id", "incident_id", "discipline_date",
        F.explode("disciplines").alias("d"),
    ).select(
        *TY, "record_id", "student_unique_id", "action_id", "incident_id", "discipline_date",
        code_of("d.disciplineDescriptor").alias("action"),
        descriptor_namespace("d.disciplineDescriptor").alias("_ns"),
    )
    r = (action_rules.select(
        F.col("discipline_action").alias("_code"), "severity_order", "is_oss", "is_iss", "is_exp", "is_minor",
    ))
    cond = (a["action"] == r["_code"]) & (a["_ns"] == F.lit(params.ed_fi_namespace))
    j = a.join(r, cond, "left")
    mapped = F.col("_code").isNotNull()
    return j.select(
        *TY, "record_id", "action", "student_unique_id", "action_id", "incident_id", "discipline_date",
        "severity_order",
        *[F.when(mapped, F.coalesce(c, F.lit(False))).alias(c) for c in ("is_oss", "is_iss", "is_exp", "is_minor")],
    )


def discipline_summary(classified: DataFrame) -> DataFrame:
    """Distinct incidents and actions of each kind per student and year, and the gravest action.

    Actions are first reduced to one row per action id (its flags or-ed), so
    the per-student counts are plain conditional counts; only the incident
    count needs a distinct aggregate.
    """
    per_action = classified.groupBy(*STUDENT, "action_id").agg(
        *[F.bool_or(F.coalesce(c, F.lit(False))).alias(c) for c in ("is_oss", "is_iss", "is_exp", "is_minor")],
    )
    counts = per_action.groupBy(*STUDENT).agg(
        F.count(F.col("action_id")).alias("actions"),
        *[F.count_if(F.col(c) & F.col("action_id").isNotNull()).alias(f"{c[3:]}_actions")
          for c in ("is_oss", "is_iss", "is_exp", "is_minor")],
    )
    per_student = classified.groupBy(*STUDENT).agg(
        F.count_distinct("incident_id").alias("incidents"),
        F.min_by(F.when(F.col("severity_order").isNotNull(), F.col("action")),
                 F.when(F.col("severity_order").isNotNull(),
                        F.struct((-F.col("severity_order")).alias("s"), F.col("action")))).alias("most_severe"),
    )
    out = per_student.join(counts, STUDENT)
    return out.select(*STUDENT, "incidents", "actions", "oss_actions", "iss_actions", "exp_actions",
                      "minor_actions", "most_severe")


def most_severe_action(classified: DataFrame) -> DataFrame:
    """The gravest action per student and incident (severity desc, nulls last; then action, id)."""
    c = classified.where(F.col("incident_id").isNotNull())
    order = F.struct(
        F.col("severity_order").isNull().alias("n"), (-F.col("severity_order")).alias("s"),
        F.col("action").alias("a"), F.col("action_id").alias("i"),
    )
    g = c.groupBy(*STUDENT, "incident_id").agg(
        F.min_by(F.struct("action", "action_id", "severity_order"), order).alias("_w"),
        F.count("*").alias("actions"),
    )
    return g.select(*STUDENT, "incident_id", "_w.action", "_w.action_id", "_w.severity_order", "actions")


def most_severe_behavior(behaviors: DataFrame, behavior_rules: DataFrame) -> DataFrame:
    """The gravest behaviour per student and incident, ranked by the behaviours rule table."""
    r = (behavior_rules.select(F.col("behavior_type").alias("behavior"), "severity_order"))
    b = behaviors.withColumn("behavior", code_of("behavior_descriptor")).join(r, "behavior", "left")
    order = F.struct(F.col("severity_order").isNull().alias("n"), (-F.col("severity_order")).alias("s"),
                     F.col("behavior").alias("b"))
    g = b.groupBy(*STUDENT, "incident_id").agg(F.min_by(F.struct("behavior", "severity_order"), order).alias("_w"))
    return g.select(*STUDENT, "incident_id", "_w.behavior", "_w.severity_order")


def classify_participants(behaviors: DataFrame, params: RuleParams = DEFAULT_PARAMS) -> DataFrame:
    """Participation codes per student and incident, and whether the student is an offender.

    Codes are gathered as a set, so a group holds at most one entry per code
    of the participation code list however many records it has.
    """
    per = behaviors.select(
        *STUDENT, "incident_id",
        F.explode_outer("participation").alias("p"),
    ).select(*STUDENT, "incident_id", code_of("p.disciplineIncidentParticipationCodeDescriptor").alias("code"))
    g = per.groupBy(*STUDENT, "incident_id").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    non = F.array(*[F.lit(x) for x in params.non_offender_codes])
    offender = (F.size("codes") == 0) | F.exists("codes", lambda x: ~F.array_contains(non, x))
    return g.withColumn("is_offender", offender)


def _score_name(e) -> F.Column:
    return code_of(e["assessmentReportingMethodDescriptor"])


def normalize_scores(sittings: DataFrame, score_rules) -> DataFrame:
    """One column per normalized score name, from the rule table keyed by assessment,
    namespace and original score name; the first matching result when several."""
    norms: dict[str, list] = {}
    for r in score_rules:
        norms.setdefault(r["normalized_score_name"], []).append(
            (r["assessment_identifier"], r["namespace"], r["original_score_name"])
        )
    items = F.coalesce("score_results", F.array())
    cols = []
    for norm, keys in norms.items():
        hit = F.filter(items, _name_in_rules(keys))
        cols.append(F.try_element_at(F.transform(hit, lambda e: e["result"]), F.lit(1)).alias(norm))
    return sittings.select(*TY, "record_id", "assessment_identifier", "student_unique_id", "administration_date", *cols)


def _name_in_rules(keys):
    def pred(e):
        c = F.lit(False)
        for a, ns, name in keys:
            c = c | (
                (F.col("assessment_identifier") == a)
                & (F.col("assessment_namespace") == ns)
                & (_score_name(e) == name)
            )
        return c

    return pred


def normalize_objective_scores(sittings: DataFrame, score_rules) -> DataFrame:
    """One row per sitting and objective, one column per normalized objective score."""
    o = sittings.select(
        *TY, "record_id", "assessment_identifier", "assessment_namespace", F.explode("objectives").alias("o")
    ).select(
        *TY, "record_id", "assessment_identifier", "assessment_namespace",
        F.col("o.objectiveAssessmentReference.identificationCode").alias("objective_code"),
        F.col("o.scoreResults").alias("score_results"),
    )
    norms: dict[str, list] = {}
    for r in score_rules:
        norms.setdefault(r["normalized_score_name"], []).append((
            r["assessment_identifier"], r["namespace"], r["objective_assessment_identification_code"],
            r["original_score_name"],
        ))
    cols = []
    for norm, keys in norms.items():
        def pred(e, keys):
            c = F.lit(False)
            for a, ns, obj, name in keys:
                c = c | (
                    (F.col("assessment_identifier") == a) & (F.col("assessment_namespace") == ns)
                    & (F.col("objective_code") == obj) & (_score_name(e) == name)
                )
            return c

        hit = F.filter(F.coalesce("score_results", F.array()), _unary(pred, keys))
        cols.append(F.try_element_at(F.transform(hit, lambda e: e["result"]), F.lit(1)).alias(norm))
    return o.select(*TY, "record_id", "objective_code", *cols)


def _unary(fn, keys):
    return lambda e: fn(e, keys)


def assessment_subjects(sittings: DataFrame, subject_rules: DataFrame) -> DataFrame:
    """Academic subject of each sitting from a score's name and value (smallest when several)."""
    s = sittings.select(
        *TY, "record_id", "assessment_identifier", "assessment_namespace", F.explode("score_results").alias("e")
    ).select(
        *TY, "record_id", "assessment_identifier", "assessment_namespace",
        _score_name(F.col("e")).alias("score_name"), F.col("e.result").alias("score_result"),
    )
    r = (subject_rules.select(
        "assessment_identifier", F.col("namespace").alias("assessment_namespace"),
        "score_name", "score_result", "academic_subject",
    ))
    j = s.join(r, ["assessment_identifier", "assessment_namespace", "score_name", "score_result"])
    return j.groupBy(*TY, "record_id").agg(F.min("academic_subject").alias("academic_subject"))
