"""Student jobs: demographics, identifiers, flags, programs, contacts,
subgroups, enrollments and the student dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.descriptors import code_of
from chalkline.functions.keys import surrogate_key
from chalkline.operators import attendance as A
from chalkline.operators import resources as RS
from chalkline.operators import students as S
from chalkline.operators.current import last_per
from chalkline.plans.attendance import rates_of, valid_enrollments_of
from chalkline.plans.context import Deployment, per_deployment
from chalkline.rules import PROGRAM_RESOURCES
from chalkline.session import store

STUDENT = ["tenant_code", "api_year", "student_unique_id"]


def _dep(spark, root) -> Deployment:
    return Deployment(spark, root)


def _d(value: date):
    return F.lit(value.isoformat()).cast("date")


@per_deployment
def seoa_of(dep: Deployment) -> DataFrame:
    """Each student's current organization association, the one pulled last."""
    a = dep.current("student_records", "studentEducationOrganizationAssociations", RS.STUDENT_EDORG_ASSOCIATIONS)
    return S.one_per_student(a)


@per_deployment
def school_assoc_of(dep: Deployment) -> DataFrame:
    return dep.current("student_records", "studentSchoolAssociations", RS.SCHOOL_ASSOCIATIONS)


@per_deployment
def demographics_of(dep: Deployment) -> DataFrame:
    return S.demographics(seoa_of(dep), school_assoc_of(dep), dep.params)


@per_deployment
def subgroups_of(dep: Deployment) -> DataFrame:
    return S.subgroups(demographics_of(dep))


def stage_students(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Typed student columns, with the deployment's extension field for home language."""
    dep = dep or Deployment(spark, root)
    fields = dict(RS.STUDENTS)
    for col, path in dep.params.extensions.items():
        fields[col] = (path, "string")
    s = S.one_per_student(dep.current("student_records", "students", fields))
    return s.select(*STUDENT, "first_name", "middle_name", "last_surname", "birth_date",
                    *dep.params.extensions.keys())


def race_ethnicity(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Each student's race list and Hispanic/Latino flag reduced to one label."""
    dep = dep or Deployment(spark, root)
    return S.race_ethnicity(seoa_of(dep), dep.params)


def student_subgroups(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """One row per student, demographic category and value, including all students."""
    return subgroups_of(dep or Deployment(spark, root))


def label_subgroups(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Subgroups with their display names and student counts."""
    dep = dep or Deployment(spark, root)
    g = subgroups_of(dep).groupBy("tenant_code", "api_year", "subgroup_category", "subgroup_value").agg(
        F.count("*").alias("students")
    )
    out = S.label_subgroups(
        g, dep.rule("xwalk_subgroup_category_display_names.csv"), dep.rule("xwalk_subgroup_value_display_names.csv")
    )
    return out.select("tenant_code", "api_year", "subgroup_category", "subgroup_value",
                      "category_display_name", "value_display_name", "students")


@per_deployment
def characteristic_flags_of(dep: Deployment) -> DataFrame:
    return S.characteristic_flags(seoa_of(dep), dep.rule_rows("xwalk_student_characteristics.csv"))


def student_characteristic_flags(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """One boolean column per characteristic named in the characteristics rule table."""
    return characteristic_flags_of(dep or Deployment(spark, root))


@per_deployment
def identifiers_of(dep: Deployment) -> DataFrame:
    return S.pivot_identifiers(
        seoa_of(dep), STUDENT, "identification_codes", "studentIdentificationSystemDescriptor",
        dep.rule_rows("xwalk_id_types_student.csv"),
    )


def student_identifiers_wide(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """One column per student identification system named in the id-types rule table."""
    return identifiers_of(dep or Deployment(spark, root))


def student_identification_codes(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """One row per identification code on each current organization association."""
    dep = dep or Deployment(spark, root)
    a = dep.current("student_records", "studentEducationOrganizationAssociations", RS.STUDENT_EDORG_ASSOCIATIONS)
    return S.identification_codes(a)


def student_indicators_wide(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Name/value student indicators as renamed, typed columns.

    A repeated indicator name in the rule table keeps its first row; the
    rejection itself is reported by the crosswalk report.
    """
    dep = dep or Deployment(spark, root)
    return S.indicators_wide(seoa_of(dep), dep.rule_rows("xwalk_student_indicators.csv", on_duplicate="first"))


@per_deployment
def grade_levels_of(dep: Deployment) -> DataFrame:
    g = dep.rule("xwalk_grade_levels.csv")
    return (g.select("grade_level", "grade_level_integer"))


def grade_level_ordinals(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Grade level labels of enrollments with their ordinal and enrollment count."""
    dep = dep or Deployment(spark, root)
    s = school_assoc_of(dep).select("tenant_code", "api_year", code_of("grade_descriptor").alias("grade_level"))
    counts = s.groupBy("tenant_code", "api_year", "grade_level").agg(F.count("*").alias("enrollments"))
    return counts.join(grade_levels_of(dep), "grade_level", "left").select(
        "tenant_code", "api_year", "grade_level", "grade_level_integer", "enrollments"
    )


def special_ed_status(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Students in special education, active as of the date and within the school year."""
    dep = dep or Deployment(spark, root)
    dates = {"begin_date": (dep.params.special_ed_begin_field, "date"), "end_date": (dep.params.special_ed_end_field, "date")}
    p = dep.current("student_records", "studentSpecialEducationProgramAssociations", {**RS.PROGRAM_ASSOCIATIONS, **dates})
    return S.special_ed_status(p, _d(dep.params.as_of), dep.params)


@per_deployment
def programs_of(dep: Deployment) -> DataFrame:
    types = dict(PROGRAM_RESOURCES)
    allowed = [n for n, t in PROGRAM_RESOURCES if t not in dep.params.disabled_programs]
    p = dep.current("student_records", allowed, RS.PROGRAM_ASSOCIATIONS)
    mapping = F.create_map(*[x for n in allowed for x in (F.lit(n), F.lit(types[n]))])
    return p.withColumn("program_type", mapping[F.col("name")])


def union_programs(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Program associations of all program resources in one table with a program type."""
    p = programs_of(dep or Deployment(spark, root))
    return p.select("tenant_code", "api_year", "name", "record_id", "program_type", "student_unique_id",
                    "program_name", "begin_date", "end_date")


def program_flags(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Active, annual and ever-enrolled flags per program named by the programs rule table."""
    dep = dep or Deployment(spark, root)
    return S.program_flags(programs_of(dep), dep.rule("xwalk_student_programs.csv"), _d(dep.params.as_of))


@per_deployment
def contacts_of(dep: Deployment) -> DataFrame:
    fields = dict(RS.CONTACT_POINTS)
    parents = dep.current("student_records", "parents", {**fields, "contact_unique_id": ("$.parentUniqueId", "string")})
    contacts = dep.current("student_records", "contacts", {**fields, "contact_unique_id": ("$.contactUniqueId", "string")})
    both = parents.unionByName(contacts).where(F.col("contact_unique_id").isNotNull())
    return S.pick_contacts(both)


def union_contacts(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Guardians from the parents and contacts resources as one current contact list."""
    c = contacts_of(dep or Deployment(spark, root))
    return c.select(
        "tenant_code", "api_year", "contact_unique_id", F.col("name").alias("source"), "first_name", "last_surname",
        F.coalesce(F.size("emails"), F.lit(0)).cast("int").alias("emails_n"),
        F.coalesce(F.size("phones"), F.lit(0)).cast("int").alias("phones_n"),
    ).withColumnsRenamed({"emails_n": "emails", "phones_n": "phones"})


@per_deployment
def contact_points_of(dep: Deployment) -> DataFrame:
    return S.contact_points(
        contacts_of(dep),
        dep.rule_rows("xwalk_parent_email_types.csv"),
        dep.rule_rows("xwalk_parent_phone_number_types.csv"),
    )


def contact_points_wide(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """One column per normalized email and phone type for each guardian."""
    return contact_points_of(dep or Deployment(spark, root))


def fact_student_contact(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """A student's guardians with relation, priority and normalized contact points."""
    dep = dep or Deployment(spark, root)
    link = {
        "student_unique_id": ("$.studentReference.studentUniqueId", "string"),
        "relation_descriptor": ("$.relationDescriptor", "string"),
        "is_primary": ("$.primaryContactStatus", "boolean"),
        "lives_with": ("$.livesWith", "boolean"),
        "priority": ("$.contactPriority", "int"),
    }
    p = dep.current("student_records", "studentParentAssociations",
                    {**link, "contact_unique_id": ("$.parentReference.parentUniqueId", "string")})
    c = dep.current("student_records", "studentContactAssociations",
                    {**link, "contact_unique_id": ("$.contactReference.contactUniqueId", "string")})
    links = p.unionByName(c).withColumn("_pref", (F.col("name") == "studentContactAssociations").cast("int"))
    keys = [*STUDENT, "contact_unique_id"]
    links = last_per(links.where(F.col("contact_unique_id").isNotNull()), keys, ["pull_timestamp", "_pref", "record_id"])
    points = contact_points_of(dep)
    wanted = [c for c in ("email_home", "phone_mobile")]
    points = points.select("tenant_code", "api_year", "contact_unique_id",
                           *[F.col(c) if c in points.columns else F.lit(None).cast("string").alias(c) for c in wanted])
    j = links.join(points, ["tenant_code", "api_year", "contact_unique_id"], "left")
    return j.select(*keys, code_of("relation_descriptor").alias("relation"), "is_primary", "lives_with",
                    "priority", "email_home", "phone_mobile")


def enrollment_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each current school enrollment with a stable key of tenant, year and natural key."""
    s = school_assoc_of(_dep(spark, root))
    return s.select(
        "tenant_code", "api_year", "student_unique_id", "school_id", "entry_date",
        surrogate_key("tenant_code", "api_year", "student_unique_id", "school_id", "entry_date").alias("k_enrollment"),
    )


@per_deployment
def fact_enrollment_of(dep: Deployment) -> DataFrame:
    as_of = _d(dep.params.as_of)
    school = valid_enrollments_of(dep).select(
        "tenant_code", "api_year", F.lit("school").alias("kind"), "record_id", "student_unique_id", "school_id",
        F.lit(None).cast("string").alias("section_identifier"),
        F.col("entry_date").alias("begin_date"), F.col("exit_date").alias("end_date"),
    )
    section = dep.current("student_records", "studentSectionAssociations", RS.SECTION_ASSOCIATIONS).select(
        "tenant_code", "api_year", F.lit("section").alias("kind"), "record_id", "student_unique_id", "school_id",
        "section_identifier", "begin_date", "end_date",
    )
    both = school.unionByName(section)
    active = (F.col("begin_date") <= as_of) & (F.col("end_date").isNull() | (F.col("end_date") >= as_of))
    return both.withColumn("is_active", F.coalesce(active, F.lit(False)))


def fact_enrollment(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Valid school and section enrollments with an active-as-of-date flag."""
    return fact_enrollment_of(dep or Deployment(spark, root))


def enrollment_counts_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Active students and enrollments per school as of the reporting date."""
    f = fact_enrollment_of(_dep(spark, root)).where((F.col("kind") == "school") & F.col("is_active"))
    return f.groupBy("tenant_code", "api_year", "school_id").agg(
        F.count_distinct("student_unique_id").alias("students"), F.count("*").alias("enrollments")
    )


def chronic_absence_by_subgroup(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Chronic absence counts and rate for all students and each demographic subgroup."""
    dep = dep or Deployment(spark, root)
    c = A.chronic_absence(rates_of(dep), dep.params).where("is_eligible")
    per_student = c.groupBy(*STUDENT).agg(F.bool_or("is_chronic").alias("chronic"))
    g = S.per_subgroup(per_student.join(demographics_of(dep), STUDENT), students=F.count("*"), chronic=F.count_if("chronic"))
    return g.withColumn("chronic_rate", F.lit(100.0) * F.col("chronic") / F.col("students"))


def dim_student(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """One row per student and school year with names, demographics, identifiers, flags and grade.

    The dimension is stored with its surrogate key ``k_student``.
    """
    return store(student_dimension_of(dep or Deployment(spark, root)), "dim-student").drop("k_student")


@per_deployment
def student_dimension_of(dep: Deployment) -> DataFrame:
    """The student dimension with its surrogate key."""
    base = stage_students(dep.spark, dep.root, dep).select(*STUDENT, "first_name", "last_surname", "birth_date")
    flags = characteristic_flags_of(dep)
    flag_cols = [c for c in ("is_econ_disadv", "is_homeless")]
    flags = flags.select(*STUDENT, *[F.col(c) if c in flags.columns else F.lit(False).alias(c) for c in flag_cols])
    ids = identifiers_of(dep)
    ids = ids.select(*STUDENT, F.col("state_student_id") if "state_student_id" in ids.columns
                     else F.lit(None).cast("string").alias("state_student_id"))
    out = (base.join(demographics_of(dep), STUDENT, "left").join(flags, STUDENT, "left").join(ids, STUDENT, "left")
           .join(grade_levels_of(dep), "grade_level", "left"))
    return out.select(
        surrogate_key(*STUDENT).alias("k_student"), *STUDENT, "first_name", "last_surname", "birth_date", "gender", "race_ethnicity", "lep_code",
        "grade_level", "grade_level_integer", "state_student_id",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in flag_cols],
    )
