"""Organization jobs: schools, calendars, sections, class periods, courses,
programs, staff and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.descriptors import code_of
from chalkline.operators import edorg as E
from chalkline.operators import students as S
from chalkline.operators.current import last_per
from chalkline.plans.attendance import school_days_of
from chalkline.plans.context import Deployment, per_deployment

TY = ["tenant_code", "api_year"]
ORDER = ["pull_timestamp", "record_id"]
IDS = "array<struct<educationOrganizationIdentificationSystemDescriptor:string,identificationCode:string>>"


def _dep(spark, root) -> Deployment:
    return Deployment(spark, root)


def dim_school(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """One row per school and year with its district, state agency and identifiers."""
    dep = dep or Deployment(spark, root)
    schools = dep.current("edorg_records", "schools", {
        "school_id": ("$.schoolId", "bigint"),
        "school_name": ("$.nameOfInstitution", "string"),
        "lea_id": ("$.localEducationAgencyReference.localEducationAgencyId", "bigint"),
        "identification_codes": ("$.identificationCodes", IDS),
    })
    schools = last_per(schools.where(F.col("school_id").isNotNull()), [*TY, "school_id"], ORDER)
    leas = dep.current("edorg_records", "localEducationAgencies", {
        "lea_id": ("$.localEducationAgencyId", "bigint"),
        "lea_name": ("$.nameOfInstitution", "string"),
        "sea_id": ("$.stateEducationAgencyReference.stateEducationAgencyId", "bigint"),
    })
    leas = last_per(leas.where(F.col("lea_id").isNotNull()), [*TY, "lea_id"], ORDER).select(
        *TY, "lea_id", "lea_name", "sea_id"
    )
    ids = S.pivot_identifiers(
        schools, [*TY, "school_id"], "identification_codes",
        "educationOrganizationIdentificationSystemDescriptor", dep.rule_rows("xwalk_id_types_ed_org.csv"),
    )
    out = schools.select(*TY, "school_id", "school_name", "lea_id").join(leas, [*TY, "lea_id"], "left").join(
        ids, [*TY, "school_id"], "left"
    )
    wanted = ["state_org_id", "nces_id"]
    return out.select(
        *TY, "school_id", "school_name", "lea_id", "lea_name", "sea_id",
        *[F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c) for c in wanted],
    )


def _spans(dep: Deployment, name: str, label_path: str, is_descriptor: bool) -> DataFrame:
    s = dep.current("edorg_records", name, {
        "school_id": ("$.schoolReference.schoolId", "bigint"),
        "school_year": ("$.schoolYearTypeReference.schoolYear", "int"),
        "begin_date": ("$.beginDate", "date"),
        "end_date": ("$.endDate", "date"),
        "label": (label_path, "string"),
    })
    return s.withColumn("label", code_of("label")) if is_descriptor else s


def dim_calendar_date(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Calendar dates with school-day flag, running school-day number, session and grading period."""
    dep = dep or Deployment(spark, root)
    days = school_days_of(dep)
    sessions = _spans(dep, "sessions", "$.sessionName", False)
    periods = _spans(dep, "gradingPeriods", "$.gradingPeriodDescriptor", True)
    d = E.calendar_dimension(days, sessions, periods)
    return d.select(*TY, "calendar_code", "school_id", "date", "is_school_day", "day_of_school_year",
                    "session_name", "grading_period")


def dim_section(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Sections with course, session, room and teacher count."""
    dep = dep or Deployment(spark, root)
    sec = dep.current("edorg_records", "sections", {
        "section_identifier": ("$.sectionIdentifier", "string"),
        "local_course_code": ("$.courseOfferingReference.localCourseCode", "string"),
        "school_id": ("$.courseOfferingReference.schoolId", "bigint"),
        "session_name": ("$.courseOfferingReference.sessionName", "string"),
        "classroom": ("$.locationReference.classroomIdentificationCode", "string"),
    })
    sec = last_per(sec, [*TY, "school_id", "section_identifier"], ORDER)
    off = dep.current("edorg_records", "courseOfferings", {
        "local_course_code": ("$.localCourseCode", "string"),
        "school_id": ("$.schoolReference.schoolId", "bigint"),
        "session_name": ("$.sessionReference.sessionName", "string"),
        "course_code": ("$.courseReference.courseCode", "string"),
        "course_org": ("$.courseReference.educationOrganizationId", "bigint"),
    })
    okey = [*TY, "local_course_code", "school_id", "session_name"]
    off = last_per(off, okey, ORDER).select(*okey, "course_code", "course_org")
    courses = dep.current("edorg_records", "courses", {
        "course_code": ("$.courseCode", "string"),
        "course_org": ("$.educationOrganizationReference.educationOrganizationId", "bigint"),
        "course_title": ("$.courseTitle", "string"),
    })
    ckey = [*TY, "course_code", "course_org"]
    courses = last_per(courses, ckey, ORDER).select(*ckey, "course_title", F.lit(True).alias("_matched"))
    staff = dep.current("edorg_records", "staffSectionAssociations", {
        "section_identifier": ("$.sectionReference.sectionIdentifier", "string"),
        "school_id": ("$.sectionReference.schoolId", "bigint"),
        "staff_unique_id": ("$.staffReference.staffUniqueId", "string"),
    })
    teachers = staff.groupBy(*TY, "school_id", "section_identifier").agg(
        F.count_distinct("staff_unique_id").alias("teachers")
    )
    j = (sec.join(off, okey, "left").join(courses, ckey, "left")
         .join(teachers, [*TY, "school_id", "section_identifier"], "left"))
    return j.select(
        *TY, "school_id", "section_identifier", "local_course_code", "session_name",
        F.when(F.col("_matched"), F.col("course_code")).alias("course_code"), "course_title",
        "classroom", F.coalesce("teachers", F.lit(0)).cast("bigint").alias("teachers"),
    )


def dim_class_period(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Meeting times of each class period with the bell schedules that include it."""
    dep = dep or Deployment(spark, root)
    periods = dep.current("edorg_records", "classPeriods", {
        "school_id": ("$.schoolReference.schoolId", "bigint"),
        "class_period_name": ("$.classPeriodName", "string"),
        "meeting_times": ("$.meetingTimes", "array<struct<startTime:string,endTime:string>>"),
    })
    bells = dep.current("edorg_records", "bellSchedules", {
        "bell_schedule_name": ("$.bellScheduleName", "string"),
        "class_periods": (
            "$.classPeriods", "array<struct<classPeriodReference:struct<classPeriodName:string,schoolId:bigint>>>"
        ),
    })
    out = E.class_periods(periods, bells)
    return out.select(*TY, "school_id", "class_period_name", "start_time", "end_time", "minutes", "bell_schedules")


def dim_program(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Programs, graduation plans and learning standards as one reference dimension."""
    dep = dep or Deployment(spark, root)
    r = dep.current("edorg_records", ["programs", "graduationPlans", "learningStandards"], {
        "ed_org_id": ("$.educationOrganizationReference.educationOrganizationId", "bigint"),
        "program_name": ("$.programName", "string"),
        "program_type": ("$.programTypeDescriptor", "string"),
        "plan_type": ("$.graduationPlanTypeDescriptor", "string"),
        "credits": ("$.totalRequiredCredits", "number text"),
        "standard_id": ("$.learningStandardId", "string"),
        "description": ("$.description", "string"),
    })
    n = F.col("name")
    kind = (F.when(n == "programs", "program").when(n == "graduationPlans", "graduation_plan")
            .otherwise("learning_standard"))
    code = (F.when(n == "programs", F.col("program_name")).when(n == "graduationPlans", code_of("plan_type"))
            .otherwise(F.col("standard_id")))
    detail = (F.when(n == "programs", code_of("program_type")).when(n == "graduationPlans", F.col("credits"))
              .otherwise(F.col("description")))
    return r.select(
        *TY, kind.alias("kind"), "record_id",
        F.when(n != "learningStandards", F.col("ed_org_id")).alias("ed_org_id"),
        code.alias("code"), detail.alias("detail"),
    )


@per_deployment
def courses_of(dep: Deployment) -> DataFrame:
    c = dep.current("edorg_records", "courses", {
        "ed_org_id": ("$.educationOrganizationReference.educationOrganizationId", "bigint"),
        "course_code": ("$.courseCode", "string"),
        "identification_codes": (
            "$.identificationCodes",
            "array<struct<courseIdentificationSystemDescriptor:string,identificationCode:string>>",
        ),
        "levels": ("$.levelCharacteristics", "array<struct<courseLevelCharacteristicDescriptor:string>>"),
    })
    return last_per(c, [*TY, "ed_org_id", "course_code"], ORDER)


def course_identifiers_wide(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """One column per course identification system named in the course id-types rule table."""
    dep = dep or Deployment(spark, root)
    return S.pivot_identifiers(
        courses_of(dep), [*TY, "ed_org_id", "course_code"], "identification_codes",
        "courseIdentificationSystemDescriptor", dep.rule_rows("xwalk_id_types_course.csv"),
    )


def course_level_flags(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """One boolean column per course level characteristic named in the course levels rule table."""
    dep = dep or Deployment(spark, root)
    c = courses_of(dep)
    codes = F.transform(F.coalesce("levels", F.array()), lambda e: code_of(e["courseLevelCharacteristicDescriptor"]))
    cols = [
        F.coalesce(F.array_contains(codes, r["characteristic_descriptor"]), F.lit(False)).alias(r["indicator_name"])
        for r in dep.rule_rows("xwalk_course_level_characteristics.csv")
    ]
    return c.select(*TY, "ed_org_id", "course_code", *cols)


def staff_identifiers_wide(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """One column per staff identification system named in the staff id-types rule table."""
    dep = dep or Deployment(spark, root)
    s = dep.current("edorg_records", "staffs", {
        "staff_unique_id": ("$.staffUniqueId", "string"),
        "identification_codes": (
            "$.identificationCodes",
            "array<struct<staffIdentificationSystemDescriptor:string,identificationCode:string>>",
        ),
    })
    s = last_per(s.where(F.col("staff_unique_id").isNotNull()), [*TY, "staff_unique_id"], ORDER)
    return S.pivot_identifiers(
        s, [*TY, "staff_unique_id"], "identification_codes", "staffIdentificationSystemDescriptor",
        dep.rule_rows("xwalk_id_types_staff.csv"),
    )


def fact_staff_assignment(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Staff by employer, assignment organization, school and section."""
    dep = dep or Deployment(spark, root)
    names = [
        "staffEducationOrganizationEmploymentAssociations", "staffEducationOrganizationAssignmentAssociations",
        "staffSchoolAssociations", "staffSectionAssociations",
    ]
    r = dep.current("edorg_records", names, {
        "staff_unique_id": ("$.staffReference.staffUniqueId", "string"),
        "eo_id": ("$.educationOrganizationReference.educationOrganizationId", "bigint"),
        "school_ref": ("$.schoolReference.schoolId", "bigint"),
        "section_school": ("$.sectionReference.schoolId", "bigint"),
        "section_identifier": ("$.sectionReference.sectionIdentifier", "string"),
        "employment_status": ("$.employmentStatusDescriptor", "string"),
        "classification": ("$.staffClassificationDescriptor", "string"),
        "program_assignment": ("$.programAssignmentDescriptor", "string"),
        "classroom_position": ("$.classroomPositionDescriptor", "string"),
    })
    return E.staff_assignments(r)


def network_membership(spark: SparkSession, root: str, dep: Deployment | None = None) -> DataFrame:
    """Organizations attached to their networks, typed by the network's purpose."""
    dep = dep or Deployment(spark, root)
    a = dep.current("edorg_records", "educationOrganizationNetworkAssociations", {
        "member_id": ("$.memberEducationOrganizationReference.educationOrganizationId", "bigint"),
        "network_id": ("$.educationOrganizationNetworkReference.educationOrganizationNetworkId", "bigint"),
        "begin_date": ("$.beginDate", "date"),
        "end_date": ("$.endDate", "date"),
    })
    n = dep.current("edorg_records", "educationOrganizationNetworks", {
        "network_id": ("$.educationOrganizationNetworkId", "bigint"),
        "network_name": ("$.nameOfInstitution", "string"),
        "purpose_descriptor": ("$.networkPurposeDescriptor", "string"),
    })
    n = last_per(n.where(F.col("network_id").isNotNull()), [*TY, "network_id"], ORDER).select(
        *TY, "network_id", "network_name", code_of("purpose_descriptor").alias("purpose")
    )
    rules = (dep.rule("xwalk_network_association_types.csv").where(
        F.col("association_type") == "Member"
    ).select(F.col("network_purpose").alias("purpose"), "network_type"))
    j = a.join(n, [*TY, "network_id"], "left").join(rules, "purpose", "left")
    return j.select(*TY, "record_id", "member_id", "network_id", "network_name", "purpose", "network_type",
                    "begin_date", "end_date")
