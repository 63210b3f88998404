"""Default rule tables and rule parameters.

Rule tables (crosswalks) are normally supplied by the deployment as CSV files
and loaded with :mod:`chalkline.sources.crosswalk`.  The tables below are the
defaults used when a deployment supplies none; each is plain CSV text in the
same layout as the user's file.  Values are the standard Ed-Fi codes, and the
namespace column holds the root every mapped descriptor must carry.
"""

from __future__ import annotations

import csv
import io
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

# Attendance event codes: absence weight and excusal status of each code.
ATTENDANCE_EVENTS = """\
namespace,attendance_event_descriptor,is_absent,attendance_excusal_status
uri://ed-fi.org/,In Attendance,0.0,
uri://ed-fi.org/,Excused Absence,1.0,Excused
uri://ed-fi.org/,Unexcused Absence,1.0,Unexcused
uri://ed-fi.org/,Tardy,0.0,
uri://ed-fi.org/,Early departure,0.0,
uri://ed-fi.org/,Partial,0.0,
"""

# Calendar event codes and whether a date carrying them is a school day.
CALENDAR_EVENTS = """\
namespace,calendar_event_descriptor,is_school_day
uri://ed-fi.org/,Instructional day,TRUE
uri://ed-fi.org/,Make-up day,TRUE
uri://ed-fi.org/,Student late arrival/early dismissal,TRUE
uri://ed-fi.org/,Holiday,FALSE
uri://ed-fi.org/,Teacher only day,FALSE
uri://ed-fi.org/,Weather day,FALSE
uri://ed-fi.org/,Non-instructional day,FALSE
uri://ed-fi.org/,Other,FALSE
uri://ed-fi.org/,Emergency day,FALSE
uri://ed-fi.org/,Strike,FALSE
"""

# Discipline actions: severity (higher is graver) and the four action flags.
DISCIPLINE_ACTIONS = """\
discipline_action,severity_order,is_oss,is_iss,is_exp,is_minor
No action for incident,0,false,false,false,true
Removal from Classroom,1,false,false,false,true
Other,2,false,false,false,true
Community Service,100,false,false,false,false
In School Suspension,200,false,true,false,false
Out of School Suspension,201,true,false,false,false
Expulsion,300,false,false,true,false
Expulsion with Services,301,false,false,true,false
Expulsion under Guns Free School Act,302,false,false,true,false
Expulsion under Guns Free School Act with Services,303,false,false,true,false
"""

# Letter grades (lower-case, trimmed): GPA points, exclusion, D/F flag, display order.
LETTER_GRADES = """\
letter_grade,unweighted_gpa_points,exclude_from_gpa,is_dorf,grade_sort_index
a+,4,FALSE,FALSE,1
a,4,FALSE,FALSE,2
a-,3.7,FALSE,FALSE,3
b+,3.3,FALSE,FALSE,4
b,3,FALSE,FALSE,5
b-,2.7,FALSE,FALSE,6
c+,2.3,FALSE,FALSE,7
c,2,FALSE,FALSE,8
c-,1.7,FALSE,FALSE,9
d+,1.3,FALSE,TRUE,10
d,1,FALSE,TRUE,11
d-,0.7,FALSE,TRUE,12
f+,0,FALSE,TRUE,13
f,0,FALSE,TRUE,14
f-,0,FALSE,TRUE,15
cr,0,TRUE,FALSE,16
i,0,FALSE,TRUE,17
nc,null,TRUE,TRUE,18
p,null,TRUE,FALSE,19
"""

# Grade level labels and their ordinal; several labels share -1, so never key on it.
GRADE_LEVELS = """\
grade_level,grade_level_integer
Infant/toddler,-3
Early Education,-2
Preschool,-1
Prekindergarten,-1
Preschool/Prekindergarten,-1
Transitional Kindergarten,-1
Kindergarten,0
First grade,1
Second grade,2
Third grade,3
Fourth grade,4
Fifth grade,5
Sixth grade,6
Seventh grade,7
Eighth grade,8
Ninth grade,9
Tenth grade,10
Eleventh grade,11
Twelfth grade,12
Grade 13,13
Postsecondary,20
Adult Education,30
"""

# Absence bands on the attendance rate: lower bound exclusive, upper inclusive.
ABSENTEE_CATEGORIES = """\
metric_name,threshold_lower,threshold_upper,level_numeric,level_label,level_color
absentee_category,-1,80,4,4 - Severe Chronic Absence,red
absentee_category,80,90,3,3 - Moderate Chronic Absence,orange
absentee_category,90,95,2,2 - At Risk Attendance,yellow
absentee_category,95,101,1,1 - Satisfactory Attendance,green
"""

# Display names of demographic subgroup categories.
SUBGROUP_CATEGORY_NAMES = """\
subgroup_category,subgroup_category_display_name
all_students,All Students
gender,Gender
grade_level,Grade Level
race_ethnicity,Race/Ethnicity
lep_code,EL Status
"""

# Display names of subgroup values; a value without a row shows itself.
SUBGROUP_VALUE_NAMES = """\
subgroup_category,subgroup_value,subgroup_value_display_name
all_students,all_students,All Students
grade_level,Kindergarten,K
grade_level,First grade,1
grade_level,Second grade,2
grade_level,Third grade,3
grade_level,Fourth grade,4
grade_level,Fifth grade,5
grade_level,Sixth grade,6
grade_level,Seventh grade,7
grade_level,Eighth grade,8
grade_level,Ninth grade,9
grade_level,Tenth grade,10
grade_level,Eleventh grade,11
grade_level,Twelfth grade,12
grade_level,Grade 13,13
race_ethnicity,American Indian - Alaska Native,Native American
race_ethnicity,Black - African American,Black
race_ethnicity,Latinx,Latinx
race_ethnicity,Multiple,Multiracial
lep_code,Limited,Current Multilingual Learners
lep_code,NotLimited,Never Multilingual Learners
"""

# Column types of rule-table columns; any column not named here is text.
RULE_COLUMN_TYPES = {
    "is_absent": "decimal(9,4)",
    "threshold_lower": "decimal(9,4)",
    "threshold_upper": "decimal(9,4)",
    "unweighted_gpa_points": "decimal(9,4)",
    "level_numeric": "int",
    "grade_level_integer": "int",
    "severity_order": "int",
    "grade_sort_index": "int",
    "is_school_day": "boolean",
    "is_oss": "boolean",
    "is_iss": "boolean",
    "is_exp": "boolean",
    "is_minor": "boolean",
    "exclude_from_gpa": "boolean",
    "is_dorf": "boolean",
    "is_active": "boolean",
    "is_annual": "boolean",
    "is_ever": "boolean",
}

# Number of leading columns that form each rule table's key (default 1).
RULE_KEY_WIDTH = {
    "xwalk_network_association_types": 2,
    "xwalk_assessment_scores": 3,
    "xwalk_objective_assessment_scores": 4,
    "xwalk_student_assessment_subject": 4,
    "xwalk_attendance_events": 2,
    "xwalk_calendar_events": 2,
    "xwalk_subgroup_value_display_names": 2,
    "absentee_categories": 2,
}

# Resources every deployment needs, whether or not the API offers them.
REQUIRED_RESOURCES = (
    "bellSchedules", "calendarDates", "calendars", "classPeriods", "contacts",
    "courseOfferings", "courseTranscripts", "courses",
    "educationOrganizationNetworkAssociations", "educationOrganizationNetworks",
    "grades", "gradingPeriods", "graduationPlans", "learningStandards",
    "localEducationAgencies", "locations", "parents", "programs", "schools",
    "sections", "sessions", "staffEducationOrganizationAssignmentAssociations",
    "staffEducationOrganizationEmploymentAssociations", "staffSchoolAssociations",
    "staffSectionAssociations", "staffs", "stateEducationAgencies",
    "studentAcademicRecords", "studentContactAssociations",
    "studentEducationOrganizationAssociations", "studentParentAssociations",
    "studentProgramAssociations", "studentSchoolAssociations",
    "studentSchoolAttendanceEvents", "studentSectionAssociations",
    "studentSectionAttendanceEvents", "students",
)

# Program association resources and the program type each one stands for.
PROGRAM_RESOURCES = (
    ("studentSpecialEducationProgramAssociations", "special_education"),
    ("studentHomelessProgramAssociations", "homeless"),
    ("studentLanguageInstructionProgramAssociations", "language_instruction"),
    ("studentTitleIPartAProgramAssociations", "title_i"),
    ("studentMigrantEducationProgramAssociations", "migrant_education"),
    ("studentCTEProgramAssociations", "cte"),
    ("studentSchoolFoodServiceProgramAssociations", "food_service"),
    ("studentProgramAssociations", "general"),
)


@dataclass(frozen=True)
class RuleParams:
    """Scalar and list parameters of the business rules."""

    ed_fi_namespace: str = "uri://ed-fi.org/"
    in_attendance_code: str = "In Attendance"
    chronic_threshold: float = 90.0
    chronic_min_days: int = 20
    excluded_withdraw_codes: tuple[str, ...] = ("No show", "Invalid enrollment")
    non_offender_codes: tuple[str, ...] = ("Victim", "Witness", "Reporter")
    multiple_races_label: str = "Multiple"
    hispanic_latino_label: str = "Latinx"
    race_unknown_label: str = "Unknown"
    special_ed_excluded_programs: tuple[str, ...] = ()
    special_ed_begin_field: str = "$.beginDate"
    special_ed_end_field: str = "$.endDate"
    disabled_domains: tuple[str, ...] = ("Assessment",)
    disabled_programs: tuple[str, ...] = ()
    as_of: date = date(2025, 3, 1)
    retention_days: int = 90
    retention_as_of: datetime = datetime(2025, 7, 1)
    extensions: dict = field(default_factory=lambda: {"home_language": "$._ext.local.homeLanguage"})


DEFAULT_PARAMS = RuleParams()


def rule_rows(text: str) -> tuple[list[str], list[list[str | None]]]:
    """Header and rows of CSV rule text; blank cells and the word null are None."""
    reader = csv.reader(io.StringIO(text))
    header = [h.strip() for h in next(reader)]
    rows = []
    for r in reader:
        if not r:
            continue
        cells = [c.strip() for c in r]
        rows.append([None if c == "" or c.lower() == "null" else c for c in cells])
    return header, rows


def rule_frame(spark: SparkSession, text: str) -> DataFrame:
    """Typed DataFrame of a default rule table (a few dozen rows at most)."""
    header, rows = rule_rows(text)
    return local_frame(spark, header, rows)


def typed_value(value: str | None, type_: str):
    """A rule cell in its Python type; booleans accept any letter case."""
    from decimal import Decimal, InvalidOperation

    if value is None:
        return None
    if type_ == "boolean":
        low = value.lower()
        return True if low == "true" else False if low == "false" else None
    if type_ == "int":
        try:
            return int(value)
        except ValueError:
            return None
    if type_.startswith("decimal"):
        try:
            return Decimal(value)
        except InvalidOperation:
            return None
    return value


def _sql_literal(value, type_: str) -> str:
    if value is None:
        return f"CAST(NULL AS {type_})"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if type_ == "string":
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"CAST('{value}' AS {type_})"


def local_frame(spark: SparkSession, header: list[str], rows: list[list[str | None]]) -> DataFrame:
    """A small typed table built from literals, planned entirely in the JVM.

    Used for rule tables only: one ``VALUES`` list becomes a local relation,
    so broadcasting it costs nothing and no Python worker is involved.
    """
    types = [RULE_COLUMN_TYPES.get(h, "string") for h in header]
    cols = ", ".join(f"`{h}`" for h in header)
    if not rows:
        fields = ", ".join(f"CAST(NULL AS {t}) AS `{h}`" for h, t in zip(header, types))
        return spark.sql(f"SELECT {fields} WHERE FALSE")
    values = ", ".join(
        "(" + ", ".join(_sql_literal(typed_value(v, t), t) for t, v in zip(types, r)) + ")" for r in rows
    )
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({cols})")
