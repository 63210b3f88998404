"""Organization, staff and assessment models on a few records whose results are worked out by hand."""

from datetime import date
from decimal import Decimal

import pytest

from chalkline.plans import attendance, edorg, outcomes, staging
from chalkline.plans.context import Deployment
from tests.helpers import env_row, envelope, rows_of

ED = "uri://ed-fi.org/"
VENDOR = "uri://tests.example.org"

RULES = {
    "xwalk_id_types_ed_org.csv": ["id_system,id_name", "SEA,state_org_id", "NCES,nces_id"],
    "xwalk_course_level_characteristics.csv": ["characteristic_descriptor,indicator_name", "Honors,is_honors", "Core Subject,is_core"],
    "xwalk_network_association_types.csv": ["network_purpose,association_type,network_type", "Shared Services,Member,cooperative",
                                            "Shared Services,Owner,owner"],
    "xwalk_discipline_behaviors.csv": ["behavior_type,severity_order", "State Offense,30", "School Violation,20", "Other,null"],
    "xwalk_assessment_scores.csv": ["assessment_identifier,namespace,original_score_name,normalized_score_name",
                                    f"READ,{VENDOR},Scale score,scale_score", f"READ,{VENDOR},Rank,percentile", f"MATH,{VENDOR},SS,scale_score"],
    "xwalk_objective_assessment_scores.csv": [
        "assessment_identifier,namespace,objective_assessment_identification_code,original_score_name,normalized_score_name",
        f"READ,{VENDOR},R1,Raw,raw_score", f"READ,{VENDOR},R2,Share,percent_correct"],
    "xwalk_student_assessment_subject.csv": ["assessment_identifier,namespace,score_name,score_result,academic_subject",
                                             f"READ,{VENDOR},Tested,Both,Reading", f"READ,{VENDOR},Scale score,410,English"],
}


def of(kind, code):
    return f"{ED}{kind}Descriptor#{code}"


def org(i):
    return {"educationOrganizationId": i}


ORGANIZATIONS = {
    "schools": [
        {"schoolId": 10, "nameOfInstitution": "Élan School", "localEducationAgencyReference": {"localEducationAgencyId": 1}, "identificationCodes": [
            {"educationOrganizationIdentificationSystemDescriptor": of("System", s), "identificationCode": c} for s, c in (("SEA", "7"), ("SEA", "8"), ("X", "9"))]},
        {"schoolId": 11, "nameOfInstitution": "No District", "localEducationAgencyReference": {"localEducationAgencyId": 2}},
    ],
    "localEducationAgencies": [{"localEducationAgencyId": 1, "nameOfInstitution": "District", "stateEducationAgencyReference": {"stateEducationAgencyId": 5}}],
    "sections": [{"sectionIdentifier": s, "courseOfferingReference": {"localCourseCode": c, "schoolId": 10, "sessionName": "Fall"},
                  "locationReference": {"classroomIdentificationCode": "A1"}} for s, c in (("S1", "ALG"), ("S2", "none"))],
    "courseOfferings": [{"localCourseCode": "ALG", "schoolReference": {"schoolId": 10}, "sessionReference": {"sessionName": "Fall"},
                         "courseReference": {"courseCode": "MA1", **org(1)}}],
    "courses": [{"courseCode": "MA1", "educationOrganizationReference": org(1), "courseTitle": "Algebra", "levelCharacteristics": [
        {"courseLevelCharacteristicDescriptor": of("Level", c)} for c in ("Honors", "core subject")]}],
    "staffSectionAssociations": [
        {"sectionReference": {"sectionIdentifier": "S1", "schoolId": 10}, "staffReference": {"staffUniqueId": s}, "beginDate": b,
         "classroomPositionDescriptor": of("Position", "Teacher of Record")} for s, b in (("T1", "2023-08-01"), ("T1", "2023-09-01"), ("T2", "2023-08-01"))],
    "staffSchoolAssociations": [{"schoolReference": {"schoolId": 10}, "staffReference": {"staffUniqueId": "T1"},
                                 "programAssignmentDescriptor": of("Program", "Regular Education")}],
    "staffEducationOrganizationEmploymentAssociations": [{"educationOrganizationReference": org(1), "staffReference": {"staffUniqueId": "T1"}}],
    "classPeriods": [
        {"classPeriodName": "P1", "schoolReference": {"schoolId": 10}, "meetingTimes": [{"startTime": "08:00:00", "endTime": "08:45:30"}]},
        {"classPeriodName": "P2", "schoolReference": {"schoolId": 10}, "meetingTimes": [{"startTime": "09:00:00", "endTime": "10:00:00"}]}],
    "bellSchedules": [{"bellScheduleName": n, "classPeriods": [{"classPeriodReference": {"classPeriodName": "P1", "schoolId": 10}}]} for n in ("Short", "Long")],
    "educationOrganizationNetworks": [
        {"educationOrganizationNetworkId": 90, "nameOfInstitution": "Co-op", "networkPurposeDescriptor": of("Purpose", "Shared Services")}],
    "educationOrganizationNetworkAssociations": [
        {"memberEducationOrganizationReference": org(10), "educationOrganizationNetworkReference": {"educationOrganizationNetworkId": n}, "beginDate": "2023-07-01"}
        for n in (90, 91)],
    "programs": [{"educationOrganizationReference": org(1), "programName": "Title I", "programTypeDescriptor": of("ProgramType", "Support")}],
    "graduationPlans": [{"educationOrganizationReference": org(1), "graduationPlanTypeDescriptor": of("Plan", "Standard"), "totalRequiredCredits": 24.50}],
    "learningStandards": [{"learningStandardId": "LS.1", "description": "Counts to ten"}],
    "calendarDates": [{"calendarReference": {"calendarCode": "C", "schoolId": 10, "schoolYear": 2024}, "date": d, "calendarEvents": [
        {"calendarEventDescriptor": of("CalendarEvent", e)}]} for d, e in (
            ("2023-09-01", "Instructional day"), ("2023-09-04", "Holiday"), ("2023-09-05", "Instructional day"))],
    "sessions": [{"schoolReference": {"schoolId": 10}, "schoolYearTypeReference": {"schoolYear": 2024}, "sessionName": n, "beginDate": b, "endDate": "2023-12-20"}
                 for n, b in (("Fall", "2023-09-01"), ("Autumn", "2023-09-05"))],
    "gradingPeriods": [{"schoolReference": {"schoolId": 10}, "schoolYearTypeReference": {"schoolYear": 2024}, "beginDate": "2023-09-05", "endDate": "2023-09-05",
                        "gradingPeriodDescriptor": of("GradingPeriod", "First Quarter")}],
}


def score(name, result):
    return {"assessmentReportingMethodDescriptor": of("Method", name), "result": result}


def sitting(test, scores, objectives=None):
    parts = [{"objectiveAssessmentReference": {"assessmentIdentifier": test, "identificationCode": c, "namespace": VENDOR}, "scoreResults": s}
             for c, s in (objectives or {}).items()]
    return {"assessmentReference": {"assessmentIdentifier": test, "namespace": VENDOR}, "studentReference": {"studentUniqueId": "s"},
            "administrationDate": "2024-04-02", "scoreResults": scores, "studentObjectiveAssessments": parts}


def transcript(term, letter, result="Pass", **credits):
    return {"studentAcademicRecordReference": {"studentUniqueId": "s", "termDescriptor": of("Term", term)},
            "courseAttemptResultDescriptor": of("Result", result), "finalLetterGradeEarned": letter, **credits}


def behavior(incident, code):
    return {"studentReference": {"studentUniqueId": "s"}, "disciplineIncidentReference": {"incidentIdentifier": incident}, "behaviorDescriptor": of("Behavior", code)}


OUTCOMES = {
    "studentAssessments": [
        sitting("READ", [score("Scale score", "410"), score("SS", "1"), score("Tested", "Both")], {"R1": [score("Raw", "5")], "R2": [score("Raw", "6")]}),
        sitting("MATH", [score("SS", "300"), score("Tested", "Both")])],
    "courseTranscripts": [
        transcript("Fall", "A", attemptedCredits=1.0, earnedCredits=1.0), transcript("Fall", "F", "Fail", attemptedCredits=0.5), transcript("Spring", "P")],
    "studentDisciplineIncidentBehaviorAssociations": [
        behavior("I1", "School Violation"), behavior("I1", "State Offense"), behavior("I2", "Other"), behavior("I2", "Littering")],
}
ABSENCE = of("AttendanceEventCategory", "Unexcused Absence")


@pytest.fixture(scope="module")
def dep(spark):
    """A deployment of made-up records, one document id per record."""
    def records(groups):
        return envelope(spark, [env_row(name, {"id": f"{name}-{i}", **doc}, row=i + 1) for name, docs in groups.items() for i, doc in enumerate(docs)])

    d = Deployment(spark, "unused")
    code = {"namespace": f"{ED}AttendanceEventCategoryDescriptor", "codeValue": "Unexcused Absence", "description": "Away"}
    d._tables |= {
        "edorg_records": records(ORGANIZATIONS), "outcome_records": records(OUTCOMES), "delete_records": envelope(spark, []),
        "attendance_records": records({"studentSchoolAttendanceEvents": [{"attendanceEventCategoryDescriptor": c} for c in (ABSENCE, ABSENCE, ABSENCE.lower())]}),
        "descriptor_records": envelope(spark, [
            env_row("attendanceEventCategoryDescriptors", {"id": "d", **code, "shortDescription": s}, pulled=p)
            for s, p in (("old", "2023-08-01 00:00:00"), ("new", "2023-09-01 00:00:00"))]),
        "seed_files": spark.createDataFrame(
            [(f, i + 1, line) for f, lines in RULES.items() for i, line in enumerate(lines)], "file_name string, line_no int, line string"),
    }
    return d


def test_schools_take_the_greatest_identifier_and_may_lack_a_district(spark, dep):
    got = rows_of(edorg.dim_school(spark, "", dep), ["school_id", "school_name", "lea_id", "lea_name", "sea_id", "state_org_id", "nces_id"])
    assert got == [(10, "Élan School", 1, "District", 5, "8", None), (11, "No District", 2, None, None, None, None)]


def test_sections_find_their_course_through_the_offering(spark, dep):
    got = rows_of(edorg.dim_section(spark, "", dep), ["section_identifier", "session_name", "course_code", "course_title", "classroom", "teachers"])
    assert got == [("S1", "Fall", "MA1", "Algebra", "A1", 2), ("S2", "Fall", None, None, "A1", 0)]


def test_course_levels_match_in_exact_case(spark, dep):
    assert rows_of(edorg.course_level_flags(spark, "", dep), ["course_code", "is_honors", "is_core"]) == [("MA1", True, False)]


def test_class_periods_list_their_bell_schedules(spark, dep):
    got = rows_of(edorg.dim_class_period(spark, "", dep), ["class_period_name", "minutes", "bell_schedules"])
    assert got == [("P1", 45, ("Long", "Short")), ("P2", 60, ())]


def test_calendar_counts_school_days_and_takes_the_smallest_session(spark, dep):
    got = rows_of(edorg.dim_calendar_date(spark, "", dep), ["date", "is_school_day", "day_of_school_year", "session_name", "grading_period"])
    assert got == [(date(2023, 9, 1), True, 1, "Fall", None), (date(2023, 9, 4), False, None, "Fall", None), (date(2023, 9, 5), True, 2, "Autumn", "First Quarter")]
    assert attendance.school_days(spark, "", dep).count() == 3


def test_staff_assignments_of_each_kind(spark, dep):
    got = rows_of(edorg.fact_staff_assignment(spark, "", dep), ["kind", "staff_unique_id", "ed_org_id", "section_identifier", "role"])
    teacher = "Teacher of Record"
    assert got == [("employment", "T1", 1, None, None), ("school", "T1", 10, None, "Regular Education"),
                   ("section", "T1", 10, "S1", teacher), ("section", "T1", 10, "S1", teacher), ("section", "T2", 10, "S1", teacher)]


def test_members_of_an_unknown_network_stay(spark, dep):
    got = rows_of(edorg.network_membership(spark, "", dep), ["member_id", "network_id", "network_name", "purpose", "network_type", "begin_date", "end_date"])
    began = date(2023, 7, 1)
    assert got == [(10, 90, "Co-op", "Shared Services", "cooperative", began, None), (10, 91, None, None, None, began, None)]


def test_programs_plans_and_standards_share_a_table(spark, dep):
    got = rows_of(edorg.dim_program(spark, "", dep), ["kind", "ed_org_id", "code", "detail"])
    assert got == [("graduation_plan", 1, "Standard", "24.5"), ("learning_standard", None, "LS.1", "Counts to ten"), ("program", 1, "Title I", "Support")]


def test_scores_are_named_per_assessment(spark, dep):
    got = rows_of(outcomes.normalize_assessment_scores(spark, "", dep), ["assessment_identifier", "scale_score", "percentile"])
    assert got == [("MATH", "300", None), ("READ", "410", None)]
    got = rows_of(outcomes.normalize_objective_scores(spark, "", dep), ["objective_code", "raw_score", "percent_correct"])
    assert got == [("R1", "5", None), ("R2", None, None)]


def test_only_sittings_with_a_rule_have_a_subject(spark, dep):
    assert rows_of(outcomes.assessment_subjects(spark, "", dep), ["record_id", "academic_subject"]) == [("studentAssessments-0", "English")]


def test_credits_and_grades_per_term(spark, dep):
    got = {r.term: (r.courses, r.attempted_credits, r.earned_credits, r.failed, r.term_gpa) for r in outcomes.academic_history(spark, "", dep).collect()}
    assert got == {"Fall": (2, Decimal("1.5"), Decimal(1), 1, 2.0), "Spring": (1, Decimal(0), Decimal(0), 0, None)}


def test_gravest_behavior_with_unranked_ones_last(spark, dep):
    got = rows_of(outcomes.most_severe_behavior(spark, "", dep), ["incident_id", "behavior", "severity_order"])
    assert got == [("I1", "State Offense", 30), ("I2", "Littering", None)]


def test_codes_take_the_latest_description_in_exact_case(spark, dep):
    got = rows_of(staging.resolve_descriptors(spark, "", dep), ["descriptor", "events", "short_description", "description"])
    assert got == sorted([(ABSENCE, 2, "new", "Away"), (ABSENCE.lower(), 1, None, None)], key=repr)
