"""Typed fields read from the documents of each resource.

Each spec maps an output column to (JSON path, Spark type).  Only the fields
a model asks for are extracted, before the newest-version shuffle, so the
large free-text parts of documents never travel through it.
"""

CALENDAR_DATES = {
    "calendar_code": ("$.calendarReference.calendarCode", "string"),
    "school_id": ("$.calendarReference.schoolId", "bigint"),
    "date": ("$.date", "date"),
    "events": ("$.calendarEvents", "array<struct<calendarEventDescriptor:string>>"),
}

SCHOOL_ASSOCIATIONS = {
    "student_unique_id": ("$.studentReference.studentUniqueId", "string"),
    "school_id": ("$.schoolReference.schoolId", "bigint"),
    "entry_date": ("$.entryDate", "date"),
    "exit_date": ("$.exitWithdrawDate", "date"),
    "withdraw_descriptor": ("$.exitWithdrawTypeDescriptor", "string"),
    "grade_descriptor": ("$.entryGradeLevelDescriptor", "string"),
}

SCHOOL_ATTENDANCE_EVENTS = {
    "student_unique_id": ("$.studentReference.studentUniqueId", "string"),
    "school_id": ("$.schoolReference.schoolId", "bigint"),
    "event_date": ("$.eventDate", "date"),
    "descriptor": ("$.attendanceEventCategoryDescriptor", "string"),
}

SECTION_ATTENDANCE_EVENTS = {
    "student_unique_id": ("$.studentReference.studentUniqueId", "string"),
    "school_id": ("$.sectionReference.schoolId", "bigint"),
    "section_identifier": ("$.sectionReference.sectionIdentifier", "string"),
    "event_date": ("$.eventDate", "date"),
    "descriptor": ("$.attendanceEventCategoryDescriptor", "string"),
}

SECTION_ASSOCIATIONS = {
    "student_unique_id": ("$.studentReference.studentUniqueId", "string"),
    "school_id": ("$.sectionReference.schoolId", "bigint"),
    "section_identifier": ("$.sectionReference.sectionIdentifier", "string"),
    "begin_date": ("$.beginDate", "date"),
    "end_date": ("$.endDate", "date"),
}

STUDENT_EDORG_ASSOCIATIONS = {
    "student_unique_id": ("$.studentReference.studentUniqueId", "string"),
    "ed_org_id": ("$.educationOrganizationReference.educationOrganizationId", "bigint"),
    "sex_descriptor": ("$.sexDescriptor", "string"),
    "is_hispanic": ("$.hispanicLatinoEthnicity", "boolean"),
    "lep_descriptor": ("$.limitedEnglishProficiencyDescriptor", "string"),
    "races": ("$.races", "array<struct<raceDescriptor:string>>"),
    "characteristics": ("$.studentCharacteristics", "array<struct<studentCharacteristicDescriptor:string>>"),
    "identification_codes": (
        "$.studentIdentificationCodes",
        "array<struct<studentIdentificationSystemDescriptor:string,"
        "assigningOrganizationIdentificationCode:string,identificationCode:string>>",
    ),
    "indicators": ("$.studentIndicators", "array<struct<indicatorName:string,indicator:string>>"),
}

STUDENTS = {
    "student_unique_id": ("$.studentUniqueId", "string"),
    "first_name": ("$.firstName", "string"),
    "middle_name": ("$.middleName", "string"),
    "last_surname": ("$.lastSurname", "string"),
    "birth_date": ("$.birthDate", "date"),
}

PROGRAM_ASSOCIATIONS = {
    "student_unique_id": ("$.studentReference.studentUniqueId", "string"),
    "program_name": ("$.programReference.programName", "string"),
    "begin_date": ("$.beginDate", "date"),
    "end_date": ("$.endDate", "date"),
}

CONTACT_POINTS = {
    "emails": ("$.electronicMails", "array<struct<electronicMailTypeDescriptor:string,electronicMailAddress:string>>"),
    "phones": ("$.telephones", "array<struct<telephoneNumberTypeDescriptor:string,telephoneNumber:string>>"),
    "first_name": ("$.firstName", "string"),
    "last_surname": ("$.lastSurname", "string"),
}

GRADES = {
    "student_unique_id": ("$.studentSectionAssociationReference.studentUniqueId", "string"),
    "section_identifier": ("$.studentSectionAssociationReference.sectionIdentifier", "string"),
    "grade_type_descriptor": ("$.gradeTypeDescriptor", "string"),
    "letter_grade": ("$.letterGradeEarned", "string"),
}

COURSE_TRANSCRIPTS = {
    "student_unique_id": ("$.studentAcademicRecordReference.studentUniqueId", "string"),
    "term_descriptor": ("$.studentAcademicRecordReference.termDescriptor", "string"),
    "result_descriptor": ("$.courseAttemptResultDescriptor", "string"),
    "attempted_credits": ("$.attemptedCredits", "decimal(18,4)"),
    "earned_credits": ("$.earnedCredits", "decimal(18,4)"),
    "letter_grade": ("$.finalLetterGradeEarned", "string"),
}

DISCIPLINE_ACTIONS = {
    "student_unique_id": ("$.studentReference.studentUniqueId", "string"),
    "action_id": ("$.disciplineActionIdentifier", "string"),
    "discipline_date": ("$.disciplineDate", "date"),
    "disciplines": ("$.disciplines", "array<struct<disciplineDescriptor:string>>"),
    "incident_id": (
        "$.studentDisciplineIncidentBehaviorAssociations[0]"
        ".studentDisciplineIncidentBehaviorAssociationReference.incidentIdentifier",
        "string",
    ),
}

INCIDENT_BEHAVIORS = {
    "student_unique_id": ("$.studentReference.studentUniqueId", "string"),
    "incident_id": ("$.disciplineIncidentReference.incidentIdentifier", "string"),
    "behavior_descriptor": ("$.behaviorDescriptor", "string"),
    "participation": (
        "$.disciplineIncidentParticipationCodes",
        "array<struct<disciplineIncidentParticipationCodeDescriptor:string>>",
    ),
}

SCORE_RESULT = "struct<assessmentReportingMethodDescriptor:string,result:string>"

STUDENT_ASSESSMENTS = {
    "assessment_identifier": ("$.assessmentReference.assessmentIdentifier", "string"),
    "assessment_namespace": ("$.assessmentReference.namespace", "string"),
    "student_unique_id": ("$.studentReference.studentUniqueId", "string"),
    "administration_date": ("$.administrationDate", "date"),
    "score_results": ("$.scoreResults", f"array<{SCORE_RESULT}>"),
}

OBJECTIVE_ASSESSMENTS = {
    "assessment_identifier": ("$.assessmentReference.assessmentIdentifier", "string"),
    "assessment_namespace": ("$.assessmentReference.namespace", "string"),
    "objectives": (
        "$.studentObjectiveAssessments",
        "array<struct<objectiveAssessmentReference:struct<assessmentIdentifier:string,"
        f"identificationCode:string,namespace:string>,scoreResults:array<{SCORE_RESULT}>>>",
    ),
}
