-- Rows per tenant-year for each required resource, zero when missing.
WITH r AS (
    SELECT tenant_code, api_year, name FROM edorg_records UNION ALL SELECT tenant_code, api_year, name FROM student_records
    UNION ALL SELECT tenant_code, api_year, name FROM attendance_records UNION ALL SELECT tenant_code, api_year, name FROM outcome_records
),
req AS (
    SELECT unnest(['bellSchedules', 'calendarDates', 'calendars', 'classPeriods', 'contacts', 'courseOfferings',
                   'courseTranscripts', 'courses', 'educationOrganizationNetworkAssociations',
                   'educationOrganizationNetworks', 'grades', 'gradingPeriods', 'graduationPlans', 'learningStandards',
                   'localEducationAgencies', 'locations', 'parents', 'programs', 'schools', 'sections', 'sessions',
                   'staffEducationOrganizationAssignmentAssociations',
                   'staffEducationOrganizationEmploymentAssociations', 'staffSchoolAssociations',
                   'staffSectionAssociations', 'staffs', 'stateEducationAgencies', 'studentAcademicRecords',
                   'studentContactAssociations', 'studentEducationOrganizationAssociations',
                   'studentParentAssociations', 'studentProgramAssociations', 'studentSchoolAssociations',
                   'studentSchoolAttendanceEvents', 'studentSectionAssociations', 'studentSectionAttendanceEvents',
                   'students']) AS name
),
ty AS (SELECT DISTINCT tenant_code, api_year FROM r),
c AS (SELECT tenant_code, api_year, name, count(*) AS rows FROM r GROUP BY ALL)
SELECT ty.tenant_code, ty.api_year, req.name, coalesce(c.rows, 0) AS rows
FROM ty CROSS JOIN req LEFT JOIN c ON c.tenant_code = ty.tenant_code AND c.api_year = ty.api_year AND c.name = req.name
