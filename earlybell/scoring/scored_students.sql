-- uses: score_students, clean_roster
SELECT *, risk_level IN ('CRITICAL', 'HIGH') AS is_at_risk
FROM score_students JOIN clean_roster USING (student_id, campus_id)
