-- uses: score_students
SELECT count(*) AS students, count(DISTINCT campus_id) AS campuses,
       count(*) FILTER (risk_level = 'CRITICAL') AS critical_count,
       count(*) FILTER (risk_level = 'HIGH') AS high_count,
       round_even(100 * critical_count / greatest(students, 1), 0)::INTEGER AS critical_pct,
       ((2000 * (critical_count + high_count) + students) // greatest(2 * students, 1)) / 10 AS coverage_pct
FROM score_students
