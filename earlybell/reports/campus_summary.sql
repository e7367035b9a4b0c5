-- uses: score_students
SELECT campus_id, count(*) AS total_students,
       count(*) FILTER (risk_level = 'CRITICAL') AS critical_count,
       count(*) FILTER (risk_level = 'HIGH') AS high_count,
       round_even(1000 * (critical_count + high_count) / total_students, 0) / 10 AS coverage_pct
FROM score_students
GROUP BY campus_id
