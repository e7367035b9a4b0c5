-- uses: score_students, risk_levels
SELECT risk_level, count(student_id) AS students,
       coalesce(round_even(1000 * students / nullif(sum(students) OVER (), 0), 0) / 10, 0) AS pct
FROM risk_levels LEFT JOIN score_students USING (risk_level)
GROUP BY risk_level
