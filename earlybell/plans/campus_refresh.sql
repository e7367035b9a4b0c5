-- uses: score_students, student_table
SELECT student_id, campus_id,
       CASE WHEN campus_id = 'C000000' THEN DATE '2026-09-15' ELSE DATE '2026-09-14' END AS as_of,
       least(30, greatest(0, coalesce(as_of - latest_note_date, 30)))::DOUBLE AS days_since_last_note,
       round_even(100 * (other_points + days_since_last_note / 30 * 100 * 0.15), 0) / 100 AS risk_score,
       CASE WHEN risk_score >= 75 THEN 'CRITICAL' WHEN risk_score >= 50 THEN 'HIGH'
            WHEN risk_score >= 25 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM student_table
JOIN (
    SELECT student_id, attendance_component * 0.35 + practice_component * 0.30 + trend_component * 0.20 AS other_points
    FROM score_students
) USING (student_id)
