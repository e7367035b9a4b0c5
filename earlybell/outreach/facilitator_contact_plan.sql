-- uses: assigned_students
SELECT student_id, campus_id, facilitator, risk_score,
       row_number() OVER (PARTITION BY campus_id, facilitator ORDER BY risk_score DESC, line_no) AS position,
       CASE WHEN position <= 12 AND facilitator <> 'unassigned'
            THEN DATE '2026-09-14' + ((position - 1) // 2)::INTEGER END AS contact_date
FROM assigned_students
WHERE is_at_risk
