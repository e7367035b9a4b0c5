-- uses: scored_students
SELECT student_id, campus_id,
       (row_number() OVER urgency + 9) // 10 AS batch_no,
       ((row_number() OVER urgency - 1) % 10 + 1)::INTEGER AS slot,
       risk_score, risk_level
FROM scored_students
WHERE is_at_risk
WINDOW urgency AS (PARTITION BY campus_id ORDER BY risk_level = 'HIGH', risk_score DESC, line_no)
