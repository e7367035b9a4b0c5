-- uses: assigned_students, facilitator_contact_plan
WITH slots AS (
    SELECT DISTINCT campus_id, facilitator, unnest(range(1, 13)) AS position
    FROM assigned_students
    WHERE facilitator <> 'unassigned'
), openings AS (
    SELECT campus_id, facilitator AS handed_to, DATE '2026-09-14' + ((position - 1) // 2)::INTEGER AS contact_date,
           row_number() OVER (PARTITION BY campus_id ORDER BY position, facilitator) AS turn
    FROM slots ANTI JOIN facilitator_contact_plan USING (campus_id, facilitator, position)
), waiting AS (
    SELECT *, row_number() OVER (PARTITION BY campus_id ORDER BY risk_score DESC, line_no) AS turn
    FROM assigned_students
    WHERE student_id IN (SELECT student_id FROM facilitator_contact_plan WHERE contact_date IS NULL)
)
SELECT student_id, campus_id, facilitator, risk_score, handed_to, contact_date
FROM waiting LEFT JOIN openings USING (campus_id, turn)
