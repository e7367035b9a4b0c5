-- uses: scored_students, clean_notes
SELECT campus_id,
       count(*) FILTER (quiz1_score < 60) AS failed,
       count(*) FILTER (quiz1_score < 60 AND was_noted) AS reached,
       count(*) FILTER (quiz1_score < 60 AND NOT was_noted AND is_at_risk) AS waiting_flagged,
       reached / nullif(failed, 0) AS rate,
       5 * reached >= 4 * nullif(failed, 0) AS meets_target
FROM (
    SELECT *, student_id IN (
        SELECT student_id FROM clean_notes WHERE note_date BETWEEN DATE '2026-09-10' AND DATE '2026-09-14'
    ) AS was_noted
    FROM scored_students
)
LEFT JOIN student_outcomes USING (student_id)
GROUP BY campus_id
