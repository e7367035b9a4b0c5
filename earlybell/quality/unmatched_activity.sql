-- uses: clean_roster, clean_metrics, clean_notes
WITH ids AS (
    SELECT *, translate(trim(student_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS id_key
    FROM (
        SELECT 'daily_metrics' AS source_table, student_id, line_no FROM clean_metrics
        UNION ALL SELECT 'facilitator_notes', student_id, line_no FROM clean_notes
        UNION ALL SELECT 'roster', student_id, line_no FROM clean_roster
    )
)
SELECT source_table, student_id, count(*) AS row_count, min(line_no) AS first_line_no, suggested_id
FROM ids
LEFT JOIN (
    SELECT id_key, max(student_id) AS suggested_id FROM ids WHERE source_table = 'roster' GROUP BY 1 HAVING count(*) = 1
) USING (id_key)
WHERE student_id NOT IN (SELECT student_id FROM clean_roster)
GROUP BY ALL
