-- uses: identified_cells, clean_roster
SELECT source_table, line_no, column_name,
       CASE WHEN assigned IS NOT NULL THEN 'missing_id'
            WHEN column_name IN ('metric_date', 'note_date') AND as_text IS NOT NULL AND as_date IS NULL THEN 'bad_date'
            WHEN column_name NOT IN ('session_attended_min', 'practice_questions') THEN NULL
            WHEN as_text IS NULL THEN 'missing_numeric'
            WHEN as_number IS NULL THEN 'type_mismatch' END AS event_type,
       student_id, assigned,
       CASE WHEN event_type = 'type_mismatch' THEN cell END AS raw_value
FROM identified_cells
JOIN (
    SELECT source_table, line_no, as_text AS student_id FROM identified_cells WHERE column_name = 'student_id'
) USING (source_table, line_no)
WHERE event_type IS NOT NULL
UNION ALL
SELECT 'student_metadata', line_no, 'student_id', 'duplicate_id', student_id, NULL, NULL
FROM clean_roster WHERE versions > 1
