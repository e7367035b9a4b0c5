-- uses: identified_cells
SELECT line_no,
       max(as_text) FILTER (column_name = 'note_id') AS note_id,
       max(as_text) FILTER (column_name = 'student_id') AS student_id,
       max(as_text) FILTER (column_name = 'facilitator_email') AS facilitator_email,
       max(as_date) FILTER (column_name = 'note_date') AS note_date,
       max(as_text) FILTER (column_name = 'note_text') AS note_text
FROM identified_cells
WHERE source_table = 'facilitator_notes'
GROUP BY line_no
