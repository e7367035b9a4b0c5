-- uses: export_cells, identified_cells
SELECT line_no, column_name, student_id,
       lag(line_no) OVER history AS previous_line_no, lag(as_text) OVER history AS old_value, as_text AS new_value
FROM export_cells
JOIN (
    SELECT source_table, line_no, as_text AS student_id FROM identified_cells
    WHERE source_table = 'student_metadata' AND column_name = 'student_id' AND assigned IS NULL
) USING (source_table, line_no)
WINDOW history AS (PARTITION BY student_id, column_name ORDER BY line_no)
QUALIFY previous_line_no IS NOT NULL AND old_value IS DISTINCT FROM new_value
