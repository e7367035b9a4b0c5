-- uses: export_cells
SELECT source_table, column_name, line_no,
       printf('UNKNOWN_%03d', row_number() OVER (
           ORDER BY list_position(['student_metadata', 'daily_metrics', 'facilitator_notes'], source_table),
                    column_name = 'campus_id', line_no
       )) AS assigned
FROM export_cells
WHERE column_name IN ('student_id', 'campus_id')
  AND regexp_full_match(coalesce(as_text, ''), '[\t-\r\x{85}\pZ]*')
