-- uses: export_cells
SELECT source_table, column_name,
       count(line_no) - count(cell) AS null_cells,
       count(cell) - count(as_text) AS token_cells,
       count(as_text) AS present_cells
FROM (
    SELECT table_name AS source_table, column_name FROM information_schema.columns
    WHERE table_name IN ('student_metadata', 'daily_metrics', 'facilitator_notes') AND column_name <> 'line_no'
)
LEFT JOIN export_cells USING (source_table, column_name)
GROUP BY ALL
