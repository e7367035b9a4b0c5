-- uses: identified_cells
SELECT line_no,
       max(as_text) FILTER (column_name = 'student_id') AS student_id,
       max(as_date) FILTER (column_name = 'metric_date') AS metric_date,
       coalesce(max(as_number) FILTER (column_name = 'session_attended_min'), 0) AS session_attended_min,
       coalesce(max(as_number) FILTER (column_name = 'practice_questions'), 0) AS practice_questions
FROM identified_cells
WHERE source_table = 'daily_metrics'
GROUP BY line_no
