-- uses: export_cells, quality_events
SELECT CASE WHEN as_text IS NULL THEN 'missing' ELSE coalesce(as_date::VARCHAR, 'invalid') END AS date_label,
       count(DISTINCT line_no) AS row_count,
       count(*) FILTER (event_type = 'missing_id') AS missing_ids,
       count(*) FILTER (event_type = 'missing_numeric') AS missing_numeric,
       count(*) FILTER (event_type = 'type_mismatch') AS type_mismatch
FROM export_cells LEFT JOIN quality_events USING (source_table, line_no)
WHERE export_cells.column_name = 'metric_date'
GROUP BY date_label
