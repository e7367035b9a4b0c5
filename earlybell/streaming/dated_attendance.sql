-- uses: clean_metrics, missing_id_placeholders
-- Whether each id that is not blank attended on each date for which it has records.
SELECT student_id, metric_date, bool_or(session_attended_min > 0) AS attended
FROM clean_metrics
WHERE metric_date IS NOT NULL
  AND line_no NOT IN (SELECT line_no FROM missing_id_placeholders WHERE source_table = 'daily_metrics')
GROUP BY ALL
