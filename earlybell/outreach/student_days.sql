-- uses: clean_roster, clean_metrics
-- The last record of each roster student and date.
SELECT m.*, r.campus_id
FROM clean_metrics m JOIN clean_roster r USING (student_id)
WHERE metric_date IS NOT NULL
QUALIFY m.line_no = max(m.line_no) OVER (PARTITION BY student_id, metric_date)
