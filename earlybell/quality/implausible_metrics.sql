-- uses: clean_metrics
SELECT line_no, rule, student_id, metric_date, session_attended_min, practice_questions
FROM (
    SELECT *, 'negative_minutes' AS rule FROM clean_metrics WHERE session_attended_min < 0
    UNION ALL SELECT *, 'overlong_session' FROM clean_metrics WHERE session_attended_min > 90
    UNION ALL SELECT *, 'negative_practice' FROM clean_metrics WHERE practice_questions < 0
    UNION ALL SELECT *, 'outside_period' FROM clean_metrics
    WHERE metric_date < DATE '2026-09-01' OR metric_date > DATE '2026-09-14'
)
