-- uses: score_students, clean_metrics
WITH corrected AS (
    SELECT * FROM clean_metrics
    WHERE metric_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-14'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY student_id, metric_date)
), totals AS (
    SELECT student_id, count(*) FILTER (session_attended_min > 0) AS attended, sum(practice_questions) AS questions,
           list(session_attended_min ORDER BY metric_date) AS minutes,
           CASE WHEN count(*) >= 3 THEN sign(round(list_avg(minutes[-3:]) - list_avg(minutes[:11]), 10)) END AS trend
    FROM corrected GROUP BY student_id
)
SELECT student_id, risk_score, risk_level, trend_direction,
       round_even(100 * (
           (1 - coalesce(attended, 0) / 14) * 100 * 0.35
           + least(100, greatest(0, (1 - coalesce(questions, 0) / 14 / 15) * 100)) * 0.30
           + CASE WHEN trend IS NULL THEN 10 WHEN trend = -1 THEN 20 ELSE 0 END
           + notes_component * 0.15
       ), 0) / 100 AS calendar_score,
       CASE WHEN calendar_score >= 75 THEN 'CRITICAL' WHEN calendar_score >= 50 THEN 'HIGH'
            WHEN calendar_score >= 25 THEN 'MEDIUM' ELSE 'LOW' END AS calendar_level,
       CASE trend WHEN -1 THEN 'declining' WHEN 1 THEN 'improving' ELSE 'stable' END AS calendar_trend,
       calendar_level <> risk_level AS level_changed
FROM score_students LEFT JOIN totals USING (student_id)
