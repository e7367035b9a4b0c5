-- uses: clean_roster, clean_metrics, clean_notes
WITH student_dates AS (
    SELECT DATE '2026-09-07' + unnest(range(8))::INTEGER AS as_of, student_id, campus_id FROM clean_roster
), weeks AS (
    SELECT as_of, student_id, count(*) FILTER (session_attended_min > 0) AS attended,
           sum(practice_questions) AS questions, list(session_attended_min ORDER BY line_no) AS minutes,
           CASE WHEN count(*) >= 3 THEN sign(round(list_avg(minutes[-3:]) - list_avg(minutes[:11]), 10)) END AS trend
    FROM student_dates JOIN clean_metrics USING (student_id)
    WHERE as_of - metric_date BETWEEN 0 AND 6
    GROUP BY as_of, student_id
), noted AS (
    SELECT as_of, student_id, min(as_of - note_date) AS note_age
    FROM student_dates JOIN clean_notes USING (student_id)
    WHERE note_date <= as_of
    GROUP BY as_of, student_id
)
SELECT as_of, student_id, campus_id,
       CASE trend WHEN -1 THEN 'declining' WHEN 1 THEN 'improving' ELSE 'stable' END AS trend_direction,
       round_even(100 * (
           greatest(0, (1 - coalesce(attended, 0) / 7) * 100) * 0.35
           + least(100, greatest(0, (1 - coalesce(questions, 0) / 7 / 15) * 100)) * 0.30
           + CASE WHEN trend IS NULL THEN 10 WHEN trend = -1 THEN 20 ELSE 0 END
           + least(30, coalesce(note_age, 30)) / 30 * 100 * 0.15
       ), 0) / 100 AS risk_score,
       CASE WHEN risk_score >= 75 THEN 'CRITICAL' WHEN risk_score >= 50 THEN 'HIGH'
            WHEN risk_score >= 25 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM student_dates LEFT JOIN weeks USING (as_of, student_id) LEFT JOIN noted USING (as_of, student_id)
