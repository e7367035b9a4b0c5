-- uses: clean_roster, clean_metrics, clean_notes, missing_id_placeholders
-- The stored scores once everything is delivered. Unlike a full run, deliveries ignore blank ids.
WITH totals AS (
    SELECT student_id, sum(session_attended_min) AS in_class, sum(practice_questions) AS questions,
           count(*) FILTER (session_attended_min > 0) AS attended,
           list(session_attended_min ORDER BY line_no) AS minutes,
           CASE WHEN count(*) >= 3 THEN sign(round(list_avg(minutes[-3:]) - list_avg(minutes[:11]), 10)) END AS trend
    FROM clean_metrics
    WHERE line_no NOT IN (SELECT line_no FROM missing_id_placeholders WHERE source_table = 'daily_metrics')
    GROUP BY student_id
), noted AS (
    SELECT student_id, max(note_date) AS latest_note_date
    FROM clean_notes
    WHERE line_no NOT IN (SELECT line_no FROM missing_id_placeholders WHERE source_table = 'facilitator_notes')
    GROUP BY student_id
)
SELECT student_id, campus_id,
       coalesce(in_class, 0) AS session_total_min,
       coalesce(questions, 0) AS practice_total_q,
       coalesce(attended, 0) AS attendance_days,
       latest_note_date,
       CASE trend WHEN -1 THEN 'declining' WHEN 1 THEN 'improving' ELSE 'stable' END AS trend_direction,
       least(30, greatest(0, coalesce(DATE '2026-09-14' - latest_note_date, 30)))::DOUBLE AS days_since_last_note,
       round_even(100 * (
           greatest(0, (1 - attendance_days / 14) * 100) * 0.35
           + least(100, greatest(0, (1 - practice_total_q / 14 / 15) * 100)) * 0.30
           + CASE WHEN trend IS NULL THEN 10 WHEN trend = -1 THEN 20 ELSE 0 END
           + days_since_last_note / 30 * 100 * 0.15
       ), 0) / 100 AS risk_score,
       CASE WHEN risk_score >= 75 THEN 'CRITICAL' WHEN risk_score >= 50 THEN 'HIGH'
            WHEN risk_score >= 25 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM clean_roster LEFT JOIN totals USING (student_id) LEFT JOIN noted USING (student_id)
