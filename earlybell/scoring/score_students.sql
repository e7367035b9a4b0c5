-- uses: student_table, clean_metrics
WITH trends AS (
    SELECT student_id, sign(round(list_avg(minutes[-3:]) - list_avg(minutes[:11]), 10)) AS trend
    FROM (SELECT student_id, list(session_attended_min ORDER BY line_no) AS minutes FROM clean_metrics GROUP BY 1)
    WHERE len(minutes) >= 3
)
SELECT student_id, campus_id,
       attendance_days / 14 AS attendance_rate,
       practice_total_q / 14 AS avg_practice_questions,
       CASE trend WHEN -1 THEN 'declining' WHEN 1 THEN 'improving' ELSE 'stable' END AS trend_direction,
       least(30, greatest(0, coalesce(DATE '2026-09-14' - latest_note_date, 30)))::DOUBLE AS days_since_last_note,
       least(100, greatest(0, (1 - attendance_rate) * 100)) AS attendance_component,
       least(100, greatest(0, (1 - avg_practice_questions / 15) * 100)) AS practice_component,
       (CASE WHEN trend IS NULL THEN 50 WHEN trend = -1 THEN 100 ELSE 0 END)::DOUBLE AS trend_component,
       days_since_last_note / 30 * 100 AS notes_component,
       round_even(100 * (
           attendance_component * 0.35 + practice_component * 0.30 + trend_component * 0.20 + notes_component * 0.15
       ), 0) / 100 AS risk_score,
       CASE WHEN risk_score >= 75 THEN 'CRITICAL' WHEN risk_score >= 50 THEN 'HIGH'
            WHEN risk_score >= 25 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       CASE risk_level WHEN 'CRITICAL' THEN 'Contact parent immediately' WHEN 'HIGH' THEN 'Schedule check-in this week'
            WHEN 'MEDIUM' THEN 'Monitor closely' ELSE 'On track' END AS recommended_action
FROM student_table LEFT JOIN trends USING (student_id)
