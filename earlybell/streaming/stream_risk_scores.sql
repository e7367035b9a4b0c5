-- uses: delivered_scores
SELECT student_id, campus_id, attendance_days, practice_total_q,
       trend_direction, days_since_last_note, risk_score, risk_level
FROM delivered_scores
