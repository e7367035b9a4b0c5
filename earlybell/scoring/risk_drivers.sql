-- uses: scored_students
SELECT student_id, campus_id, risk_score,
       attendance_component * 0.35 AS attendance_points,
       practice_component * 0.30 AS practice_points,
       trend_component * 0.20 AS trend_points,
       notes_component * 0.15 AS notes_points,
       CASE round(greatest(attendance_points, practice_points, trend_points, notes_points), 6)
            WHEN round(attendance_points, 6) THEN 'attendance' WHEN round(practice_points, 6) THEN 'practice'
            WHEN round(trend_points, 6) THEN 'trend' ELSE 'notes' END AS main_driver,
       cume_dist() OVER (PARTITION BY campus_id ORDER BY risk_score) AS campus_percentile
FROM scored_students
QUALIFY is_at_risk
