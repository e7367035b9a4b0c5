-- uses: score_students, risk_levels
WITH sound AS (
    SELECT * FROM scoring_profiles
    WHERE COLUMNS('weight_.*') BETWEEN 0 AND 1
      AND abs(weight_attendance + weight_practice + weight_trend + weight_notes - 1) <= 1e-9
      AND 25 < high_from AND high_from < critical_from
), rescored AS (
    SELECT profile_name, severity AS severity_today,
           round_even(100 * (
               attendance_component * weight_attendance + practice_component * weight_practice
               + trend_component * weight_trend + notes_component * weight_notes
           ), 0) / 100 AS score,
           1 + (score >= 25)::INTEGER + (score >= high_from)::INTEGER + (score >= critical_from)::INTEGER AS reached
    FROM sound, score_students JOIN risk_levels USING (risk_level)
)
SELECT sound.profile_name, risk_level, count(score) AS students,
       count(*) FILTER (severity_today < severity) AS moved_up,
       count(*) FILTER (severity_today > severity) AS moved_down
FROM sound JOIN risk_levels ON true
LEFT JOIN rescored ON rescored.profile_name = sound.profile_name AND reached = severity
GROUP BY ALL
