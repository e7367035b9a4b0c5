-- uses: clean_roster, clean_metrics
WITH calendar AS (
    SELECT student_id, DATE '2026-09-01' + unnest(range(14))::INTEGER AS metric_date FROM clean_roster
), streaks AS (
    SELECT student_id, metric_date,
           max(metric_date) FILTER (attended) OVER (PARTITION BY student_id ORDER BY metric_date) AS seen,
           metric_date - coalesce(seen, DATE '2026-08-31') AS streak
    FROM calendar
    LEFT JOIN (
        SELECT student_id, metric_date, bool_or(session_attended_min > 0) AS attended FROM clean_metrics GROUP BY ALL
    ) USING (student_id, metric_date)
)
SELECT student_id, (count(*) FILTER (streak > 0))::INTEGER AS absent_days, max(streak)::INTEGER AS longest_streak,
       arg_max(streak, metric_date)::INTEGER AS current_streak, max(seen) AS last_present
FROM streaks
GROUP BY student_id
