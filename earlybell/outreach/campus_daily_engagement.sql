-- uses: student_days
SELECT *, sum(present) OVER seven_days / sum(reported) OVER seven_days AS week_rate
FROM (
    SELECT campus_id, metric_date, count(*) AS reported, count(*) FILTER (session_attended_min > 0) AS present,
           sum(session_attended_min) AS session_min, sum(practice_questions) AS practice_questions
    FROM student_days
    GROUP BY ALL
)
WINDOW seven_days AS (PARTITION BY campus_id ORDER BY metric_date RANGE INTERVAL 6 DAYS PRECEDING)
