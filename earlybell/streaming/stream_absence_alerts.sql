-- uses: dated_attendance
WITH absences AS (
    SELECT student_id, metric_date,
           lag(metric_date) OVER student IS DISTINCT FROM metric_date - 1 AS opens_run,
           lead(metric_date) OVER student IS DISTINCT FROM metric_date + 1 AS closes_run
    FROM dated_attendance
    WHERE NOT attended
    WINDOW student AS (PARTITION BY student_id ORDER BY metric_date)
)
SELECT student_id, opening.metric_date AS first_date, min(closing.metric_date) AS last_date,
       (last_date - first_date + 1)::INTEGER AS absent_days
FROM absences opening JOIN absences closing USING (student_id)
WHERE opening.opens_run AND closing.closes_run AND closing.metric_date >= opening.metric_date
GROUP BY student_id, opening.metric_date
HAVING absent_days >= 3
