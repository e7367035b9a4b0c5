-- uses: clean_metrics
SELECT student_id, metric_date, count(*) AS row_count,
       count(DISTINCT (session_attended_min, practice_questions)) AS variants,
       greatest(0, count(*) FILTER (session_attended_min > 0) - 1) AS extra_attendance,
       last(session_attended_min ORDER BY line_no) AS last_session_min,
       last(practice_questions ORDER BY line_no) AS last_practice_questions
FROM clean_metrics
WHERE metric_date IS NOT NULL
GROUP BY student_id, metric_date
HAVING count(*) > 1
