-- uses: clean_roster, clean_metrics
SELECT student_id, coalesce(block_no, 1) AS block_no, daily_session_series, daily_practice_series, daily_dates
FROM clean_roster
LEFT JOIN (
    SELECT student_id, block_no,
           list(session_attended_min ORDER BY line_no) AS daily_session_series,
           list(practice_questions ORDER BY line_no) AS daily_practice_series,
           list(metric_date ORDER BY line_no) AS daily_dates
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY student_id ORDER BY line_no) + 999) // 1000 AS block_no
        FROM clean_metrics
    )
    GROUP BY student_id, block_no
) USING (student_id)
