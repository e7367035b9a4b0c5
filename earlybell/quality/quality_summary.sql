-- uses: quality_events
SELECT event_type, count(line_no) AS events, count(DISTINCT student_id) AS students, action_taken
FROM (VALUES
    ('missing_id', NULL), ('bad_date', NULL), ('type_mismatch', 'Coerced to 0'),
    ('missing_numeric', 'Filled with 0'), ('duplicate_id', 'Kept last record')
) kinds(event_type, action_taken)
LEFT JOIN quality_events USING (event_type)
GROUP BY ALL
