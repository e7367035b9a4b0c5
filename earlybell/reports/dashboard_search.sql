-- uses: priority_list
SELECT search_no, row_number() OVER (PARTITION BY search_no ORDER BY rank) AS position,
       student_id, student_name, campus_id, risk_score, risk_level
FROM (
    SELECT 1 AS search_no, * FROM priority_list WHERE campus_id = 'C000000' AND risk_level = 'CRITICAL'
    UNION ALL SELECT 2, * FROM priority_list WHERE risk_level = 'HIGH' AND contains(lower(student_name), 'mir')
    UNION ALL SELECT 3, * FROM priority_list WHERE campus_id = 'C000000' AND contains(lower(student_name), 'é')
    UNION ALL SELECT 4, * FROM priority_list WHERE contains(student_name, '_')
)
