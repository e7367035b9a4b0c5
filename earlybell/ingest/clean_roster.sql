-- uses: roster_records
SELECT student_id, * EXCLUDE (student_id), count(*) OVER (PARTITION BY student_id) AS versions
FROM roster_records
QUALIFY line_no = max(line_no) OVER (PARTITION BY student_id)
