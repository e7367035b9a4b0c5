-- uses: identified_cells
SELECT *
FROM (SELECT line_no, column_name, as_text FROM identified_cells WHERE source_table = 'student_metadata')
PIVOT (max(as_text) FOR column_name IN (
    'student_id', 'student_name', 'campus_id', 'parent_phone', 'facilitator_email',
    'grade', 'target_score', 'learning_track'
))
