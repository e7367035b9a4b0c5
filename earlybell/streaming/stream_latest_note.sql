-- uses: clean_notes, missing_id_placeholders
SELECT student_id, line_no, note_date AS latest_note_date, note_text AS latest_note_text,
       count(DISTINCT note_id) OVER student + count(*) FILTER (note_id IS NULL) OVER student AS notes
FROM clean_notes
WHERE line_no NOT IN (SELECT line_no FROM missing_id_placeholders WHERE source_table = 'facilitator_notes')
WINDOW student AS (PARTITION BY student_id)
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY note_date DESC NULLS LAST, line_no) = 1
