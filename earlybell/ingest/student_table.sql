-- uses: clean_roster, clean_metrics, clean_notes
SELECT r.* EXCLUDE (line_no, versions),
       coalesce(m.minutes, 0) AS session_total_min,
       coalesce(m.questions, 0) AS practice_total_q,
       coalesce(m.attended, 0) AS attendance_days,
       n.note_date AS latest_note_date,
       n.note_text AS latest_note_text
FROM clean_roster r
LEFT JOIN (
    SELECT student_id, sum(session_attended_min) AS minutes, sum(practice_questions) AS questions,
           count(*) FILTER (session_attended_min > 0) AS attended
    FROM clean_metrics GROUP BY student_id
) m USING (student_id)
LEFT JOIN (
    SELECT * FROM clean_notes
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY note_date DESC NULLS LAST, line_no) = 1
) n USING (student_id)
