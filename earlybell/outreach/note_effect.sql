-- uses: clean_roster, clean_notes, student_days
SELECT student_id, note_date, notes,
       coalesce(sum(session_attended_min) FILTER (note_date - metric_date BETWEEN 1 AND 3), 0) AS minutes_before,
       coalesce(sum(session_attended_min) FILTER (metric_date - note_date BETWEEN 1 AND 3), 0) AS minutes_after,
       minutes_after > minutes_before AS improved
FROM (
    SELECT student_id, note_date, count(*) AS notes
    FROM clean_notes SEMI JOIN clean_roster USING (student_id)
    WHERE note_date BETWEEN DATE '2026-09-04' AND DATE '2026-09-11'
    GROUP BY ALL
)
LEFT JOIN student_days USING (student_id)
GROUP BY student_id, note_date, notes
