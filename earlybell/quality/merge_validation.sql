-- uses: clean_roster, clean_metrics, clean_notes
SELECT (SELECT count(*) FROM student_metadata) AS roster_rows,
       (SELECT count(*) FROM daily_metrics) AS metric_rows,
       (SELECT count(*) FROM facilitator_notes) AS note_rows,
       count(*) AS students,
       coalesce(sum(versions - 1), 0)::BIGINT AS superseded_rows,
       count(*) FILTER (no_metrics) AS students_without_metrics,
       count(*) FILTER (no_notes) AS students_without_notes,
       count(*) FILTER (no_metrics AND no_notes) AS students_without_either,
       (SELECT count(*) FROM clean_metrics ANTI JOIN clean_roster USING (student_id)) AS unmatched_metric_rows,
       (SELECT count(*) FROM clean_notes ANTI JOIN clean_roster USING (student_id)) AS unmatched_note_rows
FROM (
    SELECT versions,
           student_id NOT IN (SELECT student_id FROM clean_metrics) AS no_metrics,
           student_id NOT IN (SELECT student_id FROM clean_notes) AS no_notes
    FROM clean_roster
)
