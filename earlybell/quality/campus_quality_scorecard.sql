-- uses: clean_roster, clean_metrics, quality_events
SELECT campus_id, count(*) AS students,
       coalesce(sum(records), 0)::BIGINT AS metric_rows,
       coalesce(sum(repairs), 0)::BIGINT AS events,
       count(repairs) AS students_affected,
       coalesce(sum(zeroed), 0)::BIGINT AS zeroed_cells,
       zeroed_cells / nullif(2 * metric_rows, 0) AS zeroed_share
FROM clean_roster
LEFT JOIN (SELECT student_id, count(*) AS records FROM clean_metrics GROUP BY 1) USING (student_id)
LEFT JOIN (
    SELECT student_id, count(*) AS repairs,
           count(*) FILTER (event_type IN ('missing_numeric', 'type_mismatch')) AS zeroed
    FROM quality_events GROUP BY 1
) USING (student_id)
GROUP BY campus_id
