-- uses: clean_roster
SELECT campus_id, row_number() OVER (ORDER BY campus_id) AS position, students, file_stem,
       count(*) OVER (PARTITION BY file_stem) - 1 AS clashes
FROM (
    SELECT campus_id, count(*) AS students,
           'facilitator_dashboard_' || regexp_replace(campus_id, '[^\pL\pN_-]', '_', 'g') AS file_stem
    FROM clean_roster
    GROUP BY campus_id
)
