-- Every cell of the three exports, read as text, as a date and as a number.
SELECT
    source_table, line_no, column_name, cell,
    CASE WHEN cell NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-'
    ) THEN cell END AS as_text,
    CASE WHEN regexp_full_match(cell, '[0-9]{4}-[0-9][0-9]?-[0-9][0-9]?')
          AND try_cast(cell AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
         THEN try_cast(cell AS DATE) END AS as_date,
    try_cast(regexp_extract(
        lower(cell), '^[ \t-\r]*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity))[ \t-\r]*$', 1
    ) AS DOUBLE) AS as_number
FROM (
    SELECT 'student_metadata' AS source_table, *
    FROM student_metadata UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'daily_metrics', *
    FROM daily_metrics UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'facilitator_notes', *
    FROM facilitator_notes UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
)
