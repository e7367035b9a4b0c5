-- uses: risk_history_backfill
SELECT *, students / sum(students) OVER (PARTITION BY campus_id, as_of, from_level) AS share,
       from_level IN ('LOW', 'MEDIUM') AND to_level IN ('HIGH', 'CRITICAL') AS newly_at_risk
FROM (
    SELECT later.campus_id, later.as_of, earlier.risk_level AS from_level, later.risk_level AS to_level,
           count(*) AS students
    FROM risk_history_backfill later
    JOIN risk_history_backfill earlier ON earlier.student_id = later.student_id AND earlier.as_of + 1 = later.as_of
    GROUP BY ALL
)
