-- uses: clean_roster, clean_metrics, clean_notes
WITH third_days AS (
    SELECT student_id, campus_id, DATE '2026-09-03' + unnest(range(12))::INTEGER AS third_day FROM clean_roster
), alerts AS (
    SELECT student_id, campus_id, min(third_day) AS alert_date
    FROM third_days d
    WHERE NOT EXISTS (
        FROM clean_metrics m
        WHERE m.student_id = d.student_id AND session_attended_min > 0
          AND metric_date BETWEEN third_day - 2 AND third_day
    )
    GROUP BY ALL
), waits AS (
    SELECT student_id, campus_id, alert_date,
           min(note_date) FILTER (note_date BETWEEN alert_date AND DATE '2026-09-14') - alert_date AS days_to_note
    FROM alerts LEFT JOIN clean_notes USING (student_id)
    GROUP BY student_id, campus_id, alert_date
)
SELECT campus_id, count(*) AS absentees, count(days_to_note) AS followed_up,
       count(*) FILTER (days_to_note <= 2) AS followed_up_promptly,
       avg(days_to_note) AS mean_days_to_note,
       (max(DATE '2026-09-14' - alert_date) FILTER (days_to_note IS NULL))::INTEGER AS longest_open_wait
FROM waits
GROUP BY campus_id
