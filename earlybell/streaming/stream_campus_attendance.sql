-- uses: clean_roster, dated_attendance
SELECT campus_id, metric_date, count(*) AS reported, count(*) FILTER (attended) AS present, enrolled,
       present / enrolled AS present_share
FROM dated_attendance
JOIN (SELECT *, count(*) OVER (PARTITION BY campus_id) AS enrolled FROM clean_roster) USING (student_id)
GROUP BY campus_id, metric_date, enrolled
