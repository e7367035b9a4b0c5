-- uses: assigned_students
SELECT campus_id, facilitator, count(*) AS students,
       count(*) FILTER (is_at_risk) AS at_risk,
       count(*) FILTER (risk_level = 'CRITICAL') AS critical_count,
       count(*) FILTER (is_at_risk AND days_since_last_note >= 14) AS unattended,
       avg(risk_score) AS mean_score,
       at_risk / nullif(sum(at_risk) OVER (PARTITION BY campus_id), 0) AS campus_share
FROM assigned_students
GROUP BY campus_id, facilitator
