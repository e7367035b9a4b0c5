-- uses: scored_students
SELECT g.grade, t.learning_track, count(*) AS students, count(*) FILTER (is_at_risk) AS at_risk,
       avg(risk_score) AS mean_score, median(risk_score) AS median_score
FROM scored_students s,
     unnest([coalesce(nullif(lower(trim(s.grade, ' ')), ''), 'unknown'), 'ALL']) g(grade),
     unnest([coalesce(nullif(lower(trim(s.learning_track, ' ')), ''), 'unknown'), 'ALL']) t(learning_track)
GROUP BY ALL
