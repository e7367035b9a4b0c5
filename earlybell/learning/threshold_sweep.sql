-- uses: score_students
SELECT threshold::INTEGER AS threshold,
       count(*) FILTER (risk_score >= threshold) AS flagged,
       count(*) FILTER (risk_score >= threshold AND disengaged) AS true_positives,
       count(*) FILTER (risk_score >= threshold AND NOT disengaged) AS false_positives,
       count(*) FILTER (risk_score < threshold AND disengaged) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM range(101) thresholds(threshold)
LEFT JOIN (SELECT * FROM score_students LEFT JOIN student_outcomes USING (student_id)) ON true
GROUP BY threshold
