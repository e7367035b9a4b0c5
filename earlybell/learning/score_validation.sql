-- uses: score_students
-- The Mann-Whitney form: the positives' rank sum, with tied values sharing their mean rank.
WITH signals AS (
    SELECT signal, round(reading, 6) AS reading, disengaged
    FROM (SELECT * FROM score_students JOIN student_outcomes USING (student_id) WHERE disengaged IS NOT NULL)
    UNPIVOT (reading FOR signal IN (
        risk_score, attendance_component, practice_component, trend_component, notes_component
    ))
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY signal ORDER BY reading)
              + (count(*) OVER (PARTITION BY signal, reading) - 1) / 2 AS mean_rank
    FROM signals
)
SELECT signal, count(*) FILTER (disengaged) AS positives, count(*) FILTER (NOT disengaged) AS negatives,
       (sum(mean_rank) FILTER (disengaged) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM unnest(['risk_score', 'attendance_component', 'practice_component', 'trend_component', 'notes_component'])
    AS every_signal(signal)
LEFT JOIN ranked USING (signal)
GROUP BY signal
