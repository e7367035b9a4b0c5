-- uses: clean_roster, clean_metrics, clean_notes
WITH gains AS (
    SELECT unnest([CASE WHEN quiz1_score < 60 THEN 'failed' ELSE 'passed' END, 'ALL']) AS first_quiz,
           quiz1_score // 10 AS quiz_band,
           (SELECT count(DISTINCT metric_date) // 3 FROM clean_metrics m
            WHERE m.student_id = r.student_id AND session_attended_min > 0
              AND metric_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-09') AS attendance_band,
           r.student_id IN (
               SELECT student_id FROM clean_notes WHERE note_date BETWEEN DATE '2026-09-10' AND DATE '2026-09-14'
           ) AS noted,
           quiz2_score - quiz1_score AS gain
    FROM clean_roster r JOIN student_outcomes USING (student_id)
    WHERE gain IS NOT NULL
), peers AS (
    SELECT *, count(*) FILTER (noted) OVER alike AS noted_peers, count(*) FILTER (NOT noted) OVER alike AS other_peers,
           avg(gain) FILTER (NOT noted) OVER alike AS expected_gain,
           var_samp(gain) FILTER (noted) OVER alike / noted_peers
               + var_samp(gain) FILTER (NOT noted) OVER alike / other_peers AS spread,
           noted AND noted_peers >= 2 AND other_peers >= 2 AS is_compared
    FROM gains
    WINDOW alike AS (PARTITION BY first_quiz, quiz_band, attendance_band)
)
SELECT first_quiz, count(*) FILTER (noted) AS followed_up, count(*) FILTER (NOT noted) AS not_followed_up,
       count(*) FILTER (is_compared) AS compared,
       avg(gain) FILTER (noted) - avg(gain) FILTER (NOT noted) AS raw_difference,
       avg(gain - expected_gain) FILTER (is_compared) AS adjusted_difference,
       sqrt(sum(spread * noted_peers) FILTER (is_compared)) / compared AS standard_error
FROM peers
GROUP BY first_quiz
