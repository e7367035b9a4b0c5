-- uses: scored_students
WITH phoned AS (
    SELECT *, regexp_replace(parent_phone, '[^0-9]', '', 'g') AS digits,
           CASE WHEN length(digits) >= 9 AND trim(digits, '0') <> '' THEN digits END AS phone
    FROM scored_students
), families AS (
    SELECT *, nullif(count(phone) OVER (PARTITION BY phone), 0) AS students_on_phone,
           first(student_id) OVER (PARTITION BY phone ORDER BY risk_score DESC, line_no) AS most_urgent
    FROM phoned
)
SELECT student_id, campus_id, risk_score, risk_level, phone, students_on_phone,
       CASE WHEN phone IS NULL THEN 'no_phone' WHEN students_on_phone > 6 THEN 'shared_number'
            WHEN student_id = most_urgent THEN 'send' ELSE 'with_sibling' END AS route,
       CASE WHEN students_on_phone <= 6 THEN most_urgent END AS lead_student_id
FROM families
WHERE is_at_risk
