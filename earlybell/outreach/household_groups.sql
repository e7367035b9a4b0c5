-- uses: roster_records, scored_students
WITH RECURSIVE phones AS (
    SELECT DISTINCT student_id, regexp_replace(parent_phone, '[^0-9]', '', 'g') AS phone
    FROM roster_records
    WHERE length(phone) >= 9 AND trim(phone, '0') <> ''
), relatives(student_id, relative_id) AS (
    SELECT student_id, student_id FROM scored_students
    UNION
    SELECT relatives.student_id, other.student_id
    FROM relatives JOIN phones own ON own.student_id = relative_id JOIN phones other USING (phone)
)
SELECT relatives.student_id, min(relative_id) AS household_id, count(*) AS members,
       count(*) FILTER (is_at_risk) AS at_risk_members
FROM relatives JOIN scored_students ON scored_students.student_id = relative_id
GROUP BY ALL
