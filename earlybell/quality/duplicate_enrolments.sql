-- uses: clean_roster
-- DuckDB counts edits in bytes, so the characters of each pair are first mapped to single bytes.
WITH keyed AS (
    SELECT student_id, regexp_replace(parent_phone, '[^0-9]', '', 'g') AS phone_key,
           string_split(lower(trim(student_name, ' ')), '') AS letters
    FROM clean_roster
    WHERE length(phone_key) >= 9 AND trim(phone_key, '0') <> '' AND trim(student_name, ' ') <> ''
), pairs AS (
    SELECT a.student_id, b.student_id AS other_id, a.phone_key, a.letters, b.letters AS other_letters,
           list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM keyed a JOIN keyed b ON a.phone_key = b.phone_key AND a.student_id < b.student_id
)
SELECT student_id, other_id, phone_key,
       levenshtein(
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters], ''),
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other_letters], '')
       )::INTEGER AS distance
FROM pairs
WHERE distance <= 2
