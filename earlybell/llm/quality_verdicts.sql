WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
phrases AS (
    SELECT
        doc_id,
        unnest(range(1, len(words) - 1)) AS place,
        unnest(list_zip(words, words[2:], words[3:], true)) AS phrase
    FROM texts
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS steps(step)
    GROUP BY doc_id
),
measures AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(list_filter(words, lambda word: NOT regexp_matches(word, '\pL'))) AS n_letterless_words,
        len(regexp_extract_all(body, '\p{Lu}{2,}')) AS n_capital_runs
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND 2 * n_dup_lines <= n_lines
        AND 4 * n_symbols <= n_words
        AND 10 * n_letterless_words <= 3 * n_words
        AND 2 * n_capital_runs <= n_words
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM measures
