-- uses: accepted_items
SELECT batch_id, item_no, student_id,
       len([
           piece FOR piece IN regexp_split_to_array(summary || ' ', '[.!?]+[ \t\r\n]')
           IF regexp_matches(piece, '[^ \t\r\n]')
       ])::INTEGER AS summary_sentences,
       len(regexp_extract_all(message, '[^ \t\r\n]+'))::INTEGER AS message_words,
       contains(translate(message, 'RISKCOE', 'riskcoe'), 'risk score') AS mentions_score,
       summary_sentences = 2 AND message_words BETWEEN 1 AND 99 AND NOT mentions_score AS passes
FROM accepted_items
