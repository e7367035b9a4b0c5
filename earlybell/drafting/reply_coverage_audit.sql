-- uses: logged_batches, accepted_items
WITH mentions AS (
    SELECT batch_id, student_id, bool_or(was_asked) AS was_asked, count(*) FILTER (NOT was_asked) AS times_returned
    FROM (
        SELECT batch_id, unnest(student_ids) AS student_id, true AS was_asked FROM logged_batches
        UNION ALL SELECT batch_id, student_id, false FROM accepted_items
    )
    WHERE student_id IS NOT NULL
    GROUP BY batch_id, student_id
)
SELECT batch_id, (count(*) FILTER (was_asked))::INTEGER AS asked, max(len(items))::INTEGER AS item_count,
       coalesce(list(student_id ORDER BY student_id) FILTER (times_returned = 0), []) AS omitted_ids,
       coalesce(list(student_id ORDER BY student_id) FILTER (NOT was_asked), []) AS unknown_ids,
       coalesce(list(student_id ORDER BY student_id) FILTER (times_returned > 1), []) AS repeated_ids,
       len(omitted_ids || unknown_ids || repeated_ids) = 0 AS complete
FROM logged_batches LEFT JOIN mentions USING (batch_id)
WHERE outcome = 'ok'
GROUP BY batch_id
