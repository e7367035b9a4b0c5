-- uses: logged_batches
SELECT batch_id, campus_id, called_at, outcome,
       counted::INTEGER AS api_calls,
       api_calls * coalesce(input_tokens, 0) AS input_tokens,
       api_calls * coalesce(output_tokens, 0) AS output_tokens,
       (CASE WHEN outcome = 'ok' THEN 0 ELSE len(student_ids) END)::INTEGER AS fallbacks
FROM logged_batches
