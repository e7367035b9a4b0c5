-- uses: logged_batches
SELECT batch_id, generate_subscripts(items, 1)::INTEGER AS item_no, unnest(items, recursive := true)
FROM logged_batches
WHERE outcome = 'ok'
