SELECT DISTINCT failure.batch_id, failure.error_kind AS first_error, failure.called_at AS failed_at,
       retry.called_at AS retried_at,
       CASE WHEN retry.batch_id IS NULL THEN 'no_retry'
            WHEN retry.error_kind IS NULL THEN 'answered' ELSE 'failed_again' END AS status
FROM model_calls failure
LEFT JOIN model_calls retry
    ON retry.batch_id = failure.batch_id AND retry.attempt = 2
   AND epoch_us(retry.called_at) - epoch_us(failure.called_at) BETWEEN 0 AND 600000000
WHERE failure.attempt = 1 AND failure.error_kind IS NOT NULL
