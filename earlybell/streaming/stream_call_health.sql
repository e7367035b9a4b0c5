SELECT to_timestamp(floor(epoch(called_at) / 3600) * 3600) AS hour_start, count(*) AS attempts,
       count(*) FILTER (error_kind = 'timeout') AS timeouts,
       count(*) FILTER (error_kind = 'rate_limit') AS rate_limits,
       count(error_kind) - timeouts - rate_limits AS other_errors,
       count(*) FILTER (stop_reason = 'max_tokens') AS truncated,
       count(error_kind) > attempts / 2 AS outage
FROM (SELECT DISTINCT * FROM model_calls)
GROUP BY hour_start
