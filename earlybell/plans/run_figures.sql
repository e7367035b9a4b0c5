-- uses: score_students, quality_events, call_outcomes
-- The counts in the run log.
SELECT *
FROM (
    SELECT count(*) AS students_processed,
           count(*) FILTER (risk_level = 'CRITICAL') AS critical_count,
           count(*) FILTER (risk_level = 'HIGH') AS high_count,
           count(*) FILTER (risk_level = 'MEDIUM') AS medium_count,
           count(*) FILTER (risk_level = 'LOW') AS low_count
    FROM score_students
), (
    SELECT count(*) AS data_quality_warnings, count(*) FILTER (event_type = 'duplicate_id') AS duplicate_ids
    FROM quality_events
), (
    SELECT coalesce(sum(api_calls), 0)::BIGINT AS api_calls_made,
           coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
           coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
           coalesce(sum(input_tokens + output_tokens), 0)::BIGINT AS total_tokens,
           coalesce(sum(fallbacks), 0)::BIGINT AS fallbacks_triggered
    FROM call_outcomes
)
