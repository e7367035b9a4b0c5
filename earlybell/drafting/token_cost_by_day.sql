-- uses: call_outcomes
SELECT *, sum(cost_usd) OVER (PARTITION BY year(call_date), month(call_date) ORDER BY call_date) AS month_to_date_usd,
       month_to_date_usd / 200 AS budget_share
FROM (
    SELECT make_timestamp(epoch_us(called_at))::DATE AS call_date, count(*) AS batches,
           sum(api_calls)::BIGINT AS api_calls, sum(fallbacks)::BIGINT AS fallbacks,
           sum(input_tokens)::BIGINT AS input_tokens, sum(output_tokens)::BIGINT AS output_tokens,
           sum(3 * input_tokens + 15 * output_tokens) / 1e6 AS cost_usd
    FROM call_outcomes
    GROUP BY call_date
)
