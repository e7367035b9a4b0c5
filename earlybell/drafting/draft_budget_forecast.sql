-- uses: scored_students, call_outcomes, logged_batches
WITH past AS (
    SELECT coalesce(sum(o.input_tokens + o.output_tokens) / nullif(sum(len(b.student_ids)), 0), 106) AS rate
    FROM call_outcomes o JOIN logged_batches b USING (batch_id)
    WHERE o.outcome = 'ok'
)
SELECT campus_id, count(*) FILTER (is_at_risk) AS at_risk, (at_risk + 9) // 10 AS calls_per_run,
       at_risk * any_value(rate) AS tokens_per_run, tokens_per_run * 30 * 6 / 1e6 AS monthly_cost_usd
FROM scored_students, past
GROUP BY campus_id
