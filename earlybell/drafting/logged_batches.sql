WITH attempts AS (
    SELECT DISTINCT * FROM model_calls
), paired AS (
    SELECT asked.batch_id, asked.campus_id, asked.called_at, asked.student_ids, asked.error_kind AS first_error,
           reply.input_tokens, reply.output_tokens,
           reply.error_kind IS NULL AND (reply.attempt = 2 OR reply.stop_reason IS DISTINCT FROM 'max_tokens') AS came,
           CASE WHEN json_valid(reply.content) THEN reply.content END AS blocks
    FROM attempts asked
    LEFT JOIN attempts reply
        ON reply.batch_id = asked.batch_id AND reply.attempt = CASE WHEN asked.error_kind IS NULL THEN 1 ELSE 2 END
    WHERE asked.attempt = 1
), listed AS (
    SELECT *, [
        json_extract(block, '$.input.students') FOR block IN json_extract(blocks, '$[*]')
        IF json_extract_string(block, '$.type') = 'tool_use'
    ][1] AS student_list
    FROM paired
), parsed AS (
    SELECT *, coalesce(came AND json_type(student_list) = 'ARRAY', false) AS counted, [
        {
            student_id: json_extract_string(item, '$.student_id'),
            summary: json_extract_string(item, '$.facilitator_summary'),
            message: json_extract_string(item, '$.whatsapp_message')
        } FOR item IN json_extract(student_list, '$[*]')
    ] AS items
    FROM listed
)
SELECT batch_id, campus_id, called_at, student_ids, items, counted, input_tokens, output_tokens,
       CASE WHEN counted AND len([1 FOR item IN items IF item.student_id || item.summary || item.message IS NULL]) = 0
            THEN 'ok'
            WHEN first_error IS NULL THEN 'malformed_response'
            WHEN first_error IN ('timeout', 'rate_limit') THEN first_error
            ELSE 'max_retries_exceeded' END AS outcome
FROM parsed
