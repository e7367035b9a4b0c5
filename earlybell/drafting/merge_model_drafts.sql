-- uses: draft_messages_offline, logged_batches, accepted_items
WITH latest AS (
    SELECT * FROM (SELECT unnest(student_ids) AS student_id, batch_id, called_at, outcome FROM logged_batches)
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY called_at DESC, batch_id DESC) = 1
), answers AS (
    SELECT * FROM accepted_items
    WHERE student_id IN (SELECT student_id FROM draft_messages_offline WHERE risk_level IN ('CRITICAL', 'HIGH'))
    QUALIFY item_no = max(item_no) OVER (PARTITION BY batch_id, student_id)
)
SELECT student_id, risk_level,
       CASE WHEN outcome = 'ok' THEN summary ELSE facilitator_summary END AS facilitator_summary,
       CASE WHEN outcome = 'ok' THEN message ELSE whatsapp_message END AS whatsapp_message,
       CASE WHEN item_no IS NOT NULL THEN 'llm' WHEN outcome = 'ok' THEN NULL ELSE generated_by END AS generated_by,
       CASE WHEN offline.generated_by IS NOT NULL
            THEN nullif(coalesce(outcome, llm_error_reason), 'ok') END AS llm_error_reason
FROM draft_messages_offline offline
LEFT JOIN latest USING (student_id)
LEFT JOIN answers USING (batch_id, student_id)
