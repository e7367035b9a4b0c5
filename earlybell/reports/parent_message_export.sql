-- uses: scored_students, merge_model_drafts
SELECT student_id, student_name, parent_phone, facilitator_email, campus_id, risk_level,
       nullif(whatsapp_message, '') AS whatsapp_message, generated_by
FROM scored_students JOIN merge_model_drafts USING (student_id, risk_level)
WHERE is_at_risk
