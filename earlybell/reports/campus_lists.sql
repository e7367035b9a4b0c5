-- uses: priority_list, draft_messages_offline
SELECT p.* REPLACE (row_number() OVER (PARTITION BY campus_id ORDER BY p.rank) AS rank),
       facilitator_summary, whatsapp_message, generated_by
FROM priority_list p JOIN draft_messages_offline USING (student_id)
