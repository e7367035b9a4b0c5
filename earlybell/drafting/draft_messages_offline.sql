-- uses: scored_students
WITH texts AS (
    SELECT risk_level, text_name, pattern
    FROM message_templates UNPIVOT INCLUDE NULLS (pattern FOR text_name IN (facilitator_summary, whatsapp_message))
), filled AS (
    SELECT student_id, text_name,
           pattern.replace('{trend_direction}', trend_direction)
                  .replace('{recommended_action}', recommended_action)
                  .replace('{risk_score}', regexp_replace(printf('%.2f', risk_score), '0$', ''))
                  .replace('{attendance_rate:.0%}', printf('%.0f%%', attendance_rate * 100))
                  .replace('{avg_practice_questions:.1f}', printf('%.1f', avg_practice_questions))
                  .replace('{days_since_last_note:.0f}', printf('%.0f', days_since_last_note))
                  .replace('{student_id}', student_id) AS draft
    FROM scored_students JOIN texts USING (risk_level)
    WHERE is_at_risk
)
SELECT student_id, risk_level,
       max(draft) FILTER (text_name = 'facilitator_summary') AS facilitator_summary,
       max(draft) FILTER (text_name = 'whatsapp_message') AS whatsapp_message,
       CASE WHEN count(text_name) > 0 THEN 'template' END AS generated_by,
       CASE WHEN count(text_name) > 0 THEN 'llm_disabled' END AS llm_error_reason
FROM scored_students LEFT JOIN filled USING (student_id)
GROUP BY student_id, risk_level
