-- uses: scored_students, merge_model_drafts
-- The values in each student's dashboard record.
SELECT student_id, student_name, campus_id, risk_score, risk_level,
       attendance_rate, avg_practice_questions, trend_direction, days_since_last_note,
       facilitator_summary, whatsapp_message, generated_by,
       attendance_component, practice_component, trend_component, notes_component
FROM scored_students JOIN merge_model_drafts USING (student_id, risk_level)
