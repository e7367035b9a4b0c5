-- uses: priority_list, draft_messages_offline
SELECT risk_level, student_id, student_name, campus_id, risk_score,
       attendance_rate, avg_practice_questions, trend_direction, days_since_last_note,
       coalesce(facilitator_summary, 'N/A') AS facilitator_summary, recommended_action
FROM priority_list JOIN draft_messages_offline USING (student_id, risk_level)
QUALIFY rank = min(rank) OVER (PARTITION BY risk_level)
