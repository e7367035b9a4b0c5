-- uses: priority_list
SELECT rank, student_id, student_name, campus_id, risk_score, risk_level FROM priority_list WHERE rank <= 10
