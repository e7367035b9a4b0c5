-- uses: scored_students
SELECT *, coalesce(nullif(lower(trim(facilitator_email, ' ')), ''), 'unassigned') AS facilitator FROM scored_students
