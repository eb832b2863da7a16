-- uses: bill_states
SELECT company_id, a.state AS from_state, b.state AS to_state, count(*) AS moves,
       moves / sum(moves) OVER (PARTITION BY company_id, a.state) AS rate
FROM bill_states a JOIN bill_states b USING (company_id, bill_id)
WHERE b.month_end = last_day(a.month_end + 1) AND a.state <> 'closed'
GROUP BY company_id, a.state, b.state
