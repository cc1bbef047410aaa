-- uses: posted
SELECT source_relation, nullif(COLUMNS('^(company|ledger_account|ledger_currency)_id$'), ''),
    max(accounting_date) FILTER (month < DATE '2025-06-01') AS last_posting_date,
    coalesce(sum(ledger_net_amount) FILTER (month < DATE '2025-06-01'), 0)::DOUBLE AS carried_balance
FROM posted
GROUP BY ALL
HAVING count(*) FILTER (month = DATE '2025-06-01') = 0
