-- uses: spend_rows
SELECT source_relation, ledger_currency_id, year(accounting_date)::INTEGER AS year,
    grouping(company_id, cost_center_reference_id, spend_category_id)::INTEGER AS level,
    company_id, cost_center_reference_id AS cost_center, spend_category_id AS spend_category,
    count(*) AS line_count, count(DISTINCT journal_entry_id) AS entry_count, sum(ledger_net_amount)::DOUBLE AS spend
FROM spend_rows
WHERE accounting_date IS NOT NULL
GROUP BY source_relation, ledger_currency_id, year, CUBE (company_id, cost_center_reference_id, spend_category_id)
