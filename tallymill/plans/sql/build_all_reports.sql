-- uses: posted_fiscal as ledger_rows, balances_of_rows, paired_by_tag
SELECT report, source_relation, currency_id, count(*) AS row_count, sum(abs(amount))::DOUBLE AS control_total
FROM (
    SELECT 'general_ledger', source_relation, ledger_currency_id, ledger_net_amount FROM ledger_rows
    UNION ALL
    SELECT 'ledger_by_period', source_relation, ledger_currency_id, period_net_change FROM balances_of_rows
    UNION ALL
    SELECT 'budget_vs_actuals', source_relation, currency_id, actual_amount - budget_amount FROM paired_by_tag
) AS written (report, source_relation, currency_id, amount)
GROUP BY ALL
