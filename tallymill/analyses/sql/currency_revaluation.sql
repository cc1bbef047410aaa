-- uses: posted, implied_exchange_rates
SELECT *, round((foreign_balance * closing_rate - booked_balance)::TEXT::DECIMAL(38, 16), 4)::DOUBLE AS adjustment
FROM (
    SELECT source_relation, company_id, ledger_account_code, ledger_currency_id, currency_id,
        sum(net_amount)::DOUBLE AS foreign_balance, sum(ledger_net_amount)::DOUBLE AS booked_balance
    FROM posted
    WHERE accounting_date <= DATE '2025-12-31' AND account_class IN ('asset', 'liability')
        AND currency_id <> ledger_currency_id
    GROUP BY ALL)
LEFT JOIN (
    SELECT DISTINCT ON (source_relation, currency_id, ledger_currency_id)
        source_relation, currency_id, ledger_currency_id, accounting_date AS rate_date, implied_rate AS closing_rate
    FROM implied_exchange_rates
    WHERE accounting_date <= DATE '2025-12-31'
    ORDER BY accounting_date DESC
) USING (source_relation, currency_id, ledger_currency_id)
