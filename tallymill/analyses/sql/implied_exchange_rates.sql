-- uses: posted
SELECT source_relation, currency_id, ledger_currency_id, accounting_date, count(*) AS line_count,
    sum(abs(ledger_net_amount))::DOUBLE / sum(abs(net_amount))::DOUBLE AS implied_rate,
    min(currency_rate) FILTER (currency_rate > 0 AND isfinite(currency_rate)) AS lowest_recorded_rate,
    max(currency_rate) FILTER (currency_rate > 0 AND isfinite(currency_rate)) AS highest_recorded_rate
FROM posted
WHERE accounting_date IS NOT NULL AND currency_id <> ledger_currency_id AND net_amount <> 0 AND ledger_net_amount <> 0
GROUP BY ALL
