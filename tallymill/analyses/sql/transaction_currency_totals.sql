-- uses: posted
SELECT source_relation, company_id, ledger_account_code, currency_id, month, count(*) AS line_count,
    coalesce(sum(debit_amount), 0)::DOUBLE AS debit_total, coalesce(sum(credit_amount), 0)::DOUBLE AS credit_total,
    sum(net_amount)::DOUBLE AS net_total
FROM posted
GROUP BY ALL
