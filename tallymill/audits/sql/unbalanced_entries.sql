-- uses: posted
SELECT source_relation, journal_entry_id, check_type, debits::DOUBLE AS debit_total,
    credits::DOUBLE AS credit_total, (debits - credits)::DOUBLE AS difference
FROM (
    SELECT source_relation, journal_entry_id, 'ledger currency' AS check_type,
        coalesce(sum(ledger_debit_amount), 0) AS debits, coalesce(sum(ledger_credit_amount), 0) AS credits
    FROM posted GROUP BY ALL
    UNION ALL
    SELECT source_relation, journal_entry_id, 'transaction currency',
        coalesce(sum(debit_amount), 0), coalesce(sum(credit_amount), 0)
    FROM posted GROUP BY ALL HAVING count(DISTINCT currency_id) <= 1)
WHERE abs(debits - credits) > 0.01
