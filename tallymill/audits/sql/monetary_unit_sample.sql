-- uses: posted_current
SELECT source_relation, journal_entry_id, journal_entry_line_index, ledger_currency_id, accounting_date,
    amount::DOUBLE AS ledger_net_amount, reached::DOUBLE AS cumulative_amount, whole::DOUBLE AS population_total,
    len([k FOR k IN range(1, 101)
        IF whole * (2 * k - 1) > 200 * (reached - amount) AND whole * (2 * k - 1) <= 200 * reached])::INTEGER AS hits
FROM (
    SELECT *, ledger_net_amount AS amount,
        sum(ledger_net_amount) OVER (PARTITION BY source_relation, ledger_currency_id) AS whole,
        sum(ledger_net_amount) OVER (
            PARTITION BY source_relation, ledger_currency_id
            ORDER BY accounting_date NULLS LAST, journal_entry_id, journal_entry_line_index NULLS LAST) AS reached
    FROM posted_current
    WHERE ledger_net_amount > 0)
WHERE hits > 0
