-- uses: posted
WITH pairs AS (
    SELECT DISTINCT source_relation, journal_entry_id AS reversal_entry_id, unnest(['cancel', 'functional']) AS kind,
        unnest([cancel_reverses_journal_entry_id, functional_reverses_journal_entry_id]) AS original_entry_id
    FROM posted
), accounts AS (
    SELECT source_relation, reversal_entry_id, kind, original_entry_id, ledger_account_code,
        min(accounting_date) FILTER (is_reversal) AS reversal_date,
        min(accounting_date) FILTER (NOT is_reversal) AS original_date,
        sum(coalesce(ledger_debit_amount, 0)) FILTER (is_reversal) AS reversal_debits,
        sum(coalesce(ledger_debit_amount, 0)) FILTER (NOT is_reversal) AS original_debits,
        sum(ledger_net_amount) AS net
    FROM (
        SELECT *, unnest([true, false]) AS is_reversal,
            unnest([reversal_entry_id, original_entry_id]) AS journal_entry_id
        FROM pairs
        WHERE original_entry_id IS NOT NULL)
    JOIN posted USING (source_relation, journal_entry_id)
    GROUP BY ALL
)
SELECT source_relation, reversal_entry_id, kind, original_entry_id,
    min(reversal_date) AS reversal_date, min(original_date) AS original_date,
    sum(reversal_debits)::DOUBLE AS reversal_debits, sum(original_debits)::DOUBLE AS original_debits,
    if(count(original_debits) > 0, max(abs(net)) <= 0.01, NULL) AS fully_offset
FROM accounts
GROUP BY ALL
