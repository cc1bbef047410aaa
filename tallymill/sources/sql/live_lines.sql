-- Live journal lines under their staged names, with exact amounts.
SELECT *,
    coalesce(debit_amount, 0) - coalesce(credit_amount, 0) AS net_amount,
    coalesce(ledger_debit_amount, 0) - coalesce(ledger_credit_amount, 0) AS ledger_net_amount
FROM (
    SELECT * EXCLUDE ("index", memo, _deleted, _synced) REPLACE (
            try_cast(debit_amount::TEXT AS DECIMAL(19, 4)) AS debit_amount,
            try_cast(credit_amount::TEXT AS DECIMAL(19, 4)) AS credit_amount,
            try_cast(ledger_debit_amount::TEXT AS DECIMAL(19, 4)) AS ledger_debit_amount,
            try_cast(ledger_credit_amount::TEXT AS DECIMAL(19, 4)) AS ledger_credit_amount),
        "index" AS journal_entry_line_index,
        memo AS journal_entry_line_memo,
        _synced AS synced_at
    FROM journal_entry_line
    WHERE _deleted IS NOT TRUE)
