-- Live journal headers under their staged names, with exact control totals.
SELECT * EXCLUDE (id, creation_date, memo, total_ledger_debits, total_ledger_credits, _deleted, _synced),
    id AS journal_entry_id,
    creation_date AS created_at,
    memo AS journal_entry_memo,
    try_cast(total_ledger_debits::TEXT AS DECIMAL(19, 4)) AS total_ledger_debits,
    try_cast(total_ledger_credits::TEXT AS DECIMAL(19, 4)) AS total_ledger_credits,
    _synced AS synced_at
FROM journal_entry
WHERE _deleted IS NOT TRUE
