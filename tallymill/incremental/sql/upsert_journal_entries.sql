SELECT DISTINCT source_relation, id AS journal_entry_id, journal_entry_status, accounting_date, company_id,
    try_cast(COLUMNS('^total_ledger_')::TEXT AS DECIMAL(19, 4))::DOUBLE, _deleted IS TRUE AS is_deleted,
    min(_synced) OVER entry AS first_synced, _synced AS last_synced
FROM journal_entry
WINDOW entry AS (PARTITION BY source_relation, id)
QUALIFY _synced = max(_synced) OVER entry
