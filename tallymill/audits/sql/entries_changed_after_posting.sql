WITH versions AS (
    SELECT DISTINCT * EXCLUDE (id, creation_date, memo, _deleted) REPLACE (
            accounting_date::TEXT AS accounting_date,
            transaction_date::TEXT AS transaction_date,
            try_cast(total_ledger_debits::TEXT AS DECIMAL(19, 4))::TEXT AS total_ledger_debits,
            try_cast(total_ledger_credits::TEXT AS DECIMAL(19, 4))::TEXT AS total_ledger_credits),
        id AS journal_entry_id,
        creation_date::TIMESTAMP::TEXT AS created_at,
        memo AS journal_entry_memo,
        (_deleted IS TRUE)::TEXT AS is_deleted,
        min(_synced) FILTER (journal_entry_status = 'POSTED' AND _deleted IS NOT TRUE)
            OVER (PARTITION BY source_relation, id) AS posted_at
    FROM journal_entry
)
SELECT source_relation, journal_entry_id, posted_at, _synced AS changed_at, field,
    lag(new_value) OVER (PARTITION BY source_relation, journal_entry_id, field ORDER BY _synced) AS old_value,
    new_value
FROM versions
UNPIVOT INCLUDE NULLS (
    new_value FOR field IN (COLUMNS(* EXCLUDE (source_relation, journal_entry_id, posted_at, _synced))))
QUALIFY _synced > posted_at AND old_value IS DISTINCT FROM new_value
