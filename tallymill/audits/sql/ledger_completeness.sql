SELECT source_relation, currency_id,
    CASE
        WHEN _deleted THEN 'line deleted'
        WHEN headers IS NULL THEN 'no header'
        WHEN live = 0 THEN 'header deleted'
        WHEN posted = 0 THEN 'not posted'
        ELSE 'in ledger'
    END AS outcome,
    count(*) AS line_count,
    coalesce(sum(try_cast(debit_amount::TEXT AS DECIMAL(19, 4))), 0)::DOUBLE AS debit_total,
    coalesce(sum(try_cast(credit_amount::TEXT AS DECIMAL(19, 4))), 0)::DOUBLE AS credit_total,
    coalesce(sum(posted) FILTER (_deleted IS NOT TRUE), 0)::BIGINT AS ledger_rows
FROM journal_entry_line
LEFT JOIN (
    SELECT source_relation, id AS journal_entry_id, count(*) AS headers,
        count(*) FILTER (_deleted IS NOT TRUE) AS live,
        count(*) FILTER (_deleted IS NOT TRUE AND journal_entry_status = 'POSTED') AS posted
    FROM journal_entry GROUP BY ALL
) USING (source_relation, journal_entry_id)
GROUP BY ALL
