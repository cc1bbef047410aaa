-- Where the balances that the using file calls stored_balances disagree with its detail_rows.
SELECT coalesce(d.source_relation, r.source_relation) AS source_relation,
    coalesce(d.company_id, r.company_id) AS company_id,
    coalesce(d.ledger_account_id, r.ledger_account_id) AS ledger_account_id,
    coalesce(d.ledger_currency_id, r.ledger_currency_id) AS ledger_currency_id,
    coalesce(d.month, r.period_first_day) AS period_first_day,
    d.net::DOUBLE AS detail_net_change,
    r.period_net_change::DOUBLE AS period_net_change,
    CASE
        WHEN r.source_relation IS NULL THEN 'month has detail but is missing from the rollup'
        WHEN abs(d.net - r.period_net_change) > 0.01 THEN 'rollup does not match the detail sum'
        WHEN d.net IS NULL AND r.period_net_change <> 0 THEN 'month in rollup with no detail and a non-zero net change'
    END AS failure_reason
FROM (
    SELECT source_relation, nullif(COLUMNS('^(company|ledger_account|ledger_currency)_id$'), ''), month,
        sum(ledger_net_amount) AS net
    FROM detail_rows GROUP BY ALL
) d
FULL JOIN stored_balances r ON r.period_first_day = d.month
    AND (r.source_relation, r.company_id, r.ledger_account_id, r.ledger_currency_id)
        IS NOT DISTINCT FROM (d.source_relation, d.company_id, d.ledger_account_id, d.ledger_currency_id)
WHERE failure_reason IS NOT NULL
