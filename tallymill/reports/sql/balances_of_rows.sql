-- Exact monthly balances of whatever ledger the using file calls ledger_rows.
WITH keyed AS (
    SELECT *, date_trunc('month', accounting_date)::DATE AS posted_in, {
        'source_relation': source_relation,
        'company_id': nullif(company_id, ''),
        'ledger_account_id': nullif(ledger_account_id, ''),
        'ledger_currency_id': nullif(ledger_currency_id, '')} AS series
    FROM ledger_rows
), grid AS (
    SELECT series,
        if(count(DISTINCT [company_name]) = 1, max(company_name), NULL) AS company_name,
        if(count(DISTINCT [ledger_account_code]) = 1, max(ledger_account_code), NULL) AS ledger_account_code,
        if(count(DISTINCT [ledger_account_name]) = 1, max(ledger_account_name), NULL) AS ledger_account_name,
        if(count(DISTINCT [ledger_account_type]) = 1, max(ledger_account_type), NULL) AS ledger_account_type,
        unnest((SELECT generate_series(min(posted_in), max(posted_in), INTERVAL 1 MONTH) FROM keyed))::DATE
            AS period_first_day
    FROM keyed
    GROUP BY series
), summed AS (
    SELECT g.*,
        coalesce(sum(k.ledger_net_amount) FILTER (k.posted_in = g.period_first_day), 0) AS period_net_change,
        coalesce(sum(k.ledger_net_amount) FILTER (k.posted_in < g.period_first_day), 0) AS period_beginning_balance,
        coalesce(sum(k.ledger_net_amount) FILTER (k.posted_in <= g.period_first_day), 0) AS period_ending_balance
    FROM grid g
    JOIN keyed k ON k.series IS NOT DISTINCT FROM g.series
    GROUP BY ALL
)
SELECT series.*, * EXCLUDE (series),
    date_trunc('year', period_first_day)::DATE AS date_year,
    last_day(period_first_day) AS period_last_day
FROM summed
