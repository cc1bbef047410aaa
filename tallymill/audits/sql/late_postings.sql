-- uses: current_headers
SELECT source_relation, company_id, date_trunc('month', accounting_date)::DATE AS month,
    count(*) AS entry_count,
    count(*) FILTER (created_on > last_day(accounting_date) + 5) AS late_entries,
    median(created_on - accounting_date) AS median_lag_days,
    max(created_on - accounting_date)::INTEGER AS max_lag_days
FROM (SELECT *, make_timestamp(epoch_us(created_at))::DATE AS created_on FROM current_headers)
WHERE journal_entry_status = 'POSTED' AND accounting_date IS NOT NULL AND created_on IS NOT NULL
GROUP BY ALL
