-- uses: entry_contents
SELECT source_relation, first_entry_id, company_id, journal_source_id, len(booked) AS months_booked,
    unnest([m FOR m IN span IF NOT list_contains(booked, m)]) AS missing_month
FROM (
    SELECT source_relation, company_id, journal_source_id, contents,
        first(journal_entry_id ORDER BY accounting_date, journal_entry_id) AS first_entry_id,
        list(DISTINCT month) AS booked,
        generate_series(min(month), max(month), INTERVAL 1 MONTH)::DATE[] AS span
    FROM entry_contents
    WHERE moves_money
    GROUP BY ALL)
WHERE len(booked) >= 4 AND len(booked) > len(span) / 2
