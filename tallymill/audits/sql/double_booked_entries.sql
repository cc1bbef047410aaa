-- uses: entry_contents
SELECT source_relation, journal_entry_id, company_id, external_reference_id, accounting_date,
    lag(journal_entry_id) OVER alike AS earlier_entry_id,
    (accounting_date - lag(accounting_date) OVER alike)::INTEGER AS days_apart,
    len(contents) AS line_count
FROM entry_contents
WHERE company_id IS NOT NULL AND external_reference_id IS NOT NULL
WINDOW alike AS (
    PARTITION BY source_relation, company_id, external_reference_id, contents
    ORDER BY accounting_date, journal_entry_id)
QUALIFY days_apart <= 14
