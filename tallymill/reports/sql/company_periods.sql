-- The fiscal periods that each company's postings can fall in.
SELECT c.source_relation, c.id AS company_id, p.fiscal_schedule_id, c.fiscal_schedule_code,
    p.fiscal_year_name, y.fiscal_year_start_date, y.fiscal_year_end_date, p.fiscal_posting_interval_id,
    p.fiscal_posting_interval_code AS fiscal_month_name,
    p.fiscal_period_start_date AS fiscal_month_start_date,
    p.fiscal_period_end_date AS fiscal_month_end_date
FROM fiscal_period p
JOIN fiscal_year y USING (source_relation, fiscal_schedule_id, fiscal_year_name)
JOIN company c USING (source_relation)
WHERE p._deleted IS NOT TRUE AND y._deleted IS NOT TRUE AND c._deleted IS NOT TRUE
    AND EXISTS (
        FROM fiscal_year listed
        WHERE listed._deleted IS NOT TRUE AND listed.source_relation = c.source_relation
            AND listed.fiscal_schedule_code = c.fiscal_schedule_code
            AND listed.fiscal_schedule_id = p.fiscal_schedule_id)
