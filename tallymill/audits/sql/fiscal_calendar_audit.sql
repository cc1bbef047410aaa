-- uses: numbered_periods, stage_business_plan_detail
SELECT 'two fiscal periods of the same schedule overlap' AS failure_reason, source_relation, fiscal_schedule_id,
    a.fiscal_year_name, a.fiscal_posting_interval_id,
    b.fiscal_year_name || ' / ' || b.fiscal_posting_interval_id AS conflicting_key
FROM numbered_periods a
JOIN numbered_periods b USING (source_relation, fiscal_schedule_id)
WHERE [a.fiscal_year_name, a.fiscal_posting_interval_id] < [b.fiscal_year_name, b.fiscal_posting_interval_id]
    AND a.fiscal_month_start_date <= b.fiscal_month_end_date AND b.fiscal_month_start_date <= a.fiscal_month_end_date
UNION ALL
SELECT 'a business plan dates against a schedule its company does not report on', d.source_relation,
    p.fiscal_schedule_id, p.fiscal_year_name, p.fiscal_posting_interval_id, d.business_plan_detail_id
FROM stage_business_plan_detail d
JOIN numbered_periods p ON p.source_relation = d.source_relation
    AND p.fiscal_posting_interval_id = d.fiscal_time_interval_id AND p.year_number = d.plan_year
JOIN company c ON c.source_relation = d.source_relation AND c.id = d.company_id AND c._deleted IS NOT TRUE
JOIN (
    SELECT DISTINCT source_relation, fiscal_schedule_code, fiscal_schedule_id
    FROM fiscal_year WHERE _deleted IS NOT TRUE
) own ON own.source_relation = d.source_relation AND own.fiscal_schedule_code = c.fiscal_schedule_code
WHERE own.fiscal_schedule_id <> p.fiscal_schedule_id
UNION ALL
SELECT 'the declared fiscal year number disagrees with the year its periods end in', source_relation,
    fiscal_schedule_id, fiscal_year_name, NULL, fiscal_year_name
FROM numbered_periods
GROUP BY source_relation, fiscal_schedule_id, fiscal_year_name, year_number
HAVING year_number <> year(max(fiscal_month_end_date))
