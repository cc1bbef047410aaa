-- Every live fiscal period with its year's number and dates, declared or else derived.
WITH live AS (
    SELECT * FROM fiscal_period WHERE _deleted IS NOT TRUE
), spans AS (
    SELECT source_relation, fiscal_schedule_id, fiscal_year_name,
        min(fiscal_period_start_date) AS first_day, max(fiscal_period_end_date) AS final_day
    FROM live
    GROUP BY ALL
)
SELECT source_relation, fiscal_schedule_id, fiscal_year_name, fiscal_posting_interval_id, fiscal_schedule_code,
    fiscal_posting_interval_code AS fiscal_month_name,
    fiscal_period_start_date AS fiscal_month_start_date,
    fiscal_period_end_date AS fiscal_month_end_date,
    coalesce(fiscal_year_start_date, first_day) AS fiscal_year_start_date,
    coalesce(fiscal_year_end_date, final_day) AS fiscal_year_end_date,
    coalesce(try_cast(trunc(fiscal_year_number) AS INTEGER), year(final_day)) AS year_number
FROM live
JOIN spans USING (source_relation, fiscal_schedule_id, fiscal_year_name)
LEFT JOIN (FROM fiscal_year WHERE _deleted IS NOT TRUE) USING (source_relation, fiscal_schedule_id, fiscal_year_name)
