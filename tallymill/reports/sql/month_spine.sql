-- uses: posted
SELECT date_trunc('year', day_one)::DATE AS date_year, day_one::DATE AS period_first_day,
    last_day(day_one) AS period_last_day, (row_number() OVER (ORDER BY day_one))::INTEGER AS period_index
FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS day_one FROM posted)
