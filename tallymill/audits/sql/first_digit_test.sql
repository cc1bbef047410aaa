-- uses: posted
SELECT *, avg(abs(observed_share - expected_share))
    OVER (PARTITION BY source_relation, company_id, journal_source_id) AS mean_deviation
FROM (
    SELECT source_relation, company_id, journal_source_id, digit,
        count(*) FILTER (regexp_extract(net_amount::TEXT, '[1-9]') = digit::TEXT) AS line_count,
        line_count / count(*) AS observed_share,
        log10(1 + 1 / digit) AS expected_share
    FROM (SELECT *, unnest(range(1, 10))::INTEGER AS digit FROM posted WHERE net_amount <> 0)
    GROUP BY source_relation, company_id, journal_source_id, digit)
