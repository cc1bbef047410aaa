-- uses: posted
SELECT source_relation, company_a, company_b, currency_id, month,
    sum(if(company_id = company_a, net_amount, 0))::DOUBLE AS booked_by_a,
    sum(if(company_id = company_b, net_amount, 0))::DOUBLE AS booked_by_b,
    sum(net_amount)::DOUBLE AS difference, abs(sum(net_amount)) <= 0.01 AS is_matched
FROM (
    SELECT *, least(company_id, line_company_id) AS company_a, greatest(company_id, line_company_id) AS company_b
    FROM posted)
WHERE company_a <> '' AND company_id <> line_company_id
GROUP BY ALL
