-- Settles, oldest first and line by line, whatever the using file calls open_items.
WITH settled AS (
    SELECT *, DATE '2025-12-31' - accounting_date AS age, least(bill, greatest(0,
        sum(bill) OVER (account ORDER BY accounting_date ROWS UNBOUNDED PRECEDING)
        - sum(payment) OVER account)) AS unpaid
    FROM open_items
    WHERE accounting_date <= DATE '2025-12-31'
    WINDOW account AS (PARTITION BY source_relation, company_id, ledger_currency_id, party)
)
SELECT source_relation, company_id, ledger_currency_id, party,
    sum(bill)::DOUBLE AS billed, sum(payment)::DOUBLE AS paid,
    sum(if(age <= 30, unpaid, 0))::DOUBLE AS open_0_30,
    sum(if(age BETWEEN 31 AND 60, unpaid, 0))::DOUBLE AS open_31_60,
    sum(if(age BETWEEN 61 AND 90, unpaid, 0))::DOUBLE AS open_61_90,
    sum(if(age > 90, unpaid, 0))::DOUBLE AS open_over_90,
    greatest(sum(payment - bill), 0)::DOUBLE AS overpaid
FROM settled
GROUP BY ALL
