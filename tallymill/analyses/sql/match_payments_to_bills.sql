-- uses: posted_current
WITH items AS (
    SELECT {'source_relation': source_relation, 'company_id': company_id, 'ledger_currency_id': ledger_currency_id,
            'ledger_account_code': ledger_account_code, 'external_reference_id': external_reference_id} AS reference,
        journal_entry_id AS id, accounting_date AS day, abs(sum(ledger_net_amount)) AS size,
        (sum(ledger_net_amount) > 0) = (any_value(ledger_account_code) = '11110') AS is_bill
    FROM posted_current
    WHERE accounting_date IS NOT NULL AND ledger_account_code IN ('11110', '20110')
    GROUP BY ALL
    HAVING size > 0
), laid AS (
    SELECT *, sum(size) OVER (PARTITION BY reference, is_bill ORDER BY day, id) AS through FROM items
), settled AS (
    SELECT b.reference, b.id AS bill_entry_id, p.id AS payment_entry_id,
        least(b.through, p.through) - greatest(b.through - b.size, p.through - p.size) AS amount,
        (p.day - b.day)::INTEGER AS days_to_pay
    FROM laid b
    JOIN laid p ON p.reference IS NOT DISTINCT FROM b.reference
    WHERE b.is_bill AND NOT p.is_bill AND b.reference.external_reference_id <> '' AND amount > 0
), used AS (
    SELECT reference, unnest([bill_entry_id, payment_entry_id]) AS id, amount FROM settled
), left_over AS (
    SELECT i.reference, if(is_bill, i.id, NULL), if(is_bill, NULL, i.id),
        any_value(size) - coalesce(sum(amount), 0) AS rest, NULL
    FROM items i
    LEFT JOIN used u ON u.reference IS NOT DISTINCT FROM i.reference AND u.id = i.id
    GROUP BY ALL
    HAVING rest > 0
)
SELECT reference.*, bill_entry_id, payment_entry_id, amount::DOUBLE AS amount, days_to_pay
FROM (FROM settled UNION ALL FROM left_over)
