-- uses: posted
WITH kinds AS (
    SELECT *, CASE
        WHEN ledger_account_code LIKE '101%' THEN 'cash'
        WHEN ledger_account_code LIKE '13%' THEN 'investing'
        WHEN left(ledger_account_code, 2) IN ('26', '30') THEN 'financing'
        ELSE 'operating' END AS kind
    FROM posted
    WHERE accounting_date IS NOT NULL
    QUALIFY bool_or(kind = 'cash')
        OVER (PARTITION BY source_relation, company_id, ledger_currency_id, month, journal_entry_id)
), months AS (
    SELECT source_relation, company_id, ledger_currency_id, month,
        sum(if(kind = 'operating', -ledger_net_amount, 0))::DOUBLE AS operating,
        sum(if(kind = 'investing', -ledger_net_amount, 0))::DOUBLE AS investing,
        sum(if(kind = 'financing', -ledger_net_amount, 0))::DOUBLE AS financing,
        sum(ledger_net_amount)::DOUBLE AS unexplained,
        sum(if(kind = 'cash', ledger_net_amount, 0)) AS net
    FROM kinds
    GROUP BY ALL
)
SELECT * EXCLUDE (net), net::DOUBLE AS net_cash_flow,
    (sum(net) OVER so_far - net)::DOUBLE AS opening_cash, (sum(net) OVER so_far)::DOUBLE AS closing_cash
FROM months
WINDOW so_far AS (PARTITION BY source_relation, company_id, ledger_currency_id ORDER BY month)
