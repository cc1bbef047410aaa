-- uses: posted
WITH nets AS (
    SELECT source_relation, journal_entry_id, ledger_currency_id, ledger_account_code, sum(ledger_net_amount) AS net
    FROM posted GROUP BY ALL
), debits AS (
    SELECT *, net / sum(net) OVER (PARTITION BY source_relation, journal_entry_id, ledger_currency_id) AS share
    FROM nets WHERE net > 0
)
SELECT source_relation, c.ledger_currency_id, c.ledger_account_code AS credit_account_code,
    d.ledger_account_code AS debit_account_code, count(*) AS entry_count, sum(-c.net::DOUBLE * d.share) AS amount
FROM nets c
JOIN debits d USING (source_relation, journal_entry_id)
WHERE c.net < 0 AND c.ledger_currency_id IS NOT DISTINCT FROM d.ledger_currency_id
GROUP BY ALL
