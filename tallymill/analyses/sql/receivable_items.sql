-- The bills to customers and the payments from them.
-- uses: posted_tagged
SELECT *, customer AS party, greatest(ledger_net_amount, 0) AS bill, greatest(-ledger_net_amount, 0) AS payment
FROM posted_tagged
WHERE ledger_account_code = '11110'
