-- The bills from suppliers and the payments to them.
-- uses: posted_tagged
SELECT *, supplier AS party, greatest(-ledger_net_amount, 0) AS bill, greatest(ledger_net_amount, 0) AS payment
FROM posted_tagged
WHERE ledger_account_code = '20110'
