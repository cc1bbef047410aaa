-- The monthly balances with exact amounts.
-- uses: posted as ledger_rows, balances_of_rows
SELECT * FROM balances_of_rows
