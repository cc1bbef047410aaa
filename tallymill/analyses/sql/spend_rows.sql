-- The posted rows that count as spend, with their tag cells.
-- uses: posted_tagged
SELECT * FROM posted_tagged WHERE account_class = 'expense' AND exclude_from_spend_report IS NOT TRUE
