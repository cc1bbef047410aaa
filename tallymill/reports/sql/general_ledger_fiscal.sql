-- uses: posted_fiscal
SELECT * NOT LIKE '%_amount', COLUMNS('_amount$')::DOUBLE
FROM (SELECT * EXCLUDE (account_class, month) FROM posted_fiscal)
