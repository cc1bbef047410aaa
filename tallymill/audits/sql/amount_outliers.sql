-- Sizes are counted in quarters of the fourth decimal, which keeps both medians whole numbers.
-- uses: posted
WITH sized AS (
    SELECT source_relation, journal_entry_id, journal_entry_line_index, ledger_account_code, ledger_currency_id,
        ledger_net_amount::DOUBLE AS ledger_net_amount, (abs(ledger_net_amount) * 40000)::HUGEINT AS size,
        [source_relation, ledger_account_code, ledger_currency_id] AS account
    FROM posted
    WHERE ledger_account_code IS NOT NULL AND ledger_currency_id IS NOT NULL AND ledger_net_amount <> 0
), middles AS (
    SELECT account, (quantile_disc(size, 0.5) - quantile_disc(-size, 0.5)) // 2 AS middle
    FROM sized GROUP BY account HAVING count(*) >= 20
), spreads AS (
    SELECT account, middle,
        (quantile_disc(abs(size - middle), 0.5) - quantile_disc(-abs(size - middle), 0.5)) // 2 AS spread
    FROM sized JOIN middles USING (account) GROUP BY account, middle
)
SELECT sized.* EXCLUDE (size, account), middle / 40000 AS median_size, spread / 40000 AS median_deviation,
    (size - middle) / spread AS score
FROM sized
JOIN spreads USING (account)
WHERE spread > 0 AND size - middle > 20 * spread
