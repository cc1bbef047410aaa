-- uses: live_headers
SELECT * REPLACE (
    total_ledger_debits::DOUBLE AS total_ledger_debits,
    total_ledger_credits::DOUBLE AS total_ledger_credits)
FROM live_headers
