-- uses: posted
SELECT source_relation, journal_entry_id, journal_entry_line_index, currency_id, ledger_currency_id,
    currency_rate, COLUMNS('(debit|credit)_amount$')::DOUBLE,
    if(gaps[1] < 1e-6, 0, gaps[1]) AS debit_difference,
    if(gaps[2] < 1e-6, 0, gaps[2]) AS credit_difference
FROM (
    SELECT *,
        [coalesce(ledger_debit_amount, 0), coalesce(ledger_credit_amount, 0)]::DOUBLE[] AS booked,
        [coalesce(debit_amount, 0), coalesce(credit_amount, 0)]::DOUBLE[] AS original,
        [abs(booked[1] - original[1] * currency_rate), abs(booked[2] - original[2] * currency_rate)] AS gaps
    FROM posted
    WHERE isfinite(currency_rate) AND currency_rate <> 0)
WHERE original <> [0, 0]
    AND list_bool_or([gaps[side] > 1000 OR gaps[side] > greatest(0.01, 0.05 * abs(booked[side])) FOR side IN [1, 2]])
