-- uses: posted
SELECT source_relation, company_id, fiscal_year_name, ledger_currency_id,
    count(*) AS line_count, count(DISTINCT journal_entry_id) AS entry_count,
    coalesce(sum(ledger_debit_amount), 0)::DOUBLE AS debit_total,
    coalesce(sum(ledger_credit_amount), 0)::DOUBLE AS credit_total,
    sum(length(concat(journal_entry_memo, journal_entry_line_memo)))::BIGINT AS memo_characters
FROM (
    SELECT *, (
        SELECT min(y.fiscal_year_name)
        FROM company c JOIN fiscal_year y USING (source_relation, fiscal_schedule_code)
        WHERE c.source_relation = l.source_relation AND c.id = l.company_id
            AND c._deleted IS NOT TRUE AND y._deleted IS NOT TRUE
            AND l.accounting_date BETWEEN y.fiscal_year_start_date AND y.fiscal_year_end_date) AS fiscal_year_name
    FROM posted l)
GROUP BY ALL
