-- The ledger is looked up at every moment at which a line or its header was synced.
WITH lines AS (
    SELECT DISTINCT source_relation, journal_entry_id, "index", _synced, _deleted, ledger_account_code, currency_id,
        coalesce(try_cast(COLUMNS('(debit|credit)_amount$')::TEXT AS DECIMAL(19, 4)), 0)
    FROM journal_entry_line
), moments AS (
    SELECT source_relation, journal_entry_id, "index", _synced AS moment FROM lines
    UNION
    SELECT l.source_relation, journal_entry_id, "index", h._synced
    FROM lines l JOIN journal_entry h ON h.source_relation = l.source_relation AND h.id = l.journal_entry_id
), states AS (
    SELECT m.*,
        CASE WHEN l._synced IS NOT NULL AND l._deleted IS NOT TRUE AND h._deleted IS NOT TRUE
            AND h.journal_entry_status = 'POSTED'
        THEN {'accounting_date': h.accounting_date, 'company_id': h.company_id, 'ledger_id': h.ledger_id,
            'ledger_account_code': l.ledger_account_code, 'currency_id': l.currency_id,
            'ledger_currency_id': o.currency_id, 'net_amount': l.debit_amount - l.credit_amount,
            'ledger_net_amount': l.ledger_debit_amount - l.ledger_credit_amount} END AS state
    FROM moments m
    LEFT JOIN lines l ON l.source_relation = m.source_relation AND l.journal_entry_id = m.journal_entry_id
        AND l."index" IS NOT DISTINCT FROM m."index" AND l._synced <= m.moment
    LEFT JOIN journal_entry h ON h.source_relation = m.source_relation AND h.id = m.journal_entry_id
        AND h._synced <= m.moment
    LEFT JOIN ledger g ON g.source_relation = m.source_relation AND g.id = h.ledger_id AND g._deleted IS NOT TRUE
    LEFT JOIN company o ON o.source_relation = m.source_relation AND o.id = g.company_id AND o._deleted IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY m.source_relation, m.journal_entry_id, m."index", m.moment
        ORDER BY l._synced DESC, h._synced DESC) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY source_relation, journal_entry_id, "index" ORDER BY moment)
)
SELECT * NOT LIKE '%_amount', COLUMNS('_amount$')::DOUBLE
FROM (
    SELECT source_relation, journal_entry_id, "index" AS journal_entry_line_index, moment AS valid_from,
        lead(moment) OVER (PARTITION BY source_relation, journal_entry_id, "index" ORDER BY moment) AS valid_to,
        state.*
    FROM changes
    QUALIFY state IS NOT NULL)
