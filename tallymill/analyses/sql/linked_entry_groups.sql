-- uses: current_headers
WITH RECURSIVE ties AS (
    SELECT source_relation, journal_entry_id AS a, unnest([
        cancel_reverses_journal_entry_id, cancel_reversed_by_journal_entry_id,
        functional_reverses_journal_entry_id, functional_reversed_by_journal_entry_id,
        if(company_id <> '' AND external_reference_id <> '',
            max(journal_entry_id) OVER (PARTITION BY source_relation, company_id, external_reference_id), NULL)]) AS b
    FROM current_headers
), edges AS (
    SELECT t.source_relation, unnest([a, b]) AS here, unnest([b, a]) AS there
    FROM ties t
    JOIN current_headers h ON h.source_relation = t.source_relation AND h.journal_entry_id = t.b
), reachable AS (
    SELECT source_relation, journal_entry_id, journal_entry_id AS origin FROM current_headers
    UNION
    SELECT r.source_relation, e.there, r.origin
    FROM reachable r
    JOIN edges e ON e.source_relation = r.source_relation AND e.here = r.journal_entry_id AND r.origin < e.there
)
SELECT *, count(*) OVER (PARTITION BY source_relation, group_id) AS group_size
FROM (SELECT source_relation, journal_entry_id, min(origin) AS group_id FROM reachable GROUP BY ALL)
