WITH links AS (
    SELECT DISTINCT source_relation, [journal_entry_id, journal_entry_line_index::TEXT] AS line, worktag_id
    FROM journal_entry_line_worktag
    WHERE _deleted IS NOT TRUE AND journal_entry_line_index IS NOT NULL AND worktag_id IS NOT NULL
)
SELECT source_relation, a.worktag_id AS worktag_id_a, b.worktag_id AS worktag_id_b, count(*) AS line_estimate
FROM links a
JOIN links b USING (source_relation, line)
JOIN (SELECT source_relation, count(DISTINCT line) AS lines FROM links GROUP BY ALL) USING (source_relation)
WHERE a.worktag_id < b.worktag_id
GROUP BY ALL
HAVING count(*) >= 0.005 * any_value(lines)
