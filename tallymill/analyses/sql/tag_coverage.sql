-- uses: posted, journal_line_tags, plan_line_values
WITH line_values AS (
    SELECT source_relation, 'actual' AS side, line_number, lower(worktag_type) AS tag_type, worktag_value
    FROM (SELECT *, row_number() OVER () AS line_number FROM posted)
    LEFT JOIN journal_line_tags USING (source_relation, journal_entry_id, journal_entry_line_index)
    UNION ALL
    SELECT source_relation, 'budget', line_number, lower(worktag_type), worktag_value FROM plan_line_values
)
SELECT source_relation, side, tag_type, total_lines, count(*) AS tagged_lines,
    count(*) FILTER (value_count > 1) AS multi_valued_lines, count(*) / total_lines AS coverage
FROM (SELECT * EXCLUDE (worktag_value), count(DISTINCT worktag_value) AS value_count FROM line_values GROUP BY ALL)
JOIN (SELECT source_relation, side, count(DISTINCT line_number) AS total_lines FROM line_values GROUP BY ALL)
    USING (source_relation, side)
WHERE tag_type IS NOT NULL AND value_count > 0
GROUP BY source_relation, side, tag_type, total_lines
