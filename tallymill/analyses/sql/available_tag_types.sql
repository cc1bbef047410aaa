-- uses: all_tags, stage_journal_entry_line_worktag
SELECT source_relation, is_custom, worktag_type, count(DISTINCT worktag_id) AS tag_ids,
    any_value(value_count) AS tag_values, count(journal_entry_id) AS link_count
FROM (
    SELECT source_relation, is_custom, worktag_type, count(DISTINCT worktag_value) AS value_count,
        unnest(list(DISTINCT worktag_id)) AS worktag_id
    FROM all_tags
    GROUP BY source_relation, is_custom, worktag_type)
LEFT JOIN stage_journal_entry_line_worktag USING (source_relation, worktag_id)
GROUP BY ALL
