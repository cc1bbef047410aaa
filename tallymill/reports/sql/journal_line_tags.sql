-- uses: all_tags
SELECT k.journal_entry_id, k.journal_entry_line_index, t.*
FROM journal_entry_line_worktag k
JOIN all_tags t ON t.source_relation = k.source_relation AND t.worktag_id = k.worktag_id
WHERE k._deleted IS NOT TRUE
