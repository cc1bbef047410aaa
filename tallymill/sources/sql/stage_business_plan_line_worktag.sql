-- uses: live_plan_lines
SELECT source_relation, business_plan_detail_id, business_plan_detail_index,
    business_plan_entry_line_index, unnest(worktag_ids) AS worktag_id, synced_at
FROM live_plan_lines
