-- Each live plan line, numbered, once for every tag that its own list names, or once without.
-- uses: live_plan_lines, all_tags
SELECT *
FROM (
    SELECT *, unnest(if(len(worktag_ids) > 0, worktag_ids, [NULL])) AS worktag_id
    FROM (SELECT *, row_number() OVER () AS line_number FROM live_plan_lines))
LEFT JOIN all_tags USING (source_relation, worktag_id)
