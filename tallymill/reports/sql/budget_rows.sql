-- The budget report without tags, with exact amounts.
-- uses: paired_without_tags as paired, labelled_pairs
SELECT * EXCLUDE (cost_center_reference_id, spend_category_id, revenue_category_id) FROM labelled_pairs
