-- uses: line_cells
SELECT * EXCLUDE (project, supplier, customer)
FROM line_cells
WHERE journal_entry_line_index IS NOT NULL AND coalesce(
    organization_reference_id, cost_center_reference_id, region_reference_id,
    spend_category_id, revenue_category_id, campaign) IS NOT NULL
