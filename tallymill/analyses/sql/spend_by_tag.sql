-- uses: spend_rows
SELECT source_relation, ledger_currency_id, tag_type, tag_cell, count(*) AS line_count,
    sum(ledger_net_amount)::DOUBLE AS spend,
    sum(ledger_net_amount)::DOUBLE / nullif(any_value(all_spend), 0)::DOUBLE AS share
FROM (
    SELECT *, sum(ledger_net_amount) OVER (PARTITION BY source_relation, ledger_currency_id) AS all_spend,
        unnest(['cost_center_reference_id', 'project_reference_id', 'campaign']) AS tag_type,
        unnest([cost_center_reference_id, project, campaign]) AS tag_cell
    FROM spend_rows)
GROUP BY ALL
