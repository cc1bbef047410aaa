-- Live built-in and user-defined tags.
SELECT source_relation, id AS worktag_id, attribute AS worktag_type, value AS worktag_value, false AS is_custom
FROM worktag WHERE _deleted IS NOT TRUE
UNION ALL
SELECT source_relation, id, configuration_code, value, true FROM custom_worktag WHERE _deleted IS NOT TRUE
