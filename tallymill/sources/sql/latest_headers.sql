-- The raw journal header synced last for each entry, deleted or not.
SELECT DISTINCT *
FROM journal_entry
QUALIFY _synced = max(_synced) OVER (PARTITION BY source_relation, id)
