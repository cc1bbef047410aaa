-- The raw journal line synced last for each line key, deleted or not.
SELECT DISTINCT *
FROM journal_entry_line
QUALIFY _synced = max(_synced) OVER (PARTITION BY source_relation, journal_entry_id, "index")
