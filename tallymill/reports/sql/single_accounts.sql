-- The live accounts whose code is defined exactly once.
SELECT * FROM ledger_account
WHERE _deleted IS NOT TRUE
QUALIFY count(*) OVER (PARTITION BY source_relation, id) = 1
