SELECT source_relation, min(_synced) AS run_start, max(_synced) AS run_end, count(*) AS row_count,
    count(*) FILTER (_deleted) AS deleted_rows
FROM (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY source_relation ORDER BY _synced) AS run
    FROM (
        SELECT source_relation, _synced, _deleted,
            epoch_us(_synced) - epoch_us(lag(_synced) OVER (PARTITION BY source_relation ORDER BY _synced)) AS pause
        FROM journal_entry_line))
GROUP BY source_relation, run
