-- uses: raw_rows
SELECT table_name, source_relation,
    count(*) AS raw_rows,
    count(*) FILTER (_deleted) AS deleted_rows,
    count(*) FILTER (_deleted IS NOT TRUE) AS staged_rows,
    max(_synced) FILTER (_deleted IS NOT TRUE) AS last_synced
FROM raw_rows
GROUP BY ALL
