-- uses: table_keys
SELECT table_name, source_relation, parts[1] AS key_1, parts[2] AS key_2, parts[3] AS key_3, parts[4] AS key_4,
    count(*) AS row_count
FROM table_keys
GROUP BY ALL
HAVING count(*) > 1
