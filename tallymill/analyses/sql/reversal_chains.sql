-- uses: current_headers
WITH RECURSIVE nodes AS (
    SELECT source_relation, journal_entry_id AS id,
        coalesce(cancel_reverses_journal_entry_id, functional_reverses_journal_entry_id) AS link
    FROM current_headers
), walks AS (
    SELECT source_relation, [id] AS visited, link AS reached FROM nodes WHERE link IS NOT NULL
    UNION ALL
    SELECT w.source_relation, list_append(w.visited, n.id), n.link
    FROM walks w
    JOIN nodes n ON n.source_relation = w.source_relation AND n.id = w.reached
    WHERE n.link IS NOT NULL AND NOT list_contains(w.visited, n.id)
)
SELECT w.source_relation, visited[1] AS journal_entry_id,
    if(n.link IS NULL, reached, NULL) AS root_entry_id,
    if(n.link IS NULL, len(visited), NULL)::INTEGER AS depth,
    CASE WHEN n.id IS NULL THEN 'missing' WHEN n.link IS NULL THEN 'original' ELSE 'cycle' END AS ending
FROM walks w
LEFT JOIN nodes n ON n.source_relation = w.source_relation AND n.id = w.reached
WHERE n.link IS NULL OR list_contains(visited, reached)
