-- Walks down from the roots; a provider that is never reached hangs on a loop.
WITH RECURSIVE providers AS (
    SELECT provider_id, (
        SELECT min(parent_provider_id) FROM provider_links
        WHERE child_provider_id = provider_id AND parent_provider_id <> provider_id
    ) AS parent_provider_id
    FROM (SELECT DISTINCT unnest([child_provider_id, parent_provider_id]) AS provider_id FROM provider_links)
    WHERE provider_id IS NOT NULL
), rooted AS (
    SELECT provider_id, provider_id AS root_provider_id, 0 AS depth FROM providers WHERE parent_provider_id IS NULL
    UNION ALL
    SELECT p.provider_id, r.root_provider_id, r.depth + 1 FROM rooted r JOIN providers p ON p.parent_provider_id = r.provider_id
)
SELECT provider_id, parent_provider_id, root_provider_id, depth, depth IS NULL AS reaches_loop
FROM providers LEFT JOIN rooted USING (provider_id)
