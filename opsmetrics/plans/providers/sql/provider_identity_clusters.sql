WITH RECURSIVE edges AS (
    SELECT child_provider_id AS a, parent_provider_id AS b FROM provider_links
    UNION
    SELECT parent_provider_id, child_provider_id FROM provider_links
), reached AS (
    SELECT a AS provider_id, a AS origin FROM edges WHERE a IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = provider_id WHERE b > origin
), members AS (
    SELECT provider_id, min(origin) AS cluster_id FROM reached GROUP BY ALL
), owed AS (
    SELECT billing_provider_id AS provider_id, sum(ar_amount_active) AS amount
    FROM $aged_items
    WHERE snapshot_date = (SELECT max(ar_history_date)::DATE FROM ar_history)
    GROUP BY ALL
)
SELECT provider_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       coalesce(sum(amount) OVER (PARTITION BY cluster_id), 0)::DECIMAL(28, 2) AS cluster_ar_amount
FROM members LEFT JOIN owed USING (provider_id)
