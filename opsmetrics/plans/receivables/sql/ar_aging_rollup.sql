WITH items AS (
    SELECT *, unnest(['department', 'location', 'all']) AS rollup_level
    FROM $aged_items
    WHERE snapshot_date = last_day(snapshot_date)
)
SELECT snapshot_date AS month_end, coalesce(age_bucket, 'unknown') AS age_bucket, rollup_level,
       if(rollup_level = 'all', NULL, location_id) AS location_id,
       if(rollup_level = 'department', department_id, NULL) AS department_id,
       sum(ar_amount_active)::DECIMAL(28, 2) AS amount, count(DISTINCT transaction_id) AS transactions,
       count(DISTINCT billing_provider_id) AS providers
FROM items
GROUP BY 1, 2, 3, 4, 5
