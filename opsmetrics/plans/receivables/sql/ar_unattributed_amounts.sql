SELECT billing_provider_id AS provider_id,
       CASE WHEN claimed_practice IS NOT NULL THEN 'unlisted_practice'
            WHEN billing_provider_id IS NULL THEN 'no_provider'
            WHEN billing_provider_id NOT IN (
                SELECT child_provider_id FROM provider_links WHERE parent_provider_id IS NOT NULL) THEN 'no_link'
            WHEN post_date IS NULL THEN 'no_post_date'
            ELSE 'no_span' END AS gap,
       sum(ar_amount_active)::DECIMAL(28, 2) AS amount, min(post_date) AS first_post_date
FROM $attributed_items
WHERE snapshot_date = (SELECT max(ar_history_date)::DATE FROM ar_history)
  AND NOT EXISTS (FROM lookups WHERE kind = 'practice' AND practice_id = claimed_practice)
GROUP BY 1, 2
