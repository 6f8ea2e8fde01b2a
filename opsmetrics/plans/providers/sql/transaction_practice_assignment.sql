WITH candidates AS (
    SELECT transaction_id, count(DISTINCT practice_id) AS practices,
           first(practice_id ORDER BY effective_date DESC, practice_id) AS practice_id
    FROM billing_transactions
    JOIN provider_links ON child_provider_id = billing_provider_id
    JOIN practice_providers USING (parent_provider_id)
    WHERE post_date BETWEEN effective_date AND end_date AND practice_id IS NOT NULL
    GROUP BY ALL
)
SELECT transaction_id, coalesce(d.practice_id, c.practice_id) AS practice_id,
       CASE WHEN d.practice_id IS NOT NULL THEN 'department' WHEN c.practice_id IS NOT NULL THEN 'provider' ELSE 'none' END AS basis,
       coalesce(practices, 0) AS candidate_practices, amount
FROM billing_transactions
LEFT JOIN candidates c USING (transaction_id)
LEFT JOIN lookups d ON d.kind = 'department' AND d.lookup_id = department_id
