-- Open items, once for every link and practice span that matches them.
WITH items AS MATERIALIZED (
    SELECT i.*, row_number() OVER () AS item_number,
           (SELECT practice_id FROM lookups WHERE kind = 'department' AND lookup_id = i.department_id) AS home_practice
    FROM $aged_items i
)
SELECT items.*, coalesce(home_practice, span.practice_id) AS claimed_practice
FROM items
LEFT JOIN provider_links link ON link.child_provider_id = billing_provider_id
LEFT JOIN practice_providers span
       ON span.parent_provider_id = link.parent_provider_id
      AND post_date BETWEEN span.effective_date AND span.end_date
      AND CASE WHEN billing_provider_id NOT IN ('1~7001', '5~7002', '1~7003', '5~7004') THEN true
               WHEN home_practice IS NULL THEN span.provider_id = billing_provider_id
               ELSE span.practice_id = home_practice END
