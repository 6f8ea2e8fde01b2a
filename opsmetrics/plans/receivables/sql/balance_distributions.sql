-- The values whose percentiles are estimated, in order.
SELECT snapshot_date, payer_id, list_sort(list(ar_amount_active)) AS amounts, list_sort(list(service_date_age)) AS ages
FROM $aged_items
WHERE service_date_age >= 0
GROUP BY ALL
