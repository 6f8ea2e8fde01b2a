-- The denials from which the audit sample of each payer is drawn.
SELECT payer_id, list(bdc_id ORDER BY bdc_id) AS bdc_ids FROM denials_source GROUP BY ALL
