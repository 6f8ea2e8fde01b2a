-- The rows of the receivables history on which money is owed, with their day and age bucket.
SELECT *,
       ar_history_date::DATE AS snapshot_date,
       current_payer_id AS payer_id,
       CASE WHEN service_date_age >= 121 THEN '121+'
            WHEN service_date_age >= 91 THEN '91-120'
            WHEN service_date_age >= 61 THEN '61-90'
            WHEN service_date_age >= 31 THEN '31-60'
            WHEN service_date_age >= 0 THEN '0-30' END AS age_bucket
FROM ar_history
WHERE ar_amount_active > 0
