WITH verdicts AS (
    SELECT bdc_id, denied_amount, unnest([
        CASE WHEN charge_transaction_id IS NULL OR patient_id IS NULL OR department_id IS NULL
                  OR billing_provider_id IS NULL OR payer_id IS NULL THEN 'missing_key' END,
        CASE WHEN lookup_id IS NULL THEN 'unknown_reason' END,
        CASE WHEN denied_amount IS NULL OR denied_amount < 0 THEN 'bad_amount' END,
        CASE WHEN denied_amount > billed_amount THEN 'over_billed' END,
        CASE WHEN denial_post_date IS NULL OR denial_complete_date < denial_post_date THEN 'bad_dates' END,
        CASE WHEN days_to_close <> denial_complete_date - denial_post_date THEN 'days_mismatch' END
    ]) AS failed_rule
    FROM denials_source LEFT JOIN lookups ON kind = 'reason' AND lookup_id = reason_code_id
)
SELECT bdc_id, failed_rule, count(*) OVER (PARTITION BY bdc_id)::INT AS rules_failed, denied_amount
FROM verdicts
WHERE failed_rule IS NOT NULL
