SELECT denial_id, denial_payer_id, denial_department_id, denial_billing_provider_id, denial_reason_code,
       denial_reason_description, denial_posting_date, denial_amount
FROM $denials_full_refresh
WHERE denial_completion_date IS NULL
