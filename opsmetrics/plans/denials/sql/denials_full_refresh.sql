WITH keyed AS (
    SELECT *, concat('5~', COLUMNS('^(.*)_id')) AS '\1_key' FROM denials_source
)
SELECT bdc_id AS denial_id, payment_transaction_key AS denial_transaction_id,
       charge_transaction_key AS denial_transaction_charge_id, charge_post_date AS charge_posting_date,
       charge_service_date, charge_procedure_key AS denial_procedure_id, patient_key AS denial_patient_id,
       location_key AS denial_location_id, department_key AS denial_department_id,
       billing_provider_key AS denial_billing_provider_id, service_provider_key AS denial_service_provider_id,
       payer_key AS denial_payer_id, benefit_plan_key AS denial_payer_plan_id,
       charge_procedure_id AS denial_procedure_code, primary_diagnosis_id AS denial_diagnosis_id,
       invoice_number AS denial_invoice_number, code AS denial_reason_code, name AS denial_reason_description,
       denial_category, denial_cause, root_cause AS denial_root_cause, reason_code_group AS denial_reason_group,
       resolution_category AS denial_resolution_category, denial_status, primary_denial_flag AS denial_is_primary,
       first_denial_flag AS denial_is_first, denial_post_date AS denial_posting_date,
       denial_complete_date AS denial_completion_date, days_to_close AS denial_days_to_close,
       denied_amount AS denial_amount, recovery_amount AS denial_recovery_amount,
       adjustment_amount AS denial_adjustment_amount, billed_amount AS denial_billing_amount,
       TIMESTAMP '2024-06-11 23:50:00' AS denial_update_date
FROM keyed LEFT JOIN lookups ON kind = 'reason' AND lookup_id = reason_code_id
