-- The days that the imaging forecast covers, with their true units and the training mean that it has to beat.
WITH charges AS (
    SELECT department_id, date_of_service::DATE AS service_date, units
    FROM billing_transactions
    WHERE lower(billing_type) = 'hb' AND lower(transaction_type) = 'charge' AND lower(status) = 'active'
      AND 'yes' IN (lower(is_ct_charge), lower(is_mri_charge), lower(is_ultrasound_charge)) AND department_id IS NOT NULL
), trained AS (
    SELECT department_id, coalesce(sum(units), 0)::DOUBLE / (DATE '2024-06-01' - DATE '2023-01-01') AS baseline
    FROM charges
    WHERE service_date BETWEEN DATE '2023-01-01' AND DATE '2024-05-31'
    GROUP BY department_id
)
SELECT department_id, service_date, coalesce(sum(units), 0)::DECIMAL(28, 2) AS actual_units, baseline
FROM (SELECT *, DATE '2024-06-01' + unnest(range(30))::INT AS service_date FROM trained)
LEFT JOIN charges USING (department_id, service_date)
GROUP BY ALL
