WITH months AS (
    SELECT date_trunc('month', post_date)::DATE AS post_month, payer_id, count(*) AS charges,
           count(*) FILTER (was_denied) AS denied_charges, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS charge_amount,
           coalesce(sum(amount) FILTER (was_denied), 0)::DECIMAL(28, 2) AS denied_charge_amount
    FROM $denied_charges
    GROUP BY ALL
)
SELECT *, denied_charges / charges AS denial_rate,
       CASE WHEN charge_amount > 0 THEN denied_charge_amount / charge_amount END AS amount_rate
FROM months
