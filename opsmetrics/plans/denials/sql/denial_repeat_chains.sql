SELECT bdc_id, charge_transaction_id, row_number() OVER w::INT AS attempt,
       count(*) OVER (PARTITION BY charge_transaction_id) AS attempts, lag(bdc_id) OVER w AS previous_bdc_id,
       (denial_post_date - lag(denial_post_date) OVER w)::INT AS days_since_previous,
       coalesce(reason_code_id = lag(reason_code_id) OVER w, false) AS same_reason,
       coalesce(lower(first_denial_flag) = if(attempt = 1, 'y', 'n'), false) AS flag_agrees
FROM denials_source
WHERE charge_transaction_id IS NOT NULL
WINDOW w AS (PARTITION BY charge_transaction_id ORDER BY denial_post_date NULLS LAST, bdc_id)
