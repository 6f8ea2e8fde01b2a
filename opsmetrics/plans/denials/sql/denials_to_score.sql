-- The denials that the recovery model scores, with their true outcome.
SELECT bdc_id, if(denial_complete_date IS NULL, NULL, coalesce(recovery_amount > 0, false)) AS was_recovered
FROM denials_source
WHERE denial_post_date >= DATE '2024-01-01'
