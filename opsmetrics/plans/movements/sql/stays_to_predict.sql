-- The visits that the length-of-stay model scores, with their true length and the median that it has to beat.
SELECT visit_id, actual_days, (SELECT median(actual_days) FROM $inpatient_stays WHERE left_at < DATE '2024-05-01') AS baseline
FROM $inpatient_stays
WHERE admit_datetime >= DATE '2024-05-01'
