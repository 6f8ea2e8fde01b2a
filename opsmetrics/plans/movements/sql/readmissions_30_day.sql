WITH visits AS (
    SELECT *, (
        SELECT max(event_datetime) FROM adt_events e WHERE e.visit_id = a.visit_id AND lower(event_subtype) = 'discharge'
    ) AS discharged_at
    FROM reg_accounts a
    WHERE accommodation_id IS NOT NULL AND patient_id IS NOT NULL AND admit_datetime IS NOT NULL
)
SELECT v.visit_id, v.patient_id, v.discharged_at, n.visit_id AS next_visit_id,
       (n.admit_datetime::DATE - v.discharged_at::DATE)::INT AS days_to_next, coalesce(days_to_next <= 30, false) AS is_readmitted
FROM visits v
LEFT JOIN visits n ON n.patient_id = v.patient_id AND n.visit_id <> v.visit_id AND n.admit_datetime > v.discharged_at
WHERE v.discharged_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY v.visit_id ORDER BY n.admit_datetime, n.visit_id) = 1
