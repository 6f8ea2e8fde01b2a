WITH visits AS (
    SELECT a.visit_id, t.name AS service_line,
           coalesce(min(event_datetime) FILTER (subtype = 'admit'), admit_datetime) AS admitted_at,
           max(event_datetime) FILTER (subtype = 'discharge') AS discharged_at,
           count(*) FILTER (subtype = 'transfer in') AS transfers
    FROM reg_accounts a
    LEFT JOIN $distinct_events e ON e.visit_id = a.visit_id
    LEFT JOIN lookups t ON t.kind = 'registration_type' AND t.lookup_id = registration_type_id
    GROUP BY a.visit_id, t.name, admit_datetime
)
SELECT *,
       CASE WHEN admitted_at <= discharged_at THEN (epoch_us(discharged_at) - epoch_us(admitted_at)) // 60000000 END AS stay_minutes,
       CASE WHEN admitted_at <= discharged_at THEN (discharged_at::DATE - admitted_at::DATE)::INT END AS midnights
FROM visits
