-- Each inpatient visit with its last discharge and its length in days.
SELECT visit_id, admit_datetime, max(event_datetime) AS left_at,
       if(left_at >= admit_datetime, epoch(left_at - admit_datetime) / 86400, NULL) AS actual_days
FROM reg_accounts LEFT JOIN (FROM adt_events WHERE lower(event_subtype) = 'discharge') USING (visit_id)
WHERE accommodation_id IS NOT NULL
GROUP BY visit_id, admit_datetime
