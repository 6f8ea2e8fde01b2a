-- Every source row that counts towards staffing, once per activity.
WITH cases AS (
    SELECT unnest(['surgical', 'recovery', 'sterile']) AS activity, location_id AS unit_id, name AS unit_name,
           service_datetime AS moment, case_id AS event
    FROM visit_cases LEFT JOIN lookups ON kind = 'location' AND lookup_id = location_id
    WHERE lower(log_status) = 'posted'
), arrivals AS (
    SELECT unnest(['transfer', 'emergency', 'gastro']) AS activity, department_id, name, event_type,
           event_datetime AS moment, event_id::VARCHAR AS event
    FROM adt_events LEFT JOIN lookups ON kind = 'department' AND lookup_id = department_id
    WHERE event_type IN (1, 3)
      AND visit_id IN (SELECT visit_id FROM reg_accounts WHERE discharge_location_id IN ('5~100', '5~200', '5~300'))
), movements AS (
    SELECT activity, moment, event,
           CASE WHEN activity <> 'transfer' OR NOT contains(lower(name), 'emergency') THEN department_id END AS unit_id,
           CASE WHEN unit_id IS NOT NULL THEN name END AS unit_name
    FROM arrivals
    WHERE CASE activity WHEN 'transfer' THEN event_type = 3
                        WHEN 'emergency' THEN ends_with(lower(name), 'emergency')
                        ELSE contains(lower(name), 'end') AND NOT contains(lower(name), 'alder') END
), flagged AS (
    SELECT unnest(['ct', 'mri', 'ultrasound']) AS activity, unnest([is_ct_charge, is_mri_charge, is_ultrasound_charge]) AS flag,
           department_id AS unit_id, name AS unit_name, date_of_service AS moment, units
    FROM billing_transactions LEFT JOIN lookups ON kind = 'department' AND lookup_id = department_id
    WHERE lower(billing_type) = 'hb' AND lower(transaction_type) = 'charge' AND lower(status) = 'active'
      AND year(date_of_service) >= 2023
)
SELECT activity, unit_id, unit_name, pay_date, event, units, moment = calendar_date::TIMESTAMP AS at_midnight
FROM (FROM cases UNION ALL BY NAME FROM movements UNION ALL BY NAME FROM flagged WHERE lower(flag) = 'yes')
JOIN calendar_days ON calendar_date = moment::DATE
WHERE pay_date IS NOT NULL
