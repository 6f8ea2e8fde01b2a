SELECT visit_id, event_date, count(*) AS events, count(*) FILTER (subtype = 'admit') AS admits,
       count(*) FILTER (subtype = 'loa out') AS loa_begins, count(*) FILTER (subtype = 'loa in') AS loa_returns,
       count(*) FILTER (subtype = 'discharge') AS discharges,
       max(event_datetime) FILTER (subtype = 'discharge') AS discharge_datetime
FROM $distinct_events
WHERE data_source = 7 AND visit_id IS NOT NULL
GROUP BY ALL
