SELECT concat(visit_id, '|', event_datetime::DATE) AS visit_date_id, visit_id, event_datetime::DATE AS event_date,
       location_id, room_id,
       count(*) FILTER (lower(event_subtype) = 'admit') AS admits,
       count(*) FILTER (lower(event_subtype) = 'loa out') AS loa_begins,
       count(*) FILTER (lower(event_subtype) = 'loa in') AS loa_returns,
       count(*) FILTER (lower(event_subtype) = 'discharge') AS discharges,
       max(transfer_to) AS transfer_to, max(transfer_from) AS transfer_from,
       max(event_datetime) FILTER (lower(event_subtype) = 'discharge') AS discharge_datetime
FROM adt_events
WHERE data_source = 7 AND event_datetime IS NOT NULL
GROUP BY ALL
