SELECT data_source, event_date, count(DISTINCT event_id) AS events, count(*) - count(DISTINCT event_id) AS repeated_rows,
       count(DISTINCT event_id) FILTER (days_late > 0) AS late_events,
       count(DISTINCT event_id) FILTER (days_late > 0 AND lower(event_subtype) = 'discharge') AS late_discharges,
       coalesce(max(days_late) FILTER (days_late > 0), 0)::INT AS max_days_late,
       count(*) FILTER (days_late > 0) > 0 AS needs_reload
FROM (SELECT *, event_datetime::DATE AS event_date, recorded_datetime::DATE - event_date AS days_late FROM adt_events)
WHERE event_datetime IS NOT NULL
GROUP BY ALL
