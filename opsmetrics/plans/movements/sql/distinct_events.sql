-- Each dated movement once, with its day and its subtype in lower case.
SELECT DISTINCT *, event_datetime::DATE AS event_date, lower(event_subtype) AS subtype
FROM adt_events
WHERE event_datetime IS NOT NULL
