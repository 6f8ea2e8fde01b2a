WITH flows AS (
    SELECT date_trunc('month', event_date)::DATE AS event_month, transfer_from, transfer_to, a.name AS from_name,
           b.name AS to_name, count(*) AS transfers, count(DISTINCT visit_id) AS visits
    FROM $distinct_events e
    LEFT JOIN lookups a ON a.kind = 'department' AND a.lookup_id = transfer_from
    LEFT JOIN lookups b ON b.kind = 'department' AND b.lookup_id = transfer_to
    WHERE subtype = 'transfer in'
    GROUP BY ALL
)
SELECT *, transfers / sum(transfers) OVER (PARTITION BY event_month, transfer_from) AS outflow_share FROM flows
