WITH entries AS $bed_entries,
discharged AS (
    SELECT visit_id, event_date AS discharge_date, sum(discharges)::BIGINT AS discharge_rows, min(discharges) AS fewest
    FROM $adt_event_pivot
    WHERE discharges > 0 AND visit_id IS NOT NULL AND event_date - 1 IN (SELECT census_date FROM entries)
    GROUP BY ALL
    HAVING count(room_id) > 0
), judged AS (
    SELECT visit_id, discharge_date,
           CASE WHEN NOT EXISTS (
                    FROM entries e JOIN rooms ON room_name = bed_name AND data_source = 7
                    WHERE e.visit_id = d.visit_id AND census_date = discharge_date - 1
                ) THEN 'not_in_prior_census'
                WHEN visit_id NOT IN (SELECT visit_id FROM reg_accounts) THEN 'no_account'
                WHEN fewest > 1 THEN 'counted_twice' END AS reason,
           discharge_rows
    FROM discharged d
)
SELECT * FROM judged WHERE reason IS NOT NULL
