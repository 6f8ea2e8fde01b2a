WITH history AS MATERIALIZED (
    SELECT *, CASE WHEN patient_id IS NOT NULL THEN [room_id, patient_id] END AS holder FROM $room_census_backfill
)
SELECT h.data_source, h.census_date, h.location_id, count(DISTINCT h.room_id) AS beds,
       count(DISTINCT h.holder) FILTER (h.is_discharge = 0) AS patients,
       count(DISTINCT h.holder) FILTER (h.is_admit > 0) AS admitted,
       count(DISTINCT h.holder) FILTER (h.is_loa = 1) AS on_leave,
       count(DISTINCT h.holder) FILTER (h.is_discharge = 1) AS discharged,
       count(DISTINCT earlier.holder) FILTER (h.is_discharge = 0) AS in_same_bed
FROM history h
LEFT JOIN (FROM history WHERE is_discharge = 0) earlier
       ON earlier.holder = h.holder AND earlier.census_date = h.census_date - 1
GROUP BY ALL
