WITH entries AS (
    SELECT DISTINCT visit_id, census_date, date_trunc('month', census_date)::DATE AS census_month
    FROM $bed_entries
    WHERE census_date IS NOT NULL
), totals AS (
    SELECT census_month, s.name AS service_line, c.name AS level_of_care, count(*) AS patient_days,
           count(DISTINCT visit_id) AS visits, count(DISTINCT patient_id) AS patients
    FROM entries
    LEFT JOIN reg_accounts USING (visit_id)
    LEFT JOIN lookups s ON s.kind = 'registration_type' AND s.lookup_id = registration_type_id
    LEFT JOIN lookups c ON c.kind = 'accommodation' AND c.lookup_id = accommodation_id
    WHERE visit_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, patient_days / (SELECT count(DISTINCT census_date) FROM entries e WHERE e.census_month = t.census_month)
              AS average_daily_census
FROM totals t
