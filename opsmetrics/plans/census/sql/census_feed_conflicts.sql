WITH entries AS (
    SELECT census_date, bed_name, visit_id, count(*) AS row_count FROM $bed_entries GROUP BY ALL
), checked AS (
    SELECT *, if(census_date IS NULL, ['no_date'], [
        CASE WHEN bed_name NOT IN (SELECT room_name FROM rooms WHERE data_source = 7) THEN 'unknown_bed' END,
        CASE WHEN visit_id IS NULL THEN 'no_visit' END,
        CASE WHEN visit_id IS NOT NULL AND visit_id NOT IN (SELECT visit_id FROM reg_accounts) THEN 'no_account' END,
        CASE WHEN EXISTS (
            FROM entries o WHERE o.census_date = e.census_date AND o.bed_name = e.bed_name AND o.visit_id <> e.visit_id
        ) THEN 'shared_bed' END,
        CASE WHEN EXISTS (
            FROM entries o WHERE o.census_date = e.census_date AND o.bed_name <> e.bed_name AND o.visit_id = e.visit_id
        ) THEN 'several_beds' END,
        CASE WHEN row_count > 1 THEN 'repeated' END
    ]) AS problems
    FROM entries e
)
SELECT * FROM (SELECT census_date, bed_name, visit_id, unnest(problems) AS problem, row_count FROM checked)
WHERE problem IS NOT NULL
