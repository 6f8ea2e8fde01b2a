WITH listed AS (
    SELECT DISTINCT census_date, visit_id FROM $bed_entries
), moves AS (
    SELECT visit_id, event_date AS census_date, list(subtype) AS subtypes FROM $distinct_events WHERE data_source = 7 GROUP BY ALL
), visits AS (
    SELECT census_date, was_in IS NOT NULL AS was_in, is_in IS NOT NULL AS is_in,
           coalesce(list_has_any(subtypes, ['admit', 'transfer in']), false) AS arrived,
           coalesce(list_contains(subtypes, 'discharge'), false) AS discharged
    FROM (SELECT census_date + 1 AS census_date, visit_id, true AS was_in FROM listed)
    FULL JOIN (SELECT *, true AS is_in FROM listed) USING (census_date, visit_id)
    LEFT JOIN moves USING (census_date, visit_id)
    WHERE visit_id IS NOT NULL
)
SELECT census_date, count(*) FILTER (was_in) AS opening_visits, count(*) FILTER (is_in AND NOT was_in) AS entered,
       count(*) FILTER (was_in AND NOT is_in) AS departed, count(*) FILTER (is_in) AS closing_visits,
       count(*) FILTER (is_in AND NOT was_in AND NOT arrived) AS entered_unexplained,
       count(*) FILTER (was_in AND NOT is_in AND NOT discharged) AS departed_unexplained,
       count(*) FILTER (is_in AND discharged) AS discharged_but_present
FROM (SELECT census_date FROM listed INTERSECT SELECT census_date + 1 FROM listed WHERE census_date IS NOT NULL)
LEFT JOIN visits USING (census_date)
GROUP BY ALL
