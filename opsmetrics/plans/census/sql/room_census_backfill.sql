WITH covered AS (
    SELECT calendar_date FROM calendar_days
    WHERE calendar_date BETWEEN (SELECT min(census_datetime)::DATE FROM room_census)
                            AND (SELECT max(census_datetime)::DATE FROM room_census)
)
SELECT * REPLACE (
    if(census_date = (SELECT max(calendar_date) FROM covered), 1, 0) AS is_active,
    TIMESTAMP '2024-07-01 06:00:00' AS updated_datetime
)
FROM $census_of_every_day
WHERE census_date IN (FROM covered)
