-- Every row of the bed feed, with its day and the name of its bed.
SELECT census_datetime::DATE AS census_date, concat(room_code, '|', bed) AS bed_name, visit_id FROM room_census
