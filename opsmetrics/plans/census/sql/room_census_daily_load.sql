SELECT * FROM $census_of_every_day WHERE census_date = DATE '2024-06-11'
