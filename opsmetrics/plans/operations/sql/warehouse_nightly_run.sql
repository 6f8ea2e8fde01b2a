WITH loaded AS (
    SELECT run_date,
           (SELECT count(*) FROM $ar_aging_metric_load WHERE report_group3::TIMESTAMP::DATE <= run_date) AS aging,
           (SELECT count(*) FROM denials_source) AS denials,
           (SELECT count(*) FROM $census_of_every_day WHERE census_date = run_date) AS census
    FROM (VALUES (DATE '2024-06-10'), (DATE '2024-06-11')) nights (run_date)
), nights AS (
    SELECT *, lag(aging, 1, 0) OVER w AS old_aging, lag(denials, 1, 0) OVER w AS old_denials, lag(census, 1, 0) OVER w AS old_census
    FROM loaded
    WINDOW w AS (ORDER BY run_date)
)
SELECT run_date, 'ar_aging' AS job, 'delete' AS step, DATE '2024-04-01' AS scope_start, old_aging AS row_count FROM nights
UNION ALL SELECT run_date, 'ar_aging', 'insert', DATE '2024-04-01', aging FROM nights
UNION ALL SELECT run_date, 'denials', 'delete', NULL, old_denials FROM nights
UNION ALL SELECT run_date, 'denials', 'insert', NULL, denials FROM nights
UNION ALL SELECT run_date, 'census', 'delete', run_date, 0 FROM nights
UNION ALL SELECT run_date, 'census', 'deactivate', run_date - 1, old_census FROM nights
UNION ALL SELECT run_date, 'census', 'insert', run_date, census FROM nights
