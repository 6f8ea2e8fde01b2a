WITH windows AS (
    SELECT calendar_date AS run_date, lookback_months,
           (date_trunc('month', calendar_date) - to_months(lookback_months + 1))::DATE AS window_start
    FROM (SELECT calendar_date, unnest([1, 3, 12]) AS lookback_months FROM calendar_days)
), snapshots AS (
    SELECT snapshot_date, count(*) AS n, sum(ar_amount_active) AS amount
    FROM $aged_items
    WHERE snapshot_date IN (SELECT calendar_date FROM calendar_days)
    GROUP BY ALL
)
SELECT run_date, lookback_months, window_start, window_start || ' & ' || run_date AS scope_text,
       coalesce(sum(n), 0)::BIGINT AS source_rows, count(snapshot_date) AS snapshot_days,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS source_amount
FROM windows LEFT JOIN snapshots ON snapshot_date BETWEEN window_start AND run_date
GROUP BY ALL
