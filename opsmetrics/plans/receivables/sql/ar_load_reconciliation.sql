WITH source AS (
    SELECT ar_history_date::DATE AS snapshot_date, count(*) AS source_rows,
           count(*) FILTER (coalesce(ar_amount_active, 0) <= 0) AS dropped_rows,
           coalesce(sum(ar_amount_active) FILTER (ar_amount_active < 0), 0)::DECIMAL(28, 2) AS credit_amount,
           coalesce(sum(ar_amount_active) FILTER (ar_amount_active > 0), 0)::DECIMAL(28, 2) AS positive_amount
    FROM ar_history
    GROUP BY ALL
), items AS (
    SELECT snapshot_date, item_number, count(*) AS copies, sum(ar_amount_active) AS amount
    FROM $attributed_items
    GROUP BY ALL
), loaded AS (
    SELECT snapshot_date, sum(amount) AS amount, count(*) FILTER (copies > 1) AS multiplied FROM items GROUP BY ALL
)
SELECT source.*, coalesce(amount, 0)::DECIMAL(28, 2) AS loaded_amount, coalesce(multiplied, 0) AS multiplied_rows,
       (coalesce(amount, 0) - positive_amount)::DECIMAL(28, 2) AS excess_amount
FROM source LEFT JOIN loaded USING (snapshot_date)
