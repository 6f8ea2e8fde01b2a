WITH reasons AS (
    SELECT payer_id, coalesce(code, 'unknown') AS reason_code, count(*) AS denials,
           sum(denied_amount)::DECIMAL(28, 2) AS denied_amount
    FROM denials_source LEFT JOIN lookups ON kind = 'reason' AND lookup_id = reason_code_id
    WHERE denied_amount > 0
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking::INT AS reason_rank,
       sum(denied_amount) OVER ranking / sum(denied_amount) OVER payer AS cumulative_share,
       (sum(denied_amount) OVER ranking - denied_amount) * 5 < sum(denied_amount) OVER payer * 4 AS is_vital
FROM reasons
WINDOW payer AS (PARTITION BY payer_id), ranking AS (PARTITION BY payer_id ORDER BY denied_amount DESC, reason_code)
