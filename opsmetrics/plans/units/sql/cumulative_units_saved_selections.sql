WITH sales AS (
    SELECT s.transaction_id, sale_date, units,
           MAP {'department_id': department_id, 'billing_provider_id': billing_provider_id, 'payer_id': payer_id,
                'procedure_id': procedure_id, 'billing_type': lower(billing_type),
                'transaction_type': lower(transaction_type), 'status': lower(status), 'department_name': d.name,
                'practice_name': (SELECT min(name) FROM lookups WHERE kind = 'practice' AND practice_id = d.practice_id)
           } AS attributes
    FROM $dated_sales s LEFT JOIN lookups d ON d.kind = 'department' AND d.lookup_id = department_id
), ticks AS (
    SELECT selection_id, unnest(filters, recursive := true) FROM report_selections
), rejected AS (
    SELECT selection_id, transaction_id
    FROM ticks JOIN sales ON map_contains(attributes, attribute)
    GROUP BY selection_id, transaction_id, attribute
    HAVING NOT bool_or(if(suffix(attribute, '_id'), attributes[attribute] IS NOT DISTINCT FROM value,
                          lower(attributes[attribute]) IS NOT DISTINCT FROM lower(value)))
), days AS (
    SELECT selection_id, sale_date, sum(units) AS units,
           [if(list_contains(group_by, entry.key), entry.value, NULL) FOR entry IN map_entries(attributes)] AS g
    FROM (FROM report_selections, sales) ANTI JOIN rejected USING (selection_id, transaction_id)
    GROUP BY selection_id, sale_date, g
), periods AS (
    SELECT selection_id, min(calendar_date) AS period_start, max(calendar_date) AS period_end,
           list(calendar_date) AS shown
    FROM report_selections JOIN calendar_days ON picked_dates IS NULL OR list_contains(picked_dates, calendar_date)
    GROUP BY selection_id, CASE WHEN grain IN ('week', 'month', 'quarter', 'year') THEN date_trunc(grain, calendar_date)
                                WHEN grain = 'pay_date' THEN pay_date WHEN grain = 'all' THEN NULL
                                ELSE calendar_date END
)
SELECT selection_id, g[1] AS department_id, g[2] AS billing_provider_id, g[3] AS payer_id, g[4] AS procedure_id,
       g[5] AS billing_type, g[6] AS transaction_type, g[7] AS status, g[8] AS department_name, g[9] AS practice_name,
       period_start, period_end,
       sum(units) FILTER (list_contains(shown, sale_date))::DECIMAL(28, 2) AS units_total,
       sum(units) FILTER (
           sale_date <= period_end AND period_start <= (SELECT max(date_of_service)::DATE FROM billing_transactions)
       )::DECIMAL(28, 2) AS units_cumulative
FROM days JOIN periods USING (selection_id)
GROUP BY selection_id, g, period_start, period_end
