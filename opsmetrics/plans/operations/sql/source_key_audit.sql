WITH keyed (source_table, id, content) AS (
    SELECT 'billing_transactions', transaction_id::VARCHAR, t::VARCHAR FROM billing_transactions t
    UNION ALL SELECT 'denials_source', bdc_id::VARCHAR, t::VARCHAR FROM denials_source t
    UNION ALL SELECT 'adt_events', event_id::VARCHAR, t::VARCHAR FROM adt_events t
    UNION ALL SELECT 'reg_accounts', visit_id, t::VARCHAR FROM reg_accounts t
    UNION ALL SELECT 'rooms', room_id, t::VARCHAR FROM rooms t
    UNION ALL SELECT 'calendar_days', calendar_date::VARCHAR, t::VARCHAR FROM calendar_days t
    UNION ALL SELECT 'lookups', hex(kind) || ' ' || lookup_id, t::VARCHAR FROM lookups t
), ids AS (
    SELECT source_table, id, count(*) AS n, count(DISTINCT content) AS contents FROM keyed GROUP BY ALL
), audited AS (
    SELECT unnest(['billing_transactions', 'denials_source', 'adt_events', 'reg_accounts', 'rooms', 'calendar_days',
                   'lookups']) AS source_table
)
SELECT source_table, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS keyless_rows,
       count(id) FILTER (n > 1) AS repeated_keys, count(id) FILTER (contents > 1) AS conflicting_keys,
       keyless_rows + if(source_table = 'adt_events', conflicting_keys, repeated_keys) = 0 AS is_sound
FROM audited LEFT JOIN ids USING (source_table)
GROUP BY source_table
