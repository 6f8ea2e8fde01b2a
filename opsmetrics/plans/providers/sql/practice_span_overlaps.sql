-- The number of covering spans can change only where a span begins, or on the day after one ends.
WITH spans AS (
    FROM practice_providers WHERE parent_provider_id IS NOT NULL AND effective_date <= end_date
), turning_points AS (
    SELECT DISTINCT parent_provider_id, unnest([effective_date, end_date + 1]) AS since FROM spans
), depths AS (
    SELECT *, (
        SELECT count(*) FROM spans s
        WHERE s.parent_provider_id = t.parent_provider_id AND since BETWEEN effective_date AND end_date
    ) AS depth
    FROM turning_points t
), overlapped AS (
    SELECT *, (
        SELECT min(since) - 1 FROM depths later
        WHERE later.parent_provider_id = d.parent_provider_id AND later.since > d.since AND later.depth < 2
    ) AS overlap_end
    FROM depths d
    WHERE depth >= 2
)
SELECT parent_provider_id, min(since) AS overlap_start, overlap_end, (overlap_end - min(since) + 1)::INT AS overlap_days,
       max(depth) AS max_spans
FROM overlapped
GROUP BY parent_provider_id, overlap_end
