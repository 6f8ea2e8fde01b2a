-- Each activity's work per unit and pay date, with the unit's label and the label's target.
WITH counted AS (
    SELECT activity, unit_id, unit_name, pay_date, count(*) AS source_rows,
           if(activity IN ('ct', 'mri', 'ultrasound'), sum(units), count(DISTINCT event))::DECIMAL(28, 2) AS events,
           if(bool_or(at_midnight), count(DISTINCT event) FILTER (at_midnight), NULL)::DECIMAL(28, 2) AS midnight_events
    FROM $staffing_events
    GROUP BY activity, unit_id, unit_name, pay_date
), labelled AS (
    SELECT c.*, r.lookup_id AS rule_id, r.name AS label
    FROM counted c LEFT JOIN lookups r ON r.kind = 'label_' || activity AND lower(unit_name) LIKE lower(r.code)
    QUALIFY row_number() OVER (PARTITION BY activity, unit_id, pay_date ORDER BY r.lookup_id) = 1
)
SELECT l.*, t.target_variable AS target
FROM labelled l LEFT JOIN lookups t ON t.kind = 'labor_target' AND t.lookup_id = l.label
WHERE activity <> 'sterile' OR rule_id IS NOT NULL
