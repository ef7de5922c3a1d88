-- Each outcome's range of draws, from its direct neighbour's running total to its own.
WITH outcomes AS (
    SELECT curve, ptype_id, quantity AS outcome, quantity AS place, prob, running_total FROM quantity_curves
    UNION ALL
    SELECT curve, NULL, day_count, -day_count, prob, running_total FROM day_curves
)
SELECT curve, ptype_id, outcome,
    coalesce(max(running_total) OVER neighbour, 0) AS lower_prob, running_total AS upper_prob
FROM outcomes
WINDOW neighbour AS (PARTITION BY curve, ptype_id ORDER BY place RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
