-- Totals, holes and mismatches of each probability curve.
WITH outcomes AS (
    SELECT curve, ptype_id, quantity AS outcome, quantity AS place, prob, running_total FROM quantity_curves
    UNION ALL
    SELECT curve, NULL, day_count, -day_count, prob, running_total FROM day_curves
), summed AS (
    SELECT *, sum(coalesce(prob, 0)) OVER (PARTITION BY curve, ptype_id ORDER BY place) AS so_far FROM outcomes
), counted AS (
    SELECT curve, ptype_id, count(*) AS outcomes, sum(coalesce(prob, 0)) AS prob_total,
        count(*) FILTER (prob IS NULL OR prob < 0) AS bad_probs,
        count(*) FILTER (running_total IS NULL OR abs(running_total - so_far) > 0.000001) AS bad_running_totals,
        len(generate_series(1, max(outcome))) - len(list_intersect(generate_series(1, max(outcome)), list(outcome)))
            AS missing_outcomes
    FROM summed
    GROUP BY curve, ptype_id
)
SELECT *, abs(prob_total - 100) <= 0.000001 AND bad_probs + bad_running_totals + missing_outcomes = 0 AS valid
FROM counted
