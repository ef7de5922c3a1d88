-- Money is in whole cents until the end, so that rounding is exact.
WITH terms AS (
    SELECT *, (contract_amount::DECIMAL(38, 2) * 100)::HUGEINT AS cents, end_date - start_date AS days
    FROM contract_orders WHERE account_id IS NOT NULL AND end_date > start_date
), valued AS (
    SELECT *, CASE WHEN end_date = (start_date + INTERVAL 1 YEAR)::DATE THEN cents
        ELSE sign(cents) * ((2 * abs(cents) * 365 + days) // (2 * days)) END AS yearly
    FROM terms
), sums AS (
    SELECT account_id, product_id, start_date, end_date,
        CASE WHEN count(quantity) = count(*) THEN sum(quantity) END AS seats,
        CASE WHEN count(yearly) = count(*) THEN sum(yearly) END AS yearly
    FROM valued GROUP BY account_id, product_id, GROUPING SETS (start_date, end_date)
), renewed AS (
    SELECT old.account_id, old.product_id, old.end_date, old.seats AS old_seats, new.seats AS new_seats,
        old.yearly AS old_value, new.yearly AS new_value, (new.seats - old.seats) * old.yearly AS scaled,
        CASE WHEN new.yearly IS NOT NULL AND old.seats > 0 AND new.seats > 0
            THEN sign(scaled) * ((2 * abs(scaled) + old.seats) // (2 * old.seats)) END AS seat_effect
    FROM sums AS old JOIN sums AS new
        ON old.account_id = new.account_id AND old.product_id = new.product_id AND old.end_date = new.start_date
)
SELECT account_id, product_id, end_date, old_seats::BIGINT AS old_seats, new_seats::BIGINT AS new_seats,
    (old_value::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS old_value,
    (new_value::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS new_value,
    (seat_effect::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS seat_effect,
    ((new_value - old_value - seat_effect)::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS price_effect
FROM renewed
