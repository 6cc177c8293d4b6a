-- needs: routed_charges
WITH centred AS (
    SELECT *, count(*) OVER peers AS charges, median(amount::DECIMAL(30, 8)) OVER peers AS middle
    FROM routed_charges
    WHERE amount IS NOT NULL
    WINDOW peers AS (PARTITION BY route_key, rate_class, ship_year)
),
judged AS (
    SELECT *, median(abs(amount - middle)) OVER (PARTITION BY route_key, rate_class, ship_year) AS spread FROM centred
)
SELECT route_key, rate_class, ship_year, freight_order_number, amount,
    middle::DOUBLE AS median_amount, spread::DOUBLE AS median_deviation, if(amount > middle, 'HIGH', 'LOW') AS side
FROM judged
WHERE charges >= 5 AND spread > 0 AND abs(amount - middle) > 5 * spread
