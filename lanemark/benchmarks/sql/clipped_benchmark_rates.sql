-- needs: routed_charges
-- Amounts are whole ten-thousandths and the test against 2.5 deviations is squared, so it is exact.
WITH RECURSIVE states AS (
    SELECT route_key, rate_class, ship_year, count(*) AS charge_count, avg(amount) AS raw_rate, 0 AS rounds,
        list((amount * 10000)::HUGEINT) AS kept
    FROM routed_charges
    WHERE amount IS NOT NULL
    GROUP BY route_key, rate_class, ship_year
    UNION ALL
    SELECT route_key, rate_class, ship_year, charge_count, raw_rate, rounds + 1, nearer
    FROM (
        SELECT *, [x FOR x IN kept IF 4 * (n * x - total) * (n * x - total) <= 25 * (n * squares - total * total)] AS nearer
        FROM (SELECT *, len(kept) AS n, list_sum(kept) AS total, list_sum([x * x FOR x IN kept]) AS squares FROM states)
    )
    WHERE len(nearer) < n
)
SELECT DISTINCT ON (route_key, rate_class, ship_year)
    route_key, rate_class, ship_year, charge_count, len(kept) AS kept_count, rounds, raw_rate,
    list_avg(kept) / 10000 AS clipped_rate
FROM states
ORDER BY rounds DESC
