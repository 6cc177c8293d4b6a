-- needs: routed_charges
WITH billed AS (
    SELECT freight_order_number, route_key, ship_date, carrier_id, round(sum(amount), 2) AS billed_eur
    FROM routed_charges
    WHERE rate_class = 'NON_SPOT' AND amount IS NOT NULL AND carrier_id IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT ON (freight_order_number, billed.route_key, ship_date, billed.carrier_id)
    billed.*, contract_key, rate_eur AS contract_rate, billed_eur - rate_eur AS difference,
    CASE
        WHEN contract_key IS NULL THEN 'NO_CONTRACT'
        WHEN difference * 50 > rate_eur THEN 'OVER'
        WHEN difference * 50 < -rate_eur THEN 'UNDER'
        ELSE 'WITHIN'
    END AS status
FROM billed
LEFT JOIN (FROM contract_rates JOIN carrier_master USING (carrier_key)) AS contract
    ON contract.route_key = billed.route_key AND contract.carrier_id = billed.carrier_id
    AND rate_eur > 0 AND valid_from <= ship_date AND coalesce(ship_date < valid_to, true)
ORDER BY valid_from DESC, contract_key DESC
