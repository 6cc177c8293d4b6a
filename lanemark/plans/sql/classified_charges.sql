-- needs: base_freight_charges, latest_spot_orders, latest_non_spot_orders
SELECT *, 'SPOT' AS rate_class FROM base_freight_charges WHERE freight_order_number IN (FROM latest_spot_orders)
UNION ALL
SELECT *, 'NON_SPOT' FROM base_freight_charges WHERE freight_order_number IN (FROM latest_non_spot_orders)
