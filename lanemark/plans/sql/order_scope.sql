-- needs: routed_orders
SELECT order_key, order_id, execution, ship_month, route_key FROM routed_orders
