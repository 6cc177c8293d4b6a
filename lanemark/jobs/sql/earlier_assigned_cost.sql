-- needs: chosen_costs, excluded_orders
SELECT * EXCLUDE (is_main_match) FROM chosen_costs ANTI JOIN excluded_orders USING (order_id)
WHERE earlier_assigned_cost >= 100
