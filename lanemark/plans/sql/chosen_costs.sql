-- needs: main_cost_match, fallback_cost_match
SELECT DISTINCT ON (order_id) *
FROM (SELECT *, true AS is_main_match FROM main_cost_match UNION ALL SELECT *, false FROM fallback_cost_match)
ORDER BY is_main_match DESC
