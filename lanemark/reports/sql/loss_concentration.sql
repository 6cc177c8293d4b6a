-- needs: balances
SELECT order_key, loss, loss_rank, cumulative_loss, cumulative_loss::DOUBLE / total AS cumulative_share,
    CASE
        WHEN cumulative_loss - loss < total * 0.80 THEN 'A'
        WHEN cumulative_loss - loss < total * 0.95 THEN 'B'
        ELSE 'C'
    END AS loss_class
FROM (
    SELECT order_key, cost_overrun AS loss, row_number() OVER line AS loss_rank,
        sum(cost_overrun) OVER line AS cumulative_loss, sum(cost_overrun) OVER () AS total
    FROM balances
    WHERE cost_balance < 0
    WINDOW line AS (ORDER BY cost_overrun DESC, order_key)
)
