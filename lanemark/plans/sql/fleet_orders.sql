-- needs: eligible_orders
SELECT * FROM eligible_orders WHERE execution = 'FLEET'
