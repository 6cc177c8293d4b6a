-- needs: class_cells
SELECT * EXCLUDE (rate_class, order_list, rounded_rate) FROM class_cells WHERE rate_class = 'NON_SPOT'
