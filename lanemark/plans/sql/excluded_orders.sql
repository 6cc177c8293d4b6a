-- needs: tender_handovers
SELECT order_id FROM tender_handovers WHERE is_excluded
