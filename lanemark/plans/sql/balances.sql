-- needs: balanced_facts
SELECT * EXCLUDE (grain) FROM balanced_facts WHERE grain = 'lane_month_stops'
