-- needs: award_rounds
SELECT order_id, last_external_sequence FROM award_rounds WHERE last_external_sequence IS NOT NULL
