-- needs: awarded_tender_events
SELECT order_id,
    max(tender_sequence_number) FILTER (NOT regexp_full_match(carrier_id, 'DF_CARRIER_0[1-5]')) AS last_external_sequence,
    list(tender_sequence_number) FILTER (regexp_full_match(carrier_id, 'DF_CARRIER_0[1-5]')) AS fleet_sequences
FROM awarded_tender_events
GROUP BY ALL
