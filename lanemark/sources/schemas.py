"""Declared schemas of the freight system's extracts, by table name."""

SCHEMAS = {
    "transport_orders": """
        order_key bigint, order_node_key bigint, order_id string,
        market_org string, document_category string, document_type string,
        created_timestamp timestamp_ntz, lifecycle_status string,
        transport_mode string, carrier_code string, ship_date date,
        source_location_id string, source_location_name string,
        destination_location_id string, destination_location_name string,
        unloading_stop_count int, total_distance_km int,
        tender_type string, service_request string, df_cost_corrected decimal(18,2)
    """,
    "transport_order_change_log": """
        parent_key bigint, change_description string, change_date date, change_time string, loaded_at timestamp_ntz
    """,
    "freight_order_charges": """
        freight_order_number string, created_timestamp timestamp_ntz,
        transportation_mode string, delivery_mode string, transport_mode_detail string,
        document_currency string, carrier_id string, charge_amount decimal(18,6)
    """,
    "tendering_process": "tendering_key bigint, order_key bigint, tender_sequence_number int",
    "tendering_steps": "step_key bigint, tendering_key bigint, step_type string",
    "tendering_requests": """
        request_key bigint, step_key bigint, order_key bigint, carrier_internal_id string, sent_at timestamp_ntz
    """,
    "tendering_responses": """
        request_key bigint, carrier_key bigint, award_status string,
        bid_amount decimal(18,2), responded_at timestamp_ntz
    """,
    "change_header": """
        change_number bigint, object_class string, object_id bigint,
        change_date string, change_time string, loaded_at timestamp_ntz
    """,
    "change_position": """
        change_number bigint, field_name string, old_value string, new_value string, old_currency string
    """,
    "carrier_master": "carrier_key bigint, carrier_id string, carrier_name string, carrier_type string",
    "dim_route": """
        route_key bigint, lane_key string, source_country string, destination_country string,
        source_city string, destination_city string, lane_country string, standard_distance_km int,
        operating_region string, lane_city string, source_location_id string, destination_location_id string
    """,
    "contract_rates": """
        contract_key bigint, route_key bigint, carrier_key bigint, carrier_rank int,
        valid_from date, valid_to date, rate_eur decimal(18,2)
    """,
}
