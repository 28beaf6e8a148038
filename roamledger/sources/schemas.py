"""Declared schemas of the raw source tables."""

_USER_COLUMNS = {
    "user_id": "string",
    "created_at": "string",
    "platform": "string",
    "acquisition_channel": "string",
    "ip_country": "string",
}
_RATE_COLUMNS = {"currency": "string", "usd_rate": "double"}
_EXTRACT_COLUMNS = {"extracted_at": "timestamp_ntz"}

SOURCE_COLUMNS = {
    "raw_orders": {
        "order_id": "string",
        "user_id": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "amount": "double",
        "currency": "string",
        "esim_package": "string",
        "payment_method": "string",
        "card_country": "string",
        "destination_country": "string",
        "status": "string",
    },
    "raw_users": _USER_COLUMNS,
    "raw_exchange_rates": _RATE_COLUMNS,
    "user_extracts": _USER_COLUMNS | _EXTRACT_COLUMNS,
    "rate_extracts": _RATE_COLUMNS | _EXTRACT_COLUMNS,
    "country_names": {"country_code": "string", "country_name": "string"},
    "country_file_lines": {"line_no": "bigint", "line_text": "string"},
    "order_deliveries": {
        "delivery_id": "bigint",
        "order_ref": "string",
        "updated_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "payment_groups": {"payment_method": "string", "payment_group": "string"},
}


def get_source_schema(source_name: str) -> str:
    """Return a source's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in SOURCE_COLUMNS[source_name].items()
    )
