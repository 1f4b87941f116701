"""Column-level building blocks shared by the operators."""

from marketflow.functions.json import (
    body_object,
    field_missing,
    is_json_object,
    json_array,
    json_positive_long,
    json_present,
    json_string,
    json_type,
)
from marketflow.functions.text import (
    csv_fields,
    escrow_amount,
    is_valid_address,
    is_valid_email,
    like_contains_pattern,
    matches_term,
    order_timestamp,
    parse_price,
    split_categories,
)

__all__ = [
    "body_object",
    "field_missing",
    "is_json_object",
    "json_array",
    "json_positive_long",
    "json_present",
    "json_string",
    "json_type",
    "csv_fields",
    "escrow_amount",
    "is_valid_address",
    "is_valid_email",
    "like_contains_pattern",
    "matches_term",
    "order_timestamp",
    "parse_price",
    "split_categories",
]
