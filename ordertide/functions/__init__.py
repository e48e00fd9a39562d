"""Column-to-column functions, shared by batch and streaming jobs."""

from ordertide.functions.text import decode_utf8, is_valid_utf8, payload_preview
from ordertide.functions.parsing import (
    is_json_object_text,
    json_field,
    parse_document_json,
    parse_order_json,
    truthy,
)
from ordertide.functions.instants import (
    event_time_instant,
    format_event_time,
    utc_day,
)
from ordertide.functions.orders import (
    build_order_event,
    encode_order_json,
    format_customer_id,
    format_order_id,
    order_amount,
    seeded_choice,
    seeded_int,
    seeded_price,
)

__all__ = [
    "decode_utf8",
    "is_valid_utf8",
    "payload_preview",
    "is_json_object_text",
    "json_field",
    "parse_document_json",
    "parse_order_json",
    "truthy",
    "event_time_instant",
    "format_event_time",
    "utc_day",
    "build_order_event",
    "encode_order_json",
    "format_customer_id",
    "format_order_id",
    "order_amount",
    "seeded_choice",
    "seeded_int",
    "seeded_price",
]
