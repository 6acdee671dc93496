"""Column expressions shared by the operators: keys, times, predicates and the change order."""

from tideline.functions.columns import (
    change_key,
    epoch_ms_to_timestamp,
    format_iso_utc,
    is_delete,
    is_json_object,
    iso_utc_to_timestamp,
    line_value,
    normalize_to_utc,
    op_rank,
    source_table_name,
)
from tideline.functions.ordering import ORDER_COL, change_order, order_after_fields

__all__ = [
    "ORDER_COL",
    "change_key",
    "change_order",
    "epoch_ms_to_timestamp",
    "format_iso_utc",
    "is_delete",
    "is_json_object",
    "iso_utc_to_timestamp",
    "line_value",
    "normalize_to_utc",
    "op_rank",
    "order_after_fields",
    "source_table_name",
]
