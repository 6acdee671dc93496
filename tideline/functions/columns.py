"""Scalar column expressions. All are built-in Spark functions, so they stay in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delete mode "default" takes the key from the row after the change, else the
# row before it, so deletes carry their key. "after_only" reads the key from
# the after image alone, which makes every delete keyless and invalid.
DELETE_MODES = ("default", "after_only")


def change_key(mode: str = "default", after: str = "after", before: str = "before") -> Column:
    """Primary key of the changed row as BIGINT."""
    if mode == "default":
        return F.coalesce(F.col(f"{after}.id"), F.col(f"{before}.id"))
    if mode == "after_only":
        return F.col(f"{after}.id")
    raise ValueError(f"unknown delete mode {mode!r}; expected one of {DELETE_MODES}")


def source_table_name(source: str = "source") -> Column:
    """`schema.table` of the change's origin, null when either part is missing."""
    return F.concat(F.col(f"{source}.schema"), F.lit("."), F.col(f"{source}.table"))


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to TIMESTAMP, exact to the millisecond (no trip through a double)."""
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def normalize_to_utc(ts: Column | str, zone: str = "UTC") -> Column:
    """Shift a timestamp written in `zone` to UTC; a no-op for UTC itself."""
    return F.to_utc_timestamp(F.col(ts) if isinstance(ts, str) else ts, zone)


def iso_utc_to_timestamp(text: Column | str) -> Column:
    """Parse ISO-8601 UTC text such as `2025-06-01T00:00:03.1398934Z` to a timestamp.

    Spark keeps microseconds, so the seventh fractional digit is dropped. The
    explicit `Z` makes the result independent of the session time zone.
    Malformed text gives null instead of failing the job.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(
        F.concat(F.substring(c, 1, 26), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")
    )


def format_iso_utc(ts: Column | str) -> Column:
    """Format a timestamp as ISO-8601 UTC text with seven fractional digits and `Z`.

    Expects the session time zone to be UTC (see `tideline.session.use_utc`).
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSS'Z'")


def line_value(price: str = "price", quantity: str = "quantity") -> Column:
    """Value of a sales line: a double price times a long quantity, giving a double."""
    return F.col(price) * F.col(quantity)


def is_delete(op: Column | str = "op", delete_op: str = "d") -> Column:
    """True for a delete; null-safe, so a null operation is not a delete."""
    c = F.col(op) if isinstance(op, str) else op
    return F.coalesce(c == F.lit(delete_op), F.lit(False))


def op_rank(op: Column | str = "op") -> Column:
    """Rank that breaks ties between changes with the same commit time and log position.

    A delete beats an update, which beats a create, which beats a snapshot read.
    """
    c = F.col(op) if isinstance(op, str) else op
    return (
        F.when(c == "d", F.lit(4))
        .when(c == "u", F.lit(3))
        .when(c == "c", F.lit(2))
        .when(c == "r", F.lit(1))
        .otherwise(F.lit(0))
    )


def is_json_object(text: Column | str) -> Column:
    """True when the text is one complete JSON object, white space around it aside.

    Arrays, scalars, truncated texts and objects followed by anything else are
    not. Parsing stops at the end of the first value; wrapping the text in an
    array makes whatever follows count.
    """
    c = F.col(text) if isinstance(text, str) else text
    bare = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.coalesce(
        F.json_object_keys(bare).isNotNull() & bare.endswith("}")
        & (F.json_array_length(F.concat(F.lit("["), bare, F.lit("]"))) == 1), F.lit(False))
