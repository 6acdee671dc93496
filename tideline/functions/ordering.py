"""The total order of changes to one key.

Changes are ordered by commit time, then log position (null lowest), then
operation (delete > update > create > snapshot read), then the after image
field by field (null lowest). The order is total, so the winning change per
key never depends on arrival order, batching or repeats. It is carried as one
struct column; Spark compares structs field by field with nulls lowest, so
`max` of the struct picks the winner in a single partial-then-final
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideline.functions.columns import op_rank

ORDER_COL = "_order"


def order_after_fields(prefix: str = "") -> Column:
    """The after image rebuilt from flat bronze columns, with the source's types and field order.

    Bronze stores `id` and `customerno` as text; they are compared as numbers.
    """
    p = prefix
    return F.struct(
        F.col(f"{p}id").try_cast("bigint").alias("id"),
        F.col(f"{p}transactionno").alias("transactionno"),
        F.col(f"{p}date").alias("date"),
        F.col(f"{p}productno").alias("productno"),
        F.col(f"{p}productname").alias("productname"),
        F.col(f"{p}price").alias("price"),
        F.col(f"{p}quantity").alias("quantity"),
        F.col(f"{p}customerno").try_cast("bigint").alias("customerno"),
        F.col(f"{p}country").alias("country"),
    )


def change_order(
    sequence: str = "operation_date", lsn: str = "_lsn", op: str = "op"
) -> Column:
    """Order struct of a bronze-shaped change: (sequence, lsn, op rank, after image, op)."""
    return F.struct(
        F.col(sequence).alias("seq"),
        F.col(lsn).alias("lsn"),
        op_rank(op).alias("rank"),
        order_after_fields().alias("after"),
        F.col(op).alias("op"),
    )
