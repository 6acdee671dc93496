"""The report's change feed: products whose totals moved after each landing file is applied.

Landing files are applied in the order the landing job wrote them
(processing time, then path). After each file, the replica is the winner
per key among valid changes in that file and all earlier ones; a product's
totals change when a key's winner moves onto, off or within it.

The computation is a batch replay of the whole log, without replaying it
file by file:

1. per key and file, the best change in that file;
2. per key in file order, the best change of all earlier files (a running
   max); where a file's best change beats it, the key's winner moves;
3. each move takes the old winner's units and value off its product and puts
   the new winner's on its product;
4. per product in file order, running sums of those deltas give the totals
   after each file; files whose deltas cancel exactly are not emitted.

Both running scans split hot keys and hot products over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import is_delete
from tideline.operators.changes import winner_struct
from tideline.operators.keyed import max_before, running_sums

# Exact type for value deltas: each line value is converted once, so a product
# that loses all its rows ends at exactly zero.
EXACT = "decimal(38,12)"


def report_changes_by_file(valid: DataFrame) -> DataFrame:
    """(landing_file, processed, productno, total_quantity_sold, total_sales_value) after each file.

    `valid` holds bronze-shaped valid changes plus `landing_file` and
    `EventProcessedUtcTime`.
    """
    file_order = F.struct(F.col("EventProcessedUtcTime").alias("processed"), F.col("landing_file").alias("file"))
    per_file = valid.groupBy("id", file_order.alias("_file")).agg(F.max(winner_struct()).alias("w"))
    scanned = max_before(per_file, "id", "_file", "w")
    prev = F.col("_prefix_w")
    moves = scanned.filter(prev.isNull() | (F.col("w") > prev))

    def side(winner, sign: int):
        live = winner.isNotNull() & ~is_delete(winner["o"]["op"])
        after = winner["o"]["after"]
        qty = after["quantity"]
        value = after["price"] * after["quantity"]
        return F.when(live, F.struct(
            after["productno"].alias("productno"),
            (F.lit(sign) * qty).alias("dq"),
            (F.lit(sign) * value.cast(EXACT)).alias("dx"),
        ))

    sides = moves.select("_file", F.explode(F.array(side(prev, -1), side(F.col("w"), 1))).alias("s"))
    deltas = sides.filter(F.col("s").isNotNull()).groupBy("_file", F.col("s.productno").alias("productno")).agg(
        F.sum("s.dq").alias("dq"), F.sum("s.dx").alias("dx")
    )
    changed = deltas.filter((F.col("dq") != 0) | (F.col("dx") != 0))
    totals = running_sums(changed, "productno", "_file", ["dq", "dx"])
    return totals.select(
        F.col("_file.file").alias("landing_file"),
        F.col("_file.processed").alias("processed"),
        "productno",
        F.col("_prefix_dq").cast("bigint").alias("total_quantity_sold"),
        F.col("_prefix_dx").cast("double").alias("total_sales_value"),
    )
