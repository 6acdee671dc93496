"""Growing JSON landing files, read line by line, into files of records.

A landing file is either JSON lines or one array spread over lines; only its first line tells.
Its lines may arrive in any number of batches and in any order, so each batch notes the form of
the files that begin in it, and lines that come before the first line of their file are held back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tideline.sources.landing import parse_error_reason, parse_records, records_of_lines
from tideline.tables import committed, move_written, path_exists

FORMS_MERGED = 50
"""Batches after which the forms of all files so far are written to one place."""

_FORMS = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("is_array", T.BooleanType())])


class LineIngest:
    """`foreachBatch` callable: lines (file_path, line_no, text) to record files under `<root>/records`.

    Each batch adds one folder of JSON lines, which appears in one step and never changes, so it can be read as
    a stream. Records that can't become changes are kept under `<root>/set_apart` with file, line, text and
    reason, and counted under `<root>/set_apart_counts`. Batches are numbered by the stream's checkpoint, which
    must be as old as `root`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _forms_before(self, batch_id: int) -> DataFrame:
        """The form of every file that began in an earlier batch."""
        merged = batch_id // FORMS_MERGED * FORMS_MERGED
        paths = [f"{self.root}/forms/batch={n}" for n in range(max(0, merged - FORMS_MERGED), batch_id)]
        whole, older = (f"{self.root}/forms/until={n}" for n in (merged, merged - FORMS_MERGED))
        if merged and not committed(self.spark, whole):
            before = paths[:FORMS_MERGED] + [older] * (merged > FORMS_MERGED)
            self.spark.read.schema(_FORMS).parquet(*before).write.mode("overwrite").parquet(whole)
        paths = paths[FORMS_MERGED:] + [whole] if merged else paths
        return self.spark.read.schema(_FORMS).parquet(*paths) if paths else self.spark.createDataFrame([], _FORMS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = f"batch={batch_id}"
        target = f"{self.root}/records/{name}"
        if path_exists(self.spark, target):  # the last thing that a batch writes
            return
        lines = batch.select("file_path", "line_no", "text")
        if batch_id:
            lines = lines.unionByName(self.spark.read.schema(lines.schema).parquet(f"{self.root}/held/batch={batch_id - 1}"))
        lines = lines.persist()
        starts = lines.where("line_no = 1").select("file_path", F.col("text").startswith("[").alias("is_array")).distinct()
        starts.write.mode("overwrite").parquet(f"{self.root}/forms/{name}")
        forms = self._forms_before(batch_id).union(self.spark.read.schema(_FORMS).parquet(f"{self.root}/forms/{name}")).distinct()
        known = lines.join(forms, "file_path", "left")
        known.where("is_array IS NULL").select(*lines.columns).write.mode("overwrite").parquet(f"{self.root}/held/{name}")

        parsed = parse_records(records_of_lines(known.where("is_array IS NOT NULL"))).withColumn("reason", parse_error_reason())
        set_apart = f"{self.root}/set_apart/{name}"
        parsed.where("reason IS NOT NULL").select("file_path", "line_no", "record", "reason").write.mode("overwrite").parquet(set_apart)
        self.spark.read.parquet(set_apart).groupBy("file_path", "reason").agg(F.count("*").alias("records")).write.mode(
            "overwrite").parquet(f"{self.root}/set_apart_counts/{name}")
        aside = f"{self.root}/unfinished/{name}"
        parsed.where("reason IS NULL").select("record").write.mode("overwrite").text(aside)
        move_written(self.spark, aside, target)
        lines.unpersist()


def start_line_ingest(lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Take a stream of landing lines into record files under `root`."""
    return (
        lines.writeStream.foreachBatch(LineIngest(lines.sparkSession, root)).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )
