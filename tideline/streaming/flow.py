"""The change flow run continuously: landing to bronze, and bronze to silver and gold.

Two streaming queries run side by side, each with its own checkpoint. The
first appends every new landing file to bronze exactly once; the second
reads bronze as a stream and merges each micro-batch into the replica,
refreshing the report after every batch. With `trigger={"availableNow":
True}` both take what is there and stop, which is how a scheduled run or a
catch-up works; with `{"processingTime": "1 minute"}` they keep running.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tideline.schemas import BRONZE_SCHEMA
from tideline.session import use_utc
from tideline.sources.landing import known_schema, read_landing
from tideline.streaming.bronze import start_bronze_stream
from tideline.streaming.lines import start_line_ingest
from tideline.streaming.publish import CatalogPublisher
from tideline.streaming.replica import ReplicaMerge, start_replica_stream
from tideline.streaming.store import ReplicaStore
from tideline.tables import make_folder


def start_flow(
    spark: SparkSession,
    landing_dir: str,
    fmt: str,
    include: Iterable[str],
    work_dir: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
    database: str = "shop_live",
) -> tuple[StreamingQuery, StreamingQuery, ReplicaStore]:
    """Start both streams; returns (bronze query, silver query, store of silver and gold versions).

    JSON landing is read with the declared schema and all fields that its files held when the flow was last
    started; records without an operation don't reach bronze.

    Bronze, silver and gold can be queried by name in `database`; silver and
    gold show the newest complete version.
    """
    use_utc(spark)
    schema = None if fmt == "parquet" else known_schema(spark, landing_dir, fmt, f"{work_dir}/landing_schema")
    landing = read_landing(spark, landing_dir, fmt, schema, streaming=True, max_files_per_trigger=files_per_batch)
    q_bronze = start_bronze_stream(
        landing, include, f"{work_dir}/bronze", f"{work_dir}/checkpoints/bronze", trigger=trigger,
        require_op=fmt != "parquet",
    )
    # Let bronze commit what is already there first: a file-stream reader
    # only follows the sink's commit log (and so never sees uncommitted
    # files) when that log exists as it starts.
    q_bronze.processAllAvailable()
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    store = ReplicaStore(spark, f"{work_dir}/replica")
    publisher = CatalogPublisher(spark, store, database, f"{work_dir}/bronze")
    merge = ReplicaMerge(store, quarantine_path=f"{work_dir}/quarantine", on_publish=publisher)
    q_silver = start_replica_stream(
        reader.parquet(f"{work_dir}/bronze"), merge, f"{work_dir}/checkpoints/silver", trigger=trigger
    )
    return q_bronze, q_silver, store


def start_line_flow(
    lines: DataFrame, include: Iterable[str], work_dir: str, trigger: dict | None = None, database: str = "shop_lines"
) -> tuple[StreamingQuery, StreamingQuery, StreamingQuery, ReplicaStore]:
    """The flow from a stream of the lines of growing JSON landing files (file_path, line_no, text).

    One stream takes lines into record files and sets apart what can't become a change; the two streams of
    `start_flow` go on from there. Returns all three, in that order, and the store.
    """
    spark, root = lines.sparkSession, f"{work_dir}/lines"
    make_folder(spark, f"{root}/records")
    taken = start_line_ingest(lines, root, f"{work_dir}/checkpoints/lines", trigger)
    taken.processAllAvailable()
    return taken, *start_flow(spark, f"{root}/records", "jsonl", include, work_dir, trigger, database=database)
