"""Landing zone sources: change files as Parquet, JSON lines or one JSON array per file.

Two shapes of input are handled:

* Files in a landing folder, read with Spark's file sources (batch or
  stream). The format is chosen explicitly per folder: reading a JSON array
  in line mode loses its first record, and reading JSON lines in multi-line
  mode keeps only the first, both silently.
* The raw text lines of landing files (path, line number, text), for
  auditing and for replaying files line by line. A file whose first line
  starts with `[` is one JSON array spread over lines; every other file is
  JSON lines. Each non-empty line holds one record.

Records that are not complete JSON objects, or have no operation, are set
apart with a reason; a field with a value of the wrong JSON type reads as
null while the rest of its record survives.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.columns import is_json_object
from tideline.schemas import JSON_LANDING_SCHEMA, LANDED_ENVELOPE_SCHEMA
from tideline.session import ensure_checkpoint_dir
from tideline.tables import child_names

LANDING_FORMATS = ("parquet", "jsonl", "json_array")


def read_landing(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: T.StructType | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    evolve: bool = False,
) -> DataFrame:
    """Read a landing folder with a declared schema, as a batch or as a file stream.

    Every file is read once by a stream: the checkpoint of the query that
    consumes this DataFrame records the files already taken. The source file
    of each row is available as `_metadata.file_path`. With `evolve`, fields
    found in the files but not declared are added to the schema; a stream
    started (or restarted) this way reads a new source column for new
    records and null for older ones, while declared types never change.
    """
    if fmt not in LANDING_FORMATS:
        raise ValueError(f"unknown landing format {fmt!r}; expected one of {LANDING_FORMATS}")
    if schema is None:
        schema = LANDED_ENVELOPE_SCHEMA if fmt == "parquet" else JSON_LANDING_SCHEMA
    if evolve:
        schema = merge_schemas(schema, files_schema(spark, path, fmt))
    reader = spark.readStream if streaming else spark.read
    # Landing zones nest files by date and hour; every file below the folder counts.
    reader = reader.schema(schema).option("recursiveFileLookup", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.parquet(path)
    return reader.option("mode", "PERMISSIVE").option("multiLine", fmt == "json_array").json(path)


def files_schema(spark: SparkSession, path: str | list[str], fmt: str) -> T.StructType:
    """Schema of landing files or of all files in a landing folder, merged (a distributed inference)."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if fmt == "parquet":
        return reader.option("mergeSchema", "true").parquet(*([path] if isinstance(path, str) else path)).schema
    return reader.option("multiLine", fmt == "json_array").json(path).schema


def known_schema(spark: SparkSession, path: str, fmt: str, memory: str) -> T.StructType:
    """The declared schema and every field seen in a JSON landing folder so far.

    `memory` is a folder that keeps the schema and the names of the inspected files between calls, so each
    call inspects only new files, however old they look. The names of new files pass through the
    driver, as they do whenever Spark reads a folder.
    """
    runs = sorted(int(n.removeprefix("run=")) for n in child_names(spark, f"{memory}/schema") if n.startswith("run="))
    known, files = JSON_LANDING_SCHEMA, spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    if runs:
        known = T.StructType.fromJson(json.loads(spark.read.parquet(f"{memory}/schema/run={runs[-1]}").head()["schema"]))
    if child_names(spark, f"{memory}/files"):
        files = files.join(spark.read.schema("path string").parquet(f"{memory}/files"), "path", "left_anti")
    new = [r["path"] for r in files.collect()]
    if not new:
        return known
    try:
        known = merge_schemas(known, files_schema(spark, new, fmt))
    except AnalysisException as nothing:
        if nothing.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    # The schema first: a file counts as inspected only once its fields are kept.
    run = (runs or [0])[-1] + 1
    spark.createDataFrame([(known.json(),)], "schema string").coalesce(1).write.parquet(f"{memory}/schema/run={run}")
    spark.createDataFrame([(p,) for p in new], "path string").write.mode("append").parquet(f"{memory}/files")
    return known


def land_changes(
    envelopes: DataFrame, path: str, checkpoint: str, fmt: str = "json", trigger: dict | None = None
):
    """Write a stream of change envelopes to a landing folder, each record once (file sink + checkpoint).

    `fmt` is `json` (one envelope per line) or `parquet`. Returns the started query.
    """
    if fmt not in ("json", "parquet"):
        raise ValueError("landing files are written as json lines or parquet")
    return (
        envelopes.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def landing_records(lines: DataFrame) -> DataFrame:
    """Records of landing files given as text lines: (file_path, line_no, record).

    The format of each file is decided once from its first line; the per-file
    flags are a small aggregate joined back on the path (broadcast at run time
    by adaptive execution when they are small). Empty lines are not records.
    """
    first = lines.groupBy("file_path").agg(
        F.min_by(F.col("text").startswith("["), "line_no").alias("is_array")
    )
    return records_of_lines(lines.join(first, "file_path"))


def records_of_lines(lines: DataFrame) -> DataFrame:
    """Records of landing lines whose file is known to be an array or not (`is_array`)."""
    stripped = F.regexp_replace(F.regexp_replace("text", r"^\s*\[", ""), r"[,\]]\s*$", "")
    return lines.filter(F.length(F.trim("text")) > 0).select(
        "file_path", "line_no", F.when(F.col("is_array"), stripped).otherwise(F.col("text")).alias("record")
    )


def parse_records(records: DataFrame, schema: T.StructType = JSON_LANDING_SCHEMA) -> DataFrame:
    """Parse each record with the declared schema, adding `_readable` and the envelope fields.

    Unreadable records get null fields. A number field holding text reads as
    null and the rest of the record is kept.
    """
    readable = is_json_object("record")
    env = F.when(readable, F.from_json("record", schema, {"mode": "PERMISSIVE"}))
    return records.select("*", readable.alias("_readable"), env.alias("_env")).select(
        *[c for c in records.columns], "_readable", "_env.*"
    )


def _declarable(seen: T.DataType) -> T.DataType:
    """A column type that holds every value of a type seen in JSON."""
    if isinstance(seen, T.StructType):
        return T.StructType([T.StructField(f.name, _declarable(f.dataType)) for f in seen.fields])
    if isinstance(seen, T.ArrayType):
        return T.ArrayType(_declarable(seen.elementType))
    if isinstance(seen, (T.DecimalType, T.FloatType)):
        return T.DoubleType()
    return seen if isinstance(seen, (T.LongType, T.DoubleType, T.BooleanType)) else T.StringType()


def records_schema(records: DataFrame) -> T.StructType:
    """Union of all fields in the readable records, found by Spark in one aggregate."""
    readable = records.filter(is_json_object("record"))
    seen = readable.agg(F.schema_of_variant_agg(F.try_parse_json("record")).alias("seen")).head()["seen"]
    if not seen.startswith("OBJECT<"):
        return T.StructType([])
    return _declarable(T.DataType.fromDDL(seen.replace("OBJECT<", "STRUCT<")))


def start_record_ingest(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Parse a stream of landing text lines once and store the records, readable or not.

    All lines of a landing file must arrive together. Each micro-batch has its own
    folder `batch=<id>`, which a retry overwrites, so every file counts once.
    """

    def take(batch: DataFrame, batch_id: int) -> None:
        parse_records(landing_records(batch)).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return (
        lines.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def parse_error_reason():
    """Why a record cannot become a change: `not_json` or `no_op`; null when it can."""
    return F.when(~F.col("_readable"), F.lit("not_json")).when(F.col("op").isNull(), F.lit("no_op"))


def split_records(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(change records, set-apart records with file, line and reason)."""
    reason = parse_error_reason()
    changes = parsed.filter(reason.isNull())
    errors = parsed.filter(reason.isNotNull()).select("file_path", "line_no", reason.alias("reason"))
    return changes, errors


# --- leaf-level inspection of JSON records -----------------------------------------------

KIND_SCHEMA = "file_path string, path string, kind string, records bigint"


def _leaf_kinds_fn():
    """The per-batch walker for `mapInPandas`.

    Built inside a function so it is shipped to the Python workers by value
    and needs nothing of this package installed there.
    """

    def leaf_kinds_of_batches(batches):
        import json

        import pandas as pd

        def walk(prefix, value, out):
            if isinstance(value, dict):
                for k, v in value.items():
                    walk(f"{prefix}.{k}" if prefix else k, v, out)
                return
            if value is None:
                kind = "null"
            elif isinstance(value, bool):
                kind = "boolean"
            elif isinstance(value, int):
                kind = "integer"
            elif isinstance(value, float):
                kind = "fraction"
            elif isinstance(value, str):
                kind = "text"
            else:
                kind = "array"
            out[(prefix, kind)] = 1

        for pdf in batches:
            counts: dict = {}
            for fp, rec in zip(pdf["file_path"], pdf["record"]):
                try:
                    obj = json.loads(rec)
                except ValueError:
                    continue
                if not isinstance(obj, dict):
                    continue
                leaves: dict = {}
                walk("", obj, leaves)
                for path, kind in leaves:
                    key = (fp, path, kind)
                    counts[key] = counts.get(key, 0) + 1
            yield pd.DataFrame(
                [(f, p, k, n) for (f, p, k), n in counts.items()],
                columns=["file_path", "path", "kind", "records"],
            )

    return leaf_kinds_of_batches


def leaf_kinds(records: DataFrame) -> DataFrame:
    """Records per (file, leaf field path, JSON kind) over readable records.

    Kinds: text, integer, fraction (fraction or exponent), boolean, null, array.
    A null object is a leaf of kind null. The walk runs per Arrow batch in the
    tasks and emits pre-aggregated counts, which Spark sums per group.
    """
    readable = records.filter(is_json_object("record")).select("file_path", "record")
    return readable.mapInPandas(_leaf_kinds_fn(), KIND_SCHEMA).groupBy("file_path", "path", "kind").agg(
        F.sum("records").alias("records")
    )


def infer_landing_schema(records: DataFrame) -> DataFrame:
    """Inferred type per leaf path: STRING over DOUBLE over BIGINT over BOOLEAN.

    A path that is null in every record takes the type of the same field
    under `after` when there is one (a snapshot's `before` is always null),
    else STRING.
    """
    kinds = leaf_kinds(records).groupBy("path").agg(F.collect_set("kind").alias("kinds"))
    k = F.col("kinds")
    typ = (
        F.when(F.array_contains(k, "text") | F.array_contains(k, "array"), F.lit("STRING"))
        .when(F.array_contains(k, "fraction"), F.lit("DOUBLE"))
        .when(F.array_contains(k, "integer"), F.lit("BIGINT"))
        .when(F.array_contains(k, "boolean"), F.lit("BOOLEAN"))
    )
    # One row per field path: stored once so the joins below do not repeat the walk.
    ensure_checkpoint_dir(records.sparkSession)
    typed = kinds.select("path", typ.alias("type")).checkpoint(eager=True)
    # A path that is an object in some records and null in others is not a leaf.
    parents = typed.select(F.regexp_extract("path", r"^(.*)\.[^.]+$", 1).alias("parent")).distinct()
    typed = typed.join(parents, typed["path"] == parents["parent"], "left_anti")
    under_after = typed.filter(F.col("path").startswith("after.")).select(
        F.regexp_replace("path", r"^after\.", "").alias("_field"), F.col("type").alias("_after_type")
    )
    with_field = typed.withColumn("_field", F.regexp_replace("path", r"^[^.]+\.", ""))
    return with_field.join(under_after, "_field", "left").select(
        "path",
        F.coalesce(
            F.col("type"), F.when(F.col("path").contains("."), F.col("_after_type")), F.lit("STRING")
        ).alias("type"),
    )


# Declared leaf types of the landing envelope, by path.
def declared_leaf_types(schema: T.StructType = None) -> dict[str, str]:
    from tideline.schemas import ROW_TYPE, envelope_schema

    schema = schema or envelope_schema(ROW_TYPE, landed=True)
    out: dict[str, str] = {}

    def walk(prefix, st):
        for f in st.fields:
            p = f"{prefix}.{f.name}" if prefix else f.name
            if isinstance(f.dataType, T.StructType):
                walk(p, f.dataType)
            else:
                out[p] = f.dataType.simpleString().upper()

    walk("", schema)
    return out


def schema_drift(records: DataFrame, declared: dict[str, str] | None = None) -> DataFrame:
    """Per file and leaf path: fields outside the declared schema, and values of the wrong JSON type.

    `new_field` marks a path not declared; `type_mismatch` marks a declared
    number holding text, or a declared text field holding a number. Nulls
    never mismatch. The declared schema is a handful of paths and is passed
    as a literal map.
    """
    declared = declared or declared_leaf_types()
    kinds = leaf_kinds(records)
    parents = {p.rsplit(".", 1)[0] for p in declared if "." in p}
    dmap = F.create_map(*[x for kv in declared.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    dtype = dmap[F.col("path")]
    is_parent = F.col("path").isin(list(parents))
    issue = (
        F.when(dtype.isNull() & ~(is_parent & (F.col("kind") == "null")), F.lit("new_field"))
        .when(dtype.isin("BIGINT", "DOUBLE") & (F.col("kind") == "text"), F.lit("type_mismatch"))
        .when((dtype == "STRING") & F.col("kind").isin("integer", "fraction"), F.lit("type_mismatch"))
    )
    flagged = kinds.select("file_path", "path", issue.alias("issue"), "records").filter(F.col("issue").isNotNull())
    return flagged.groupBy("file_path", "path", "issue").agg(F.sum("records").cast("bigint").alias("records"))


def merge_schemas(known: T.StructType, seen: T.StructType) -> T.StructType:
    """Union of two envelope schemas: fields of `known` keep their types, new fields are appended.

    Used when a stream restarts: the declared schema gains the fields found in
    newly landed files, so the new column is read for new records and is null
    for older ones.
    """
    fields = []
    seen_by_name = {f.name: f for f in seen.fields}
    for f in known.fields:
        other = seen_by_name.get(f.name)
        if other is not None and isinstance(f.dataType, T.StructType) and isinstance(other.dataType, T.StructType):
            fields.append(T.StructField(f.name, merge_schemas(f.dataType, other.dataType), True, f.metadata))
        else:
            fields.append(f)
    names = {f.name for f in known.fields}
    fields.extend(f for f in seen.fields if f.name not in names)
    return T.StructType(fields)
