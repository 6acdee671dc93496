"""Writing, versioning and publishing the layer tables.

Tables are plain Parquet folders under a work folder, registered in Spark's
catalog with declared column types, comments and a layer tag. A table that
is replaced as a whole (silver, gold) is written to a new version folder and
the catalog entry is switched to it only once the write has committed, so a
reader sees either the old or the new table, never a half-written one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Cap on rows per output file, so one dominant partition value (a country
# holding most rows) still yields files of bounded size.
MAX_RECORDS_PER_FILE = 5_000_000


def write_partitioned(
    df: DataFrame, path: str, partition_by: str | None = "country", mode: str = "append", order_by: Sequence[str] = ()
) -> None:
    """Write Parquet, laid out by `partition_by`, with the rows of each file in order if asked.

    Rows are first rebalanced on the partition column: adaptive execution
    splits a skewed value over several tasks instead of sending it to one, and
    merges small ones, so each value gets few, well-sized files.
    """
    writer_df = df.hint("rebalance", partition_by) if partition_by else df.hint("rebalance")
    if order_by:
        writer_df = writer_df.sortWithinPartitions(*order_by)
    w = writer_df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers of the committed `v=<n>` folders under `root`, ascending."""
    jvm = spark.sparkContext._jvm
    jroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = jroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jroot):
        return []
    out = []
    for st in fs.listStatus(jroot):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            try:
                n = int(name[2:])
            except ValueError:
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(n)
    return sorted(out)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it doesn't exist."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(jpath)] if fs.exists(jpath) else []


def make_folder(spark: SparkSession, path: str) -> None:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jpath)


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file in one step; False if there is one of that name.

    The text is written aside and renamed without overwriting, as Spark does for the
    batches of a stream, so of several writers one succeeds and readers never see half a file.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    target = fs.makeQualified(target)
    aside = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    out = fs.create(aside)
    out.write(text.encode())
    out.close()
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(aside, target, no_options)
    except Py4JJavaError as e:
        fs.delete(aside, False)
        if "FileAlreadyExists" in e.java_exception.getClass().getName():
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def move_written(spark: SparkSession, source: str, target: str) -> None:
    """Let a folder this process wrote appear under another name, in one step on stores that rename folders so."""
    jvm = spark.sparkContext._jvm
    old, new = (jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    fs = new.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"cannot rename {source} to {target}")


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote itself (callers pass only such paths)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version}"


def ddl_columns(columns: Sequence[tuple]) -> str:
    parts = []
    for name, dtype, comment in columns:
        c = comment.replace("'", "\\'")
        parts.append(f"`{name}` {dtype.simpleString().upper()} COMMENT '{c}'")
    return ", ".join(parts)


def publish_table(
    spark: SparkSession,
    name: str,
    path: str,
    columns: Sequence[tuple],
    partition_by: str | None = None,
    comment: str = "",
    properties: dict[str, str] | None = None,
) -> None:
    """Register (or re-point) a catalog table over a Parquet folder.

    Columns carry declared types and comments; `properties` hold the layer tag
    and similar flags. The declared column order is kept as a property,
    because the catalog lists partition columns last.

    A partitioned table is registered anew: the catalog would otherwise keep the
    old version's partitions beside the new ones, and with them stale rows.
    The data of both versions stays in place.
    """
    props = dict(properties or {})
    props["declared_columns"] = ",".join(c[0] for c in columns)
    prop_sql = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    db = name.split(".")[0] if "." in name else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    if partition_by and spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {name}")  # an external table: only its entry goes
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({prop_sql})")
    else:
        part = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        spark.sql(
            f"CREATE TABLE {name} ({ddl_columns(columns)}) USING parquet {part} "
            f"LOCATION '{path}' COMMENT '{comment}' TBLPROPERTIES ({prop_sql})"
        )
    if partition_by and any(c.isPartition for c in spark.catalog.listColumns(name)):
        # Folders written by a streaming file sink are listed through the sink's
        # commit log; the catalog does not track their partitions.
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {name}")


def publish_view(spark: SparkSession, name: str, query: str, comment: str = "", properties: dict[str, str] | None = None) -> None:
    """Let a catalog view read `query` from now on.

    An existing view is switched in one step: whoever reads it by name meets the old
    rows or the new ones, never a missing table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER VIEW {name} AS {query}")
        return
    props = ", ".join(f"'{k}' = '{v}'" for k, v in (properties or {}).items())
    spark.sql(f"CREATE VIEW {name} COMMENT '{comment}' {f'TBLPROPERTIES ({props})' if props else ''} AS {query}")


def describe_published(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per column of each published table: layer, position, name, type, partition flag.

    `tables` maps a layer name to a catalog table name. Reads only catalog
    metadata; positions follow the declared order.
    """
    rows = []
    for layer, name in tables.items():
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        order = props.get("declared_columns", "").split(",")
        cols = {c.name: c for c in spark.catalog.listColumns(name)}
        for pos, col in enumerate(order, start=1):
            c = cols[col]
            rows.append((layer, pos, c.name, c.dataType.upper(), bool(c.isPartition)))
    return spark.createDataFrame(
        rows, "layer string, position int, column_name string, data_type string, is_partition boolean"
    )


def preview_table(spark: SparkSession, name: str, n: int = 100) -> DataFrame:
    """Any n rows of a table, as an analyst's quick look; the limit is pushed into the scan."""
    return spark.table(name).limit(n)


def stage_temporary(df: DataFrame, name: str) -> DataFrame:
    """Give an intermediate step a name without storing it (a temporary view)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def read_table_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Read the new rows of a Parquet table folder as a stream.

    A folder written by a streaming file sink is read through its commit log,
    so only committed files are seen.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_layer(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a layer folder with its declared schema, columns in declared order.

    Parquet partitioning lists the partition column last; the select puts it
    back in place.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
