"""Table sinks: atomic publish, append, report export.

Tables are Parquet folders on the cluster's shared file system.  A published
table is a sequence of immutable versions ``<root>/<name>/v<N>``; the current
version is the highest one whose write committed (Spark writes the
``_SUCCESS`` marker last), so a reader sees either the previous or the new
version, never a partial one, and nothing is ever replaced or deleted.  File
system calls go through Hadoop's ``FileSystem`` API, which works the same on
local disks, HDFS and object stores.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from riskwise.session import checkpoint_root

#: Ending of the file beside a version that lists the partitions it replaces.
_PARTS = ".parts"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file atomically: a hidden temporary file, then a
    rename that fails if the target already exists."""
    fs, p = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise IOError(f"{path} exists already or could not be written")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _versions(spark: SparkSession, base: str) -> list[str]:
    return sorted(n for n in list_names(spark, base) if n.startswith("v") and n[1:].isdigit())


def _next_version(spark: SparkSession, base: str) -> str:
    """A name not used yet; what a failed write left has no ``_SUCCESS`` and is skipped by readers."""
    used = [n.removesuffix(_PARTS)[1:] for n in list_names(spark, base)]
    return f"v{max((int(n) for n in used if n.isdigit()), default=0) + 1:08d}"


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Highest committed version of a published table, or None."""
    base = table_dir(root, name)
    for version in reversed(_versions(spark, base)):
        if exists(spark, f"{base}/{version}/_SUCCESS"):
            return version
    return None


def publish_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and switch readers to it.

    Returns the path of the written version.
    """
    spark = df.sparkSession
    base = table_dir(root, name)
    path = f"{base}/{_next_version(spark, base)}"
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, root: str, name: str, part: Column, replaced: list | None = None,
                       within: list[str] | None = None) -> str:
    """Replace some partitions of a published table and leave the files of all others alone.

    ``part`` names each row's partition, by a day or a number.  The new version
    holds only the ``replaced`` partitions, also those that no row is left of;
    without a list it is the whole table.  Readers take each partition from the
    newest version that has it, so all of them change at one moment.  Rows are
    ranged by partition and the columns ``within`` it, so a large partition is
    written by several tasks.
    """
    spark = df.sparkSession
    base = table_dir(root, name)
    if replaced is not None and _parts_of(spark, base, current_version(spark, root, name)) is None:
        raise ValueError(f"{name} has no partitions to replace under {root}")
    version = _next_version(spark, base)
    # readers look at this list only once the version itself has committed
    write_text(spark, f"{base}/{version}{_PARTS}", json.dumps(
        {"schema": df.schema.jsonValue(), "replaced": None if replaced is None else [str(p) for p in replaced]}))
    (df.withColumn("_part", part.cast("string")).repartitionByRange("_part", *(within or [])).sortWithinPartitions("_part", *(within or []))
     .write.mode("errorifexists").partitionBy("_part").parquet(f"{base}/{version}"))
    return f"{base}/{version}"


def _parts_of(spark: SparkSession, base: str, version: str | None) -> dict | None:
    text = version and read_text(spark, f"{base}/{version}{_PARTS}")
    return json.loads(text) if text else None


def read_published(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
                   parts: list | None = None) -> DataFrame:
    """Read the current state of a published table, or only some of its partitions."""
    base, version = table_dir(root, name), current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"table {name} has not been published under {root}")
    newest = _parts_of(spark, base, version)
    if newest is None:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(f"{base}/{version}")
    schema = schema or T.StructType.fromJson(newest["schema"])
    wanted, covered, paths = parts and {str(p) for p in parts}, set(), []
    for version in reversed(_versions(spark, base)):
        if not exists(spark, f"{base}/{version}/_SUCCESS"):
            continue
        found = {n.removeprefix("_part="): n for n in list_names(spark, f"{base}/{version}") if n.startswith("_part=")}
        paths += [f"{base}/{version}/{n}" for p, n in found.items() if p not in covered and (parts is None or p in wanted)]
        replaced = _parts_of(spark, base, version)["replaced"]
        if replaced is None:
            break
        covered.update(replaced)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def published_or_empty(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    if current_version(spark, root, name) is None:
        return spark.createDataFrame([], schema)
    return read_published(spark, root, name, schema)


def rebuild_table(df: DataFrame, root: str, name: str, skip_if_empty: bool = False) -> str | None:
    """Replace a table whole with ``df``; optionally keep the old one when ``df`` is empty."""
    if skip_if_empty and df.isEmpty():
        return None
    return publish_table(df, root, name)


def write_event_log(df: DataFrame, path: str, time_col: str = "created_at", key: str = "id",
                    json_col: str = "properties") -> None:
    """Append events to a store partitioned by month, ordered by (time, id) in each file.

    A nested payload column is serialised to JSON text.  Rows are range
    partitioned on (time, id), so one month is written by many tasks and
    every file is sorted.
    """
    from pyspark.sql import functions as F

    out = df
    if json_col in df.columns and not isinstance(df.schema[json_col].dataType, T.StringType):
        out = out.withColumn(json_col, F.to_json(F.col(json_col)))
    out = out.withColumn("month", F.date_format(time_col, "yyyy-MM"))
    (out.repartitionByRange(F.col(time_col), F.col(key)).sortWithinPartitions("month", time_col, key)
     .write.mode("append").partitionBy("month").parquet(path))


def read_jdbc_range(spark: SparkSession, url: str, table: str, id_col: str, time_col: str,
                    day_start, day_end, after_id: int = 0, partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """Extract rows of a half-open day range above an id from a relational table.

    The ids that the wanted days hold are split into ``partitions`` parallel
    reads; the day filter and the id bound are pushed to the database.
    """
    opts = dict(properties or {})
    where = (f"{time_col} >= '{day_start}' AND {time_col} < '{day_end}' AND {id_col} > {int(after_id)}")
    bounds = spark.read.jdbc(url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table} WHERE {where}) b",
                             properties=opts).toDF("lo", "hi").first()
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds else (None, None)
    query = f"(SELECT * FROM {table} WHERE {where}) src"
    if lo is None:
        return spark.read.jdbc(url, query, properties=opts)
    return spark.read.jdbc(url, query, column=id_col, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=partitions, properties=opts)


def append_jdbc(df: DataFrame, url: str, table: str, schema: T.StructType | None = None,
                batch_rows: int = 10000, properties: dict | None = None) -> None:
    """Conform ``df`` to a declared schema and append it to a relational table."""
    out = df.to(schema) if schema is not None else df
    opts = {**(properties or {}), "batchsize": str(batch_rows)}
    out.write.mode("append").jdbc(url, table, properties=opts)


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` to ``path`` unless an earlier attempt already committed there.

    Spark writes a ``_SUCCESS`` marker when a write job commits, and an
    attempt that failed leaves only hidden temporary files.  So a retried
    batch either finds the marker and writes nothing (returns False) or
    appends its rows next to the hidden leftovers; nothing is deleted.
    """
    if exists(df.sparkSession, f"{path}/_SUCCESS"):
        return False
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def store_intermediate(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so that later steps start from files."""
    path = f"{checkpoint_root(df.sparkSession)}/{job}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str, schema: T.StructType | None = None,
                partition_by: list[str] | None = None) -> None:
    """Conform ``df`` to ``schema`` (if given) and append it to a Parquet table."""
    out = df.to(schema) if schema is not None else df
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a small report as header CSV or JSON lines (one file) to a new path."""
    out = df.coalesce(1).write.mode("errorifexists")
    if fmt == "csv":
        out.option("header", True).csv(path)
    elif fmt == "json":
        out.json(path)
    else:
        raise ValueError(f"unknown report format {fmt}")
