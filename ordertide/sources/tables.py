"""Reading the typed order table by path or by catalog name."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.schemas import ORDER_TABLE_SCHEMA


def quote_identifier(name: str) -> str:
    """A table name as a quoted SQL identifier.

    Each dot-separated part (``db.table``) is backquoted, with backquotes
    inside doubled; a name that already holds backquotes is taken as quoted.
    """
    if "`" in name:
        return name
    return ".".join("`" + part + "`" for part in name.split("."))


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    # Columns the schema declares but older files lack read as null; the
    # declared columns come first, in order, then any others.
    present = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    extra = [c for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*cols, *extra)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it knows it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def state_folder(path: str) -> str:
    return f"{path.rstrip('/')}/_state"


def read_state(spark: SparkSession, path: str) -> tuple[int, dict[str, list[str]]]:
    """The number of the table's newest state, and the entries it adds (``with``) and leaves out (``without``).

    Number 0 is a table of which no part was ever replaced.
    """
    fs, folder = file_system(spark, state_folder(path))
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    newest = max((n for n in names if n.isdigit()), default=None)
    if newest is None:
        return 0, {"with": [], "without": []}
    jvm = spark.sparkContext._jvm
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, newest))
    try:
        return int(newest), json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def table_entries(spark: SparkSession, path: str) -> list[str]:
    """The files and folders in the table's folder that hold its present rows."""
    state = read_state(spark, path)[1]
    fs, folder = file_system(spark, path)
    names = sorted(f.getPath().getName() for f in fs.listStatus(folder))
    left_out = set(state["without"])
    return [n for n in names if n[0] not in "_." and n not in left_out] + state["with"]


def read_entries(spark: SparkSession, path: str, entries: Sequence[str], schema: StructType = ORDER_TABLE_SCHEMA) -> DataFrame:
    """The rows of some entries of the table."""
    if not entries:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    return reader.parquet(*[f"{path.rstrip('/')}/{e}" for e in entries])


def read_order_table(
    spark: SparkSession,
    path: str,
    *,
    fmt: str = "parquet",
    missing_ok: bool = False,
    schema: StructType = ORDER_TABLE_SCHEMA,
) -> DataFrame:
    """Every row of the order table at ``path``, with the columns of ``schema``.

    Parquet files written before a column was added show it as null. With
    ``missing_ok`` a missing table gives zero rows with the table's columns
    instead of an error.
    """
    try:
        if fmt != "parquet":
            return _conform(spark.read.format(fmt).load(path), schema)
        if read_state(spark, path)[0]:
            return read_entries(spark, path, table_entries(spark, path), schema)
        # Every micro-batch has a folder of its own.
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as exc:
        if missing_ok and _is_missing_path(exc):
            return spark.createDataFrame([], schema)
        raise


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows that jobs have stored at ``path``; none where no batch has been written yet."""
    try:
        stored = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as exc:
        if _is_missing_path(exc):
            return spark.createDataFrame([], schema)
        raise
    names = [f.name for f in (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields]
    return stored.select(*names)


def _is_missing_path(exc: AnalysisException) -> bool:
    cond = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    code = cond() if cond else None
    return code == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc)


def table_exists_at(spark: SparkSession, path: str, *, fmt: str = "parquet") -> bool:
    """Whether a table can be read at ``path``."""
    try:
        spark.read.format(fmt).load(path)
        return True
    except AnalysisException as exc:
        if _is_missing_path(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def _normal_path(p: str) -> str:
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
            break
    return p.rstrip("/")


def registered_location(spark: SparkSession, name: str) -> str | None:
    """Where catalog table ``name`` keeps its data, or None when it is not registered."""
    ident = quote_identifier(name)
    if not spark.catalog.tableExists(ident):
        return None
    for row in spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": ident}).collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def registered_over(spark: SparkSession, name: str, path: str) -> bool:
    """Whether ``name`` is registered as a table over ``path``."""
    loc = registered_location(spark, name)
    return loc is not None and _normal_path(loc) == _normal_path(path)


def resolve_order_table(
    spark: SparkSession,
    name: str,
    path: str,
    *,
    fmt: str = "parquet",
    missing_ok: bool = False,
) -> DataFrame:
    """The order table through catalog name ``name`` if registered over ``path``, else by path.

    A name registered over another location names a different table, so
    the path is read instead, as it is when parts of the table were replaced.
    """
    ident = quote_identifier(name)
    if registered_over(spark, name, path) and not (fmt == "parquet" and read_state(spark, path)[0]):
        # Files appended since registration become visible after a refresh.
        spark.catalog.refreshTable(ident)
        return _conform(spark.table(ident), ORDER_TABLE_SCHEMA)
    return read_order_table(spark, path, fmt=fmt, missing_ok=missing_ok)
