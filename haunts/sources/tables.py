"""Reading the app's source tables.

A source is a folder holding one Parquet dataset per table
(``<folder>/<table>.parquet``), or a JDBC connection given by the caller.
Reads are lazy: only the columns a plan uses are scanned, and filters on
them reach the Parquet reader.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haunts.sources.schemas import SOURCE_ORDER, SOURCES, TableSpec


class SourceError(ValueError):
    """A source table is missing, incomplete or empty."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, spec: TableSpec, optional: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns with their declared types.

    Every declared column must exist; ``optional`` columns that are present
    pass through, absent ones are left out.
    """
    present = set(df.columns)
    missing = [c for c in spec.columns if c not in present]
    if missing:
        raise SourceError(f"table {spec.name!r} lacks declared column(s): {', '.join(missing)}")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    cols += [F.col(c) for c in optional if c in present]
    return df.select(*cols)


def scan_table(spark: SparkSession, source_dir: str, name: str, *, optional: tuple[str, ...] = (),
               require_rows: bool = False) -> DataFrame:
    """Read one source table with its declared schema.

    ``optional`` names extra columns kept when present (``platform`` and
    ``platform_id`` of contents came with a later app version). With
    ``require_rows`` an empty table is an error; that check is an action.
    """
    if name not in SOURCES:
        raise SourceError(f"unknown source table {name!r}")
    try:
        raw = spark.read.parquet(table_path(source_dir, name))
    except Exception as exc:  # AnalysisException: path does not exist
        raise SourceError(f"source table {name!r} cannot be read: {exc}") from exc
    df = _conform(raw, SOURCES[name], optional)
    if require_rows and df.isEmpty():
        raise SourceError(f"source table {name!r} holds no rows")
    return df


CONTENT_OPTIONAL = ("platform", "platform_id")


def scan_sources(spark: SparkSession, source_dir: str, *, require_rows: bool = False,
                 names: tuple[str, ...] = SOURCE_ORDER) -> dict[str, DataFrame]:
    """The source tables ``names`` (all seven by default); one unreadable table fails the whole set."""
    tables = {}
    for name in names:
        optional = CONTENT_OPTIONAL if name == "contents" else ()
        tables[name] = scan_table(spark, source_dir, name, optional=optional, require_rows=require_rows)
    return tables


def scan_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None,
               *, partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Run ``query`` in a JDBC database and return its rows as a DataFrame.

    Connection settings (user, password, driver) come from ``properties``.
    Give a numeric ``partition_column`` with bounds to split the read over
    ``num_partitions`` parallel connections.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) AS q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    else:
        reader = reader.option("query", query)
    return reader.load()


def key_range_predicates(column: str, parts: int = 16) -> list[str]:
    """WHERE clauses that split a string key column into ``parts`` contiguous ranges.

    Bounds are whole uuids spread evenly over the key space, which a database
    accepts for uuid columns as for text; the first range also takes NULL and
    everything below, the last everything above, so every row falls in exactly
    one range.
    """
    bounds = [str(uuid.UUID(int=(i << 128) // parts)) for i in range(1, parts)]
    if not bounds:
        return ["1 = 1"]
    preds = [f"({column} < '{bounds[0]}' OR {column} IS NULL)"]
    preds += [f"({column} >= '{lo}' AND {column} < '{hi}')" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= '{bounds[-1]}'")
    return preds


def scan_jdbc_table(spark: SparkSession, url: str, name: str, properties: Mapping[str, str] | None = None,
                    parts: int = 16) -> DataFrame:
    """One source table read over JDBC by ``parts`` parallel connections.

    Tables keyed by uuid strings are split into key ranges; the property
    list, keyed by integers, is read by one connection.
    """
    spec = SOURCES.get(name)
    if spec is None:
        raise SourceError(f"unknown source table {name!r}")
    key = spec.keys[0][0]
    props = dict(properties or {})
    cols = ", ".join(spec.columns)
    table = f"(SELECT {cols} FROM {name}) AS src"
    if isinstance(spec.schema[key].dataType, T.StringType):
        raw = spark.read.jdbc(url, table, predicates=key_range_predicates(key, parts), properties=props)
    else:
        raw = spark.read.jdbc(url, table, properties=props)
    return _conform(raw, spec)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``, stored rows.

    Each count is a partial-then-final aggregate; the per-table one-row
    results are combined with ``unionByName``.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the seven sources with declared schemas and count their stored rows.

    Fails naming the table when one is missing, lacks a declared column or
    is empty.
    """
    tables = scan_sources(spark, source_dir, require_rows=True)
    return table_row_counts(tables)


# Reference SQL (DuckDB): stored rows per source table.
SCAN_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_ORDER)
