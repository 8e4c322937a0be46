"""Writing tables and publishing the star as one consistent set.

Parquet has no multi-table transaction. A published star is a *version*:
a folder holding one sub-folder per table plus a ``_manifest`` table that
lists each table's path and row count. The manifest is written last, by a
Spark job whose commit protocol makes it appear whole or not at all, so
readers that pick the newest manifest always see a complete set: the
previous one or the new one, never a mix. A version may point at the
table folders of an earlier version for tables it does not change.

A table may come with parts, named ``<table>.<part>``. Rows in ``added`` and ids
in ``removed`` change the table that they stand beside, so a small update needs
no new copy of it. Parts belong to the stored table and go when it is replaced.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.session import side_by_side
from haunts.sources.schemas import STAR, STAR_ORDER


class SinkError(ValueError):
    """A table does not fit its target."""


def check_columns(df: DataFrame, name: str, columns: Sequence[str]) -> None:
    """The frame must hold exactly ``columns``, in any order."""
    have, want = set(df.columns), set(columns)
    if have != want:
        missing = sorted(want - have)
        extra = sorted(have - want)
        raise SinkError(f"table {name!r}: missing columns {missing}, unexpected columns {extra}")


def overwrite_table(df: DataFrame, path: str, name: str, columns: Sequence[str], *,
                    skip_empty: bool = False, fmt: str = "parquet") -> bool:
    """Replace the table at ``path`` with ``df`` in ``columns`` order.

    With ``skip_empty`` an empty frame leaves the stored table as it is.
    Returns whether anything was written.
    """
    check_columns(df, name, columns)
    if skip_empty and df.isEmpty():
        return False
    df.select(*columns).write.mode("overwrite").format(fmt).save(path)
    return True


def new_version(root: str) -> str:
    """A fresh version folder under ``root``; names sort by creation time."""
    return f"{root.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame | str],
            expected: Sequence[str] = STAR_ORDER, check=None) -> str:
    """Write a new version of the table set under ``root`` and commit it.

    ``tables`` maps each name to a frame to write or to the path of an
    unchanged table of an earlier version. All names must be present and
    every frame must carry exactly its star columns before anything is
    written. Parts of tables may be among them. ``check``, if given, receives the written tables and raises to
    stop the commit. Returns the version folder.
    """
    missing = [t for t in expected if t not in tables]
    if missing:
        raise SinkError(f"cannot publish without table(s): {', '.join(missing)}")
    for name, t in tables.items():
        if isinstance(t, DataFrame) and name in STAR:
            check_columns(t, name, STAR[name].columns)
    version = new_version(root)
    expected = [*expected, *(n for n in tables if "." in n and n.partition(".")[0] in expected)]
    paths = {name: t for name, t in tables.items() if name in expected and isinstance(t, str)}
    writes = {}
    for name in expected:
        t = tables[name]
        if isinstance(t, DataFrame):
            cols = STAR[name].columns if name in STAR else t.columns
            path = f"{version}/{name}"
            writes[name] = (lambda t=t, cols=cols, path=path: t.select(*cols).write.mode("error").parquet(path))
            paths[name] = path
    side_by_side(writes)
    written = {name: spark.read.parquet(p) for name, p in paths.items()}
    if check is not None:
        check(written)
    parts = [written[n].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), F.lit(paths[n]).alias("path"), "row_count") for n in expected]
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    manifest.coalesce(1).write.mode("error").json(f"{version}/_manifest")
    return version


def manifest(spark: SparkSession, version: str) -> DataFrame:
    """Table name, path and row count of one committed version."""
    return spark.read.schema("table_name string, path string, row_count long").json(f"{version}/_manifest")


def latest_version(spark: SparkSession, root: str) -> str:
    """The newest committed version under ``root``."""
    found = (spark.read.schema("table_name string, path string, row_count long")
             .json(f"{root.rstrip('/')}/*/_manifest")
             .select(F.regexp_extract(F.input_file_name(), r"/(v[0-9]+-[0-9a-f]+)/_manifest/", 1).alias("v"))
             .agg(F.max("v")).first()[0])
    if not found:
        raise SinkError(f"no committed version under {root!r}")
    return f"{root.rstrip('/')}/{found}"


def read_version(spark: SparkSession, version: str) -> dict[str, DataFrame]:
    """The tables of one committed version, by name, with the changes that stand beside them."""
    stored = {name: spark.read.parquet(path) for name, path in version_paths(spark, version).items()}
    tables = {name: df for name, df in stored.items() if "." not in name}
    for name, df in tables.items():
        if f"{name}.removed" in stored:
            df = df.unionByName(stored[f"{name}.added"]).join(stored[f"{name}.removed"], "id", "left_anti")
        tables[name] = df
    return tables


def version_paths(spark: SparkSession, version: str) -> dict[str, str]:
    """Folders of one committed version's tables and parts, to carry unchanged ones into the next."""
    return {r.table_name: r.path for r in manifest(spark, version).select("table_name", "path").collect()}


def replace_tables(paths: Mapping[str, str], changed: Mapping[str, DataFrame | str]) -> dict[str, DataFrame | str]:
    """``paths`` with the ``changed`` tables in place of the old ones and all their parts."""
    return {name: path for name, path in paths.items() if name.partition(".")[0] not in changed} | dict(changed)
