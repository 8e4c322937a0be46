"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

SOURCE_TABLES = ["users", "contents", "places", "property_mapping", "user_contents", "content_places",
                 "place_properties"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("haunts-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="haunts-tests-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="haunts-case-")


def normalize(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(normalize(x) for x in r) for r in df.collect())


def sql_rows(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(normalize(x) for x in r) for r in con.sql(sql).fetchall())


def write_sources(spark, folder: str, tables: dict) -> str:
    """Write small made-up source tables (lists of dicts) with the declared schemas."""
    from haunts.sources.schemas import SOURCES

    for name, rows in tables.items():
        schema = SOURCES[name].schema
        if name == "contents" and rows and "platform" in rows[0]:
            from pyspark.sql import types as T

            schema = T.StructType(schema.fields + [T.StructField("platform", T.StringType()),
                                                   T.StructField("platform_id", T.StringType())])
        full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
        spark.createDataFrame(full, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
