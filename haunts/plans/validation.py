"""Schema rules over the source extracts and over the published star.

Each rule of the app's schema (NOT NULL, keys, foreign keys, CHECKs) is a
Spark job returning its violations. ``validate_sources`` runs them all,
counts violations per table and rule, and splits every table into a
quarantine of violating rows and the remaining rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.operators.checks import (
    coordinates_rule,
    duplicate_keys,
    fails,
    key_text,
    null_counts,
    orphan_values,
    violating_groups,
    whole_match,
)
from haunts.session import fresh_dir, materialize, side_by_side
from haunts.sources.schemas import (
    CATEGORY_TYPES,
    EMAIL_PATTERN,
    FOUND_US_SOURCES,
    SOURCE_ORDER,
    SOURCES,
    STAR,
    STAR_ORDER,
)
from haunts.sources.tables import scan_sources


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def null_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every NOT NULL column of the seven sources, zeros included."""
    return _union([null_counts(tables[t], t, SOURCES[t].required) for t in SOURCE_ORDER])


def duplicate_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary and unique key values held by more than one stored row."""
    return _union([duplicate_keys(tables[t], t, list(k)) for t in SOURCE_ORDER for k in SOURCES[t].keys])


def orphan_reference_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Link-table values that their parent table does not hold."""
    return _union([orphan_values(tables[t], t, col, tables[parent], parent, pcol)
                   for t in SOURCE_ORDER for col, parent, pcol in SOURCES[t].foreign_keys])


def coordinate_violations(places: DataFrame) -> DataFrame:
    """Places whose coordinates are half present or out of range."""
    return violating_groups(places, coordinates_rule(), ["id", "latitude", "longitude"])


def range_violations(places: DataFrame, place_properties: DataFrame) -> DataFrame:
    """Ratings outside 0 to 5 and ranks not above zero."""
    dec = "decimal(38,18)"
    rating = violating_groups(places, F.col("rating").between(0, 5), ["id", "rating"]).select(
        F.lit("places").alias("table_name"), F.col("id").alias("row_key"), F.lit("rating").alias("column_name"),
        F.col("rating").cast(dec).alias("value"), "rows")
    rank = violating_groups(place_properties, F.col("rank") > 0,
                            [key_text(["place_id", "property_id"]).alias("row_key"), "rank"]).select(
        F.lit("place_properties").alias("table_name"), "row_key", F.lit("rank").alias("column_name"),
        F.col("rank").cast(dec).alias("value"), "rows")
    return rating.unionByName(rank)


def _value_violations(df: DataFrame, table: str, col: str, rule: Column, with_length: bool = False) -> DataFrame:
    g = violating_groups(df, rule, [F.col(col).alias("value")])
    extra = [F.char_length("value").cast("int").alias("char_length")] if with_length else []
    return g.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", *extra, "rows")


def allowed_value_violations(users: DataFrame, property_mapping: DataFrame) -> DataFrame:
    """Category and acquisition-channel values outside the fixed lists (exact comparison)."""
    return (_value_violations(property_mapping, "property_mapping", "category_type",
                              F.col("category_type").isin(*CATEGORY_TYPES))
            .unionByName(_value_violations(users, "users", "found_us_source",
                                           F.col("found_us_source").isin(*FOUND_US_SOURCES))))


def length_violations(places: DataFrame, property_mapping: DataFrame) -> DataFrame:
    """Emoji outside 1-8 code points and country codes over 2."""
    return (_value_violations(property_mapping, "property_mapping", "emoji",
                              F.char_length("emoji").between(1, 8), True)
            .unionByName(_value_violations(places, "places", "country_code",
                                           F.char_length("country_code") <= 2, True)))


def email_format_violations(users: DataFrame) -> DataFrame:
    """Emails that do not match the app's pattern over their whole value."""
    return violating_groups(users, whole_match("email", EMAIL_PATTERN), ["id", "email"])


def time_order_violations(place_properties: DataFrame) -> DataFrame:
    """Validity periods that end before they start."""
    rule = F.col("end_at").isNull() | (F.col("end_at") >= F.col("start_at"))
    return violating_groups(place_properties, rule, ["place_id", "property_id", "start_at", "end_at"])


# Row-level flags for validate_sources: one boolean column per rule.

def _row_rules(tables: Mapping[str, DataFrame], name: str) -> tuple[DataFrame, list[str]]:
    spec = SOURCES[name]
    df = tables[name]
    flags: dict[str, Column] = {
        "not_null": reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.required]),
    }
    # Only keys are shuffled. The broken ones are written first, so that Spark sees how few they are and
    # brings them to the rows in place of moving whole rows.
    dup_cols = []
    for i, key in enumerate(spec.keys):
        k = list(key)
        repeated = (tables[name].where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in k]))
                    .groupBy(*k).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
                    .select(*k, F.lit(True).alias(f"_dup{i}")))
        df = df.join(materialize(repeated, f"repeated_{name}"), k, "left")
        dup_cols.append(F.coalesce(F.col(f"_dup{i}"), F.lit(False)))
    flags["duplicate_key"] = reduce(lambda a, b: a | b, dup_cols)
    if spec.foreign_keys:
        orphan_cols = []
        for i, (col, parent, pcol) in enumerate(spec.foreign_keys):
            held = tables[name].select(col).where(F.col(col).isNotNull()).distinct()
            lost = held.join(tables[parent].select(F.col(pcol).alias(col)), col, "left_anti").withColumn(f"_lost{i}", F.lit(True))
            df = df.join(materialize(lost, f"orphans_{name}"), col, "left")
            orphan_cols.append(F.col(f"_lost{i}").isNotNull())
        flags["orphan"] = reduce(lambda a, b: a | b, orphan_cols)
    if name == "users":
        flags["allowed_value"] = fails(F.col("found_us_source").isin(*FOUND_US_SOURCES))
        flags["email_format"] = fails(whole_match("email", EMAIL_PATTERN))
    if name == "places":
        flags["coordinates"] = fails(coordinates_rule())
        flags["rating_range"] = fails(F.col("rating").between(0, 5))
        flags["length"] = fails(F.char_length("country_code") <= 2)
    if name == "property_mapping":
        flags["allowed_value"] = fails(F.col("category_type").isin(*CATEGORY_TYPES))
        flags["length"] = fails(F.char_length("emoji").between(1, 8))
    if name == "place_properties":
        flags["rank_range"] = fails(F.col("rank") > 0)
        flags["time_order"] = fails(F.col("end_at").isNull() | (F.col("end_at") >= F.col("start_at")))
    cols = tables[name].columns
    flagged = df.select(*cols, F.struct(*[v.alias(k) for k, v in flags.items()]).alias("_rules"))
    return flagged, list(flags)


# Set-aside rows keep their NULLs and microseconds.
_ROW_JSON = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def validate_sources(tables: Mapping[str, DataFrame], out_dir: str | None = None) -> DataFrame:
    """Violations per table and rule, zeros included.

    With ``out_dir``, also writes ``quarantine`` (table_name, rule, row as
    JSON) holding every violating row once per broken rule, and
    ``clean/<table>`` with each table's remaining rows unchanged. Each
    table's flags are computed once and written before both outputs read
    them.
    """
    def one(name: str) -> DataFrame:
        flagged, rules = _row_rules(tables, name)
        spark = flagged.sparkSession
        if out_dir is not None:
            flagged_path = f"{out_dir}/_flagged/{name}"
            flagged.write.mode("overwrite").parquet(flagged_path)
            flagged = spark.read.parquet(flagged_path)
            cols = tables[name].columns
            broken = F.filter(F.array(*[F.when(F.col("_rules")[r], F.lit(r)) for r in rules]),
                              lambda x: x.isNotNull())
            (flagged.where(F.size(broken) > 0)
             .select(F.explode(broken).alias("rule"), F.to_json(F.struct(*cols), _ROW_JSON).alias("row"))
             .write.mode("overwrite").parquet(f"{out_dir}/quarantine/table_name={name}"))
            ok = reduce(lambda a, b: a & b, [~F.col("_rules")[r] for r in rules])
            flagged.where(ok).select(*cols).write.mode("overwrite").parquet(f"{out_dir}/clean/{name}")
        agg = flagged.agg(*[F.count_if(F.col("_rules")[r]).alias(r) for r in rules])
        return agg.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
            for r in rules])).alias("s")).select("s.*")

    # The seven tables are independent; with an output folder their writes run side by side.
    counts = side_by_side({name: (lambda n=name: one(n)) for name in SOURCE_ORDER})
    return _union([counts[name] for name in SOURCE_ORDER])


def _repeated_key_rows(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Rows that share the value of at least one of ``keys`` with another row, as column ``unique``."""
    repeated = []
    for i, key in enumerate(keys):
        again = (df.where(F.col(key[0]).isNotNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("_c"))
                 .where(F.col("_c") > 1).select(*key, F.lit(True).alias(f"_d{i}")))
        df = df.join(again, list(key), "left")
        repeated.append(F.col(f"_d{i}").isNotNull())
    return df.agg(F.count_if(reduce(lambda a, b: a | b, repeated)).alias("unique"))


def _foreign_key_rows(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows with a key that its dimension lacks or a missing mandatory key, as column ``foreign_key``.

    The distinct keys are looked up in the dimensions; the fact itself only
    meets those not found, which a sound star has none of.
    """
    fact, bad = star_tables["interactions"], []
    for i, (col, parent, pcol) in enumerate(STAR["interactions"].foreign_keys):
        keys = star_tables["interactions"].select(col).where(F.col(col).isNotNull()).distinct()
        unknown = keys.join(star_tables[parent].select(F.col(pcol).alias(col)), col, "left_anti")
        fact = fact.join(unknown.withColumn(f"_u{i}", F.lit(True)), col, "left")
        bad.append(F.col(f"_u{i}").isNotNull())
        if col in ("user_id", "content_id"):
            bad.append(F.col(col).isNull())
    return fact.agg(F.count_if(reduce(lambda a, b: a | b, bad)).alias("foreign_key"))


def validate_star(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key, foreign-key and width rules of the five star tables, zeros included.

    One grouping by id answers every rule that doesn't need another key.
    """
    out = []

    def rules(table: str, counts: DataFrame) -> None:
        out.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.coalesce(F.col(rule), F.lit(0)).cast("long").alias("violations"))
            for rule in counts.columns])).alias("s")).select("s.*"))

    for name in STAR_ORDER:
        spec, df = STAR[name], star_tables[name]
        n = df.agg(F.count(F.lit(1))).scalar()
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.required])
        too_wide = fails(F.char_length("country_code") <= 2) if name == "places" else F.lit(False)
        by_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing"),
                                     F.count_if(too_wide).alias("wide"))
        found = [F.sum("missing").alias("not_null"),
                 (2 * (F.sum("rows") - F.count_if(F.col("id").between(1, n)))).alias("gap_free")]
        if name == "places":
            found.append(F.sum("wide").alias("width"))
        if list(map(list, spec.keys)) == [["id"]]:
            found.append(F.sum(F.when(F.col("id").isNotNull() & (F.col("rows") > 1), F.col("rows"))).alias("unique"))
        else:
            rules(name, _repeated_key_rows(df, spec.keys))
        rules(name, by_id.agg(*found))
    rules("interactions", _foreign_key_rows(star_tables))
    return _union(out)


# Jobs over a folder of source tables.

def null_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return null_violations(scan_sources(spark, source_dir))


def duplicate_key_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_key_violations(scan_sources(spark, source_dir))


def orphan_reference_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_reference_violations(scan_sources(spark, source_dir))


def coordinate_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return coordinate_violations(scan_sources(spark, source_dir, names=("places",))["places"])


def range_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = scan_sources(spark, source_dir, names=("places", "place_properties"))
    return range_violations(t["places"], t["place_properties"])


def allowed_value_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = scan_sources(spark, source_dir, names=("users", "property_mapping"))
    return allowed_value_violations(t["users"], t["property_mapping"])


def length_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = scan_sources(spark, source_dir, names=("places", "property_mapping"))
    return length_violations(t["places"], t["property_mapping"])


def email_format_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return email_format_violations(scan_sources(spark, source_dir, names=("users",))["users"])


def time_order_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_order_violations(scan_sources(spark, source_dir, names=("place_properties",))["place_properties"])


def validate_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the sources, writing quarantine and clean tables to a fresh work folder."""
    out = fresh_dir(spark, "validate_sources")
    counts = validate_sources(scan_sources(spark, source_dir), out)
    counts.write.parquet(f"{out}/violations")
    return spark.read.parquet(f"{out}/violations")


# Reference SQL (DuckDB) over the seven source tables as stored.

NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t in SOURCE_ORDER for c in SOURCES[t].required)

DUPLICATE_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, "
    f"concat_ws('|', {', '.join(c + '::VARCHAR' for c in k)}) AS key_value, count(*) AS copies FROM {t} "
    f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in k)} GROUP BY {', '.join(k)} HAVING count(*) > 1"
    for t in SOURCE_ORDER for k in SOURCES[t].keys)

ORPHAN_REFERENCE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS child_table, '{c}' AS child_column, '{p}' AS parent_table, {c}::VARCHAR AS missing_value, "
    f"count(*) AS child_rows FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) "
    f"GROUP BY {c}"
    for t in SOURCE_ORDER for c, p, pc in SOURCES[t].foreign_keys)

COORDINATE_VIOLATIONS_SQL = """
SELECT id, latitude, longitude, count(*) AS rows FROM places
WHERE NOT ((latitude IS NULL AND longitude IS NULL)
           OR (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180))
GROUP BY 1, 2, 3"""

RANGE_VIOLATIONS_SQL = """
SELECT 'places' AS table_name, id AS row_key, 'rating' AS column_name, rating::DECIMAL(38,18) AS value,
       count(*) AS rows
FROM places WHERE NOT (rating BETWEEN 0 AND 5) GROUP BY id, rating
UNION ALL
SELECT 'place_properties', concat_ws('|', place_id, property_id::VARCHAR), 'rank', rank::DECIMAL(38,18), count(*)
FROM place_properties WHERE NOT (rank > 0) GROUP BY place_id, property_id, rank"""

ALLOWED_VALUE_VIOLATIONS_SQL = f"""
SELECT 'property_mapping' AS table_name, 'category_type' AS column_name, category_type AS value, count(*) AS rows
FROM property_mapping WHERE category_type NOT IN ({', '.join(repr(v) for v in CATEGORY_TYPES)}) GROUP BY 3
UNION ALL
SELECT 'users', 'found_us_source', found_us_source, count(*)
FROM users WHERE found_us_source NOT IN ({', '.join(repr(v) for v in FOUND_US_SOURCES)}) GROUP BY 3"""

LENGTH_VIOLATIONS_SQL = """
SELECT 'property_mapping' AS table_name, 'emoji' AS column_name, emoji AS value,
       length(emoji)::INTEGER AS char_length, count(*) AS rows
FROM property_mapping WHERE NOT (length(emoji) BETWEEN 1 AND 8) GROUP BY emoji
UNION ALL
SELECT 'places', 'country_code', country_code, length(country_code)::INTEGER, count(*)
FROM places WHERE length(country_code) > 2 GROUP BY country_code"""

EMAIL_FORMAT_VIOLATIONS_SQL = """
SELECT id, email, count(*) AS rows FROM users
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}', 'i')
GROUP BY 1, 2"""

TIME_ORDER_VIOLATIONS_SQL = """
SELECT place_id, property_id, start_at, end_at, count(*) AS rows FROM place_properties
WHERE end_at < start_at GROUP BY 1, 2, 3, 4"""


def _validate_sources_sql() -> str:
    parts = []
    for t in SOURCE_ORDER:
        spec = SOURCES[t]
        rules = {"not_null": " OR ".join(f"{c} IS NULL" for c in spec.required)}
        dup = []
        for key in spec.keys:
            k = ", ".join(key)
            nn = " AND ".join(f"{c} IS NOT NULL" for c in key)
            dup.append(f"(({k}) IN (SELECT ({k}) FROM {t} WHERE {nn} GROUP BY {k} HAVING count(*) > 1))")
        rules["duplicate_key"] = " OR ".join(dup)
        if spec.foreign_keys:
            rules["orphan"] = " OR ".join(
                f"({c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))"
                for c, p, pc in spec.foreign_keys)
        if t == "users":
            rules["allowed_value"] = f"found_us_source NOT IN ({', '.join(repr(v) for v in FOUND_US_SOURCES)})"
            rules["email_format"] = (
                "NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}', 'i')")
        if t == "places":
            rules["coordinates"] = ("NOT ((latitude IS NULL AND longitude IS NULL) OR "
                                    "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180))")
            rules["rating_range"] = "NOT (rating BETWEEN 0 AND 5)"
            rules["length"] = "length(country_code) > 2"
        if t == "property_mapping":
            rules["allowed_value"] = f"category_type NOT IN ({', '.join(repr(v) for v in CATEGORY_TYPES)})"
            rules["length"] = "NOT (length(emoji) BETWEEN 1 AND 8)"
        if t == "place_properties":
            rules["rank_range"] = "NOT (rank > 0)"
            rules["time_order"] = "end_at < start_at"
        for r, cond in rules.items():
            parts.append(f"SELECT '{t}' AS table_name, '{r}' AS rule, count(*) FILTER (WHERE coalesce({cond}, false))"
                         f" AS violations FROM {t}")
    return " UNION ALL ".join(parts)


VALIDATE_SOURCES_SQL = _validate_sources_sql()
