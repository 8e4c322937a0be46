"""Warehouse upkeep: full refresh, copies, incremental merges, deletes and defaults."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.operators.joins import flag_listed
from haunts.operators.numbering import number_rows
from haunts.plans import changes
from haunts.plans.star import (STAR_SQL, Star, build_star, content_rows, fact_with_source_ids, fanout_counts, load_star,
                               place_rows, property_rows, save_counts, user_rows)
from haunts.plans.validation import validate_star
from haunts.session import Workspace, fresh_dir, materialize, side_by_side
from haunts.sources.schemas import SOURCES, STAR_ORDER
from haunts.sources.sinks import (SinkError, latest_version, manifest, publish, read_version, replace_tables,
                                   version_paths)
from haunts.sources.tables import scan_sources


class StarCheckError(RuntimeError):
    """The written star breaks a key, foreign-key or width rule."""


def require_valid_star(tables: Mapping[str, DataFrame], gaps_in: Collection[str] = ()) -> DataFrame:
    """Check the star's rules, raise when any has a violation, and return the counts.

    Ids of the tables ``gaps_in`` may leave numbers out. The counts are written once, so raising and returning read the same result.
    """
    counts = materialize(validate_star(tables), "star_rules")
    gap = F.col("table_name").isin(*gaps_in) & (F.col("rule") == "gap_free")
    bad = counts.where((F.col("violations") > 0) & ~gap).collect()  # at most one row per table and rule
    if bad:
        raise StarCheckError("star rule violations: " + ", ".join(
            f"{r.table_name}.{r.rule}={r.violations}" for r in bad))
    return counts


def refresh_warehouse(star: Star, target_root: str) -> tuple[str, DataFrame]:
    """Publish the star's five tables as one new version under ``target_root``.

    The written tables are checked before the version is committed; a
    failed check or a stop leaves the previous version in place. Tables that
    the star build wrote under ``target_root`` are published where they lie.
    Returns the version folder and the rule counts of the check.
    """
    spark = star.users.sparkSession
    checked: dict[str, DataFrame] = {}

    def check(tables: Mapping[str, DataFrame]) -> None:
        checked["counts"] = require_valid_star(tables)

    root, stored = star.once("stored", lambda: (None, {}))
    version = publish(spark, target_root, star.tables() | (stored if root == target_root else {}), check=check)
    return version, checked["counts"]


def table_counts(spark: SparkSession, version: str) -> DataFrame:
    """Rows per table of a committed version."""
    part = F.substring_index("table_name", ".", -1)
    change = F.when(part == "removed", -F.col("row_count")).otherwise(F.col("row_count"))
    return (manifest(spark, version).where(~part.isin("saves", "fanout"))
            .groupBy(F.substring_index("table_name", ".", 1).alias("table_name")).agg(F.sum(change).alias("row_count")))


# Bucket columns of the catalog copies. The fact goes by content, as single users and places own large shares of it.
BUCKET_BY = {"users": "id", "content": "id", "places": "id", "property": "id", "interactions": "content_id"}


def import_star_tables(tables: Mapping[str, DataFrame], database: str, location: str | None = None,
                       buckets: int | None = None, bucket_by: Mapping[str, str] = BUCKET_BY) -> DataFrame:
    """Copy tables into ``database`` as managed tables, replacing earlier copies.

    Creates the database when absent. Copies are bucketed (by content for
    the fact, by id for dimensions), so joins and aggregations on those keys
    over the copies need no shuffle. Returns the row count of each copy
    as read back from the catalog.
    """
    spark = next(iter(tables.values())).sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")

    def copy(name: str, df: DataFrame) -> None:
        if name in bucket_by:
            df = df.repartition(n, bucket_by[name])  # one file per bucket
        writer = df.write.mode("overwrite").format("parquet")
        if name in bucket_by:
            writer = writer.bucketBy(n, bucket_by[name]).sortBy(bucket_by[name])
        writer.saveAsTable(f"`{database}`.`{name}`")

    side_by_side({name: (lambda df=df, name=name: copy(name, df)) for name, df in tables.items()})
    parts = [spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_dimension(existing: DataFrame, fresh: DataFrame, key: str, name: str = "merged") -> DataFrame:
    """Upsert ``fresh`` rows (no ids) into a dimension with ids.

    Known keys keep their id and take the fresh attributes; new keys get
    ids after the current maximum, numbered by key; keys absent from
    ``fresh`` keep their old row. No id changes or is reused.
    """
    ids = existing.select("id", key)
    known = fresh.join(ids, key)
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    new = number_rows(fresh.join(ids, key, "left_anti"), [key], id_col="_n", name=name)
    new = new.select((F.col("_n") + top).alias("id"), *fresh.columns)
    kept = existing.join(fresh.select(key), key, "left_anti")
    cols = existing.columns
    return known.select(*cols).unionByName(new.select(*cols)).unionByName(kept.select(*cols))


def merge_users_dimension(existing: DataFrame, users: DataFrame) -> DataFrame:
    """A newer users extract merged into an existing users dimension."""
    return merge_dimension(existing, user_rows(users), "source_user_id", name="users_merge")


_UPDATED = {"users": (user_rows, "users", "source_user_id"), "content": (content_rows, "contents", "source_content_id"),
            "places": (place_rows, "places", "source_place_id"),
            "property": (property_rows, "property_mapping", "source_property_id")}


def publish_updatable(spark: SparkSession, root: str, sources: Mapping[str, DataFrame]) -> str:
    """Build the star, check it and publish it together with what :func:`update_star` compares newer extracts with."""
    star = build_star(sources)
    return publish(spark, root, {**star.tables(), **_counts_of(star)}, check=_require_valid)


def _require_valid(tables: Mapping[str, DataFrame]) -> None:
    require_valid_star({n: tables[n] for n in STAR_ORDER})


def _counts_of(star: Star) -> dict[str, DataFrame]:
    """The counted saves and fan-out that the fact of a star just built was derived from."""
    return {f"interactions.{name}": star.derived(name) for name in ("saves", "fanout")}


def _held_counts(sources: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {"interactions.saves": save_counts(sources["user_contents"], dimensions),
            "interactions.fanout": fanout_counts(sources["content_places"], sources["place_properties"], dimensions)}


#: Changes beside the fact are merged into a new copy of it once they are more than this share of its rows.
MERGE_FROM = 0.2


def update_star(spark: SparkSession, root: str, sources: Mapping[str, DataFrame]) -> str:
    """Bring the newest star under ``root`` up to date with newer extracts and publish it as the next version.

    Dimension rows keep their ids, new ones are numbered after them, and rows
    that the extracts no longer hold stay. Of the fact only the rows that
    changed are derived and written; the unchanged ones stay where they are
    stored. A star that was not published by :func:`publish_updatable`, or that
    lost rows in a delete since, has its fact derived anew once. Nothing is
    visible until the version is committed, so a stopped update can be run
    again, and repeating a finished one changes nothing.
    """
    version = latest_version(spark, root)
    before, paths = read_version(spark, version), version_paths(spark, version)
    work = Workspace(spark, "update", root=root.rstrip("/"))  # what is written here is published where it lies
    dimensions = side_by_side({
        name: (lambda n=name, rows=rows, t=table, key=key: work.write(
            merge_dimension(before[n], rows(sources[t]), key, name=f"{n}_merge"), n))
        for name, (rows, table, key) in _UPDATED.items()})
    if "interactions.saves" not in paths:
        star = build_star(sources, dimensions)
        return publish(spark, root, {**dimensions, "interactions": star.interactions, **_counts_of(star)}, check=_require_valid)

    held = side_by_side({n: (lambda n=n, df=df: work.write(df, n)) for n, df in _held_counts(sources, dimensions).items()})
    saves, fanout = side_by_side({k: (lambda k=k, keys=keys: work.write(changes.signed_difference(
        spark.read.parquet(paths[k]), held[k], keys), f"{k}-changed"))
        for k, keys in (("interactions.saves", changes.SAVE), ("interactions.fanout", changes.FANOUT))}).values()
    changed = work.write(changes.fact_changes(saves, held["interactions.fanout"], spark.read.parquet(paths["interactions.saves"]),
                                              fanout), "changed")
    stored = ever = spark.read.parquet(paths["interactions"])
    added_before = gone_before = None
    if "interactions.added" in paths:
        added_before, gone_before = (spark.read.parquet(paths[f"interactions.{p}"]) for p in ("added", "removed"))
        ever = stored.unionByName(added_before)
    # Ids of removed rows are not used again, as they may still stand beside the stored rows.
    added = changes.added_rows(changed, ever.agg(F.max("id")).first()[0] or 0)
    gone = changes.removed_ids(before["interactions"], changed)
    if added_before is not None:
        added, gone = added.unionByName(added_before), gone.unionByName(gone_before)
    parts = side_by_side({n: (lambda n=n, df=df: work.write(df, n))
                          for n, df in (("interactions.added", added), ("interactions.removed", gone))})
    # Rows stored earlier passed the check then, and no dimension loses rows here.
    require_valid_star({**dimensions, "interactions": parts["interactions.added"]}, gaps_in=["interactions"])
    written = [*dimensions, *held, *parts]
    if sum(p.count() for p in parts.values()) > MERGE_FROM * stored.count():
        work.write(stored.unionByName(parts["interactions.added"]).join(parts["interactions.removed"], "id", "left_anti"),
                   "interactions")
        written = [*dimensions, *held, "interactions"]
    work.drop("interactions.saves-changed", "interactions.fanout-changed", "changed")
    return publish(spark, root, {"interactions": paths["interactions"], **{n: f"{work.path}/{n}" for n in written}})


def _ids_agree(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> bool:
    """Whether no source id has two surrogate ids in the two stars, and no surrogate id two source ids."""
    def agree(name: str, key: str) -> bool:
        old, new = before[name].select("id", key), after[name].select(F.col("id").alias("_id"), F.col(key).alias("_key"))
        moved = old.join(new, F.col(key) == F.col("_key")).where("id <> _id").select("id")
        reused = old.join(new, F.col("id") == F.col("_id")).where(~F.col(key).eqNullSafe(F.col("_key"))).select("id")
        return moved.union(reused).isEmpty()

    return all(side_by_side({n: (lambda n=n, key=key: agree(n, key)) for n, (_, _, key) in _UPDATED.items()}).values())


def star_changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table before and after, and how many only one of the two stars holds.

    Rows are compared with source ids in place of surrogate ids. Repeated rows
    count as often as they occur; a changed row counts as removed and as added.
    """
    # Where both stars number the same things alike, as an update does, the short ids tell fact rows apart as well.
    alike = _ids_agree(before, after)
    facts = {id(t): t["interactions"] if alike else fact_with_source_ids(Star(**{n: t[n] for n in STAR_ORDER}))
             for t in (before, after)}
    counts = []
    for name in STAR_ORDER:
        old, new = ((facts[id(t)] if name == "interactions" else t[name]).drop("id") for t in (before, after))
        columns = old.columns
        both = old.select("*", F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
            new.select("*", F.lit(0).alias("_old"), F.lit(1).alias("_new")))
        rows = both.groupBy(*columns).agg(F.sum("_old").alias("old"), F.sum("_new").alias("new"))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
        counts.append(rows.agg(
            total(F.col("old")).alias("rows_before"), total(F.col("new")).alias("rows_after"),
            total(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("rows_removed"),
            total(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("rows_added"))
            .select(F.lit(name).alias("table_name"), "rows_before", "rows_after", "rows_removed", "rows_added"))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def _without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    return flag_listed(rows, ids, key, "_gone").where("NOT _gone").drop("_gone")


def _cleared(facts: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Facts with ``key`` NULL where it is among ``ids``."""
    kept = F.when(~F.col("_gone"), F.col(key)).alias(key)
    return flag_listed(facts, ids, key, "_gone").select([kept if c == key else F.col(c) for c in facts.columns])


def delete_users_cascade(tables: Mapping[str, DataFrame], doomed: DataFrame) -> dict[str, DataFrame]:
    """Remove users ``doomed`` (an ``id`` column) and, by the cascade rule, all their fact rows."""
    return {"users": _without(tables["users"], doomed, "id"), "interactions": _without(tables["interactions"], doomed, "user_id")}


def delete_places_set_null(tables: Mapping[str, DataFrame], doomed: DataFrame) -> dict[str, DataFrame]:
    """Remove places ``doomed`` (an ``id`` column) and clear the place key of their fact rows."""
    return {"places": _without(tables["places"], doomed, "id"), "interactions": _cleared(tables["interactions"], doomed, "place_id")}


def delete_content_and_properties(tables: Mapping[str, DataFrame], content: DataFrame,
                                  properties: DataFrame) -> dict[str, DataFrame]:
    """Remove content with all its fact rows, and properties, whose key is cleared in theirs.

    ``content`` and ``properties`` hold the ids to delete in column ``id``.
    """
    return {"content": _without(tables["content"], content, "id"), "property": _without(tables["property"], properties, "id"),
            "interactions": _cleared(_without(tables["interactions"], content, "content_id"), properties, "property_id")}


def apply_delete(spark: SparkSession, root: str, version: str, changed: Mapping[str, DataFrame]) -> str:
    """Publish ``changed`` tables as a version after ``version``; the other tables keep their folders.

    ``version`` must be the newest under ``root``: a change made to an older
    one would undo those made since.

    Changed tables are written together and committed by one manifest, so
    a dimension and its fact rows change in the same version.
    """
    newest = latest_version(spark, root)
    if newest.rpartition("/")[2] != version.rpartition("/")[2]:
        raise SinkError(f"{version} is not the newest version; start from {newest}")
    return publish(spark, root, replace_tables(version_paths(spark, version), changed))


def apply_defaults(df: DataFrame, columns: list[str], defaults: Mapping[str, Column]) -> DataFrame:
    """Fill omitted columns with their defaults; present columns keep their values, NULLs included."""
    present = set(df.columns)
    out = []
    for c in columns:
        if c in present:
            out.append(F.col(c))
        elif c in defaults:
            out.append(defaults[c].alias(c))
        else:
            raise ValueError(f"column {c!r} is omitted and has no default")
    return df.select(*out)


def insert_defaults(table: str, clock: Column) -> dict[str, Column]:
    """What the app's database fills into an insert of one source table that omits a column."""
    own = {"user_contents": {"status": F.lit("pending"), "is_deleted": F.lit(False)},
           "contents": {"status": F.lit("waiting")}, "places": {"photo_urls": F.array().cast("array<string>")},
           "property_mapping": {"is_active": F.lit(True)},
           "place_properties": {"priority": F.lit(0), "pinned": F.lit(False), "is_active": F.lit(True)}}
    return {**own.get(table, {}), "created_at": clock, "updated_at": clock}


def utc_instant(clock: dt.datetime) -> Column:
    """A UTC wall-clock time (or a time with a zone) as a timestamp, whatever the session's time zone."""
    clock = clock if clock.tzinfo else clock.replace(tzinfo=dt.UTC)
    return F.timestamp_micros(F.lit((clock - dt.datetime(1970, 1, 1, tzinfo=dt.UTC)) // dt.timedelta(microseconds=1)))


def fill_defaults(table: str, rows: DataFrame, clock: dt.datetime) -> DataFrame:
    """Inserts into one source table with every omitted column filled as the database would."""
    out = apply_defaults(rows, SOURCES[table].columns, insert_defaults(table, utc_instant(clock)))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SOURCES[table].schema.fields])


def fill_save_defaults(saves: DataFrame, clock: dt.datetime) -> DataFrame:
    """Saves with every omitted ``user_contents`` column filled as the database would."""
    return fill_defaults("user_contents", saves, clock)


# Jobs over a folder of source tables. Published versions go to a fresh
# folder under the shared work folder.

def published(star: Star) -> tuple[str, str, DataFrame]:
    """(root, version, rule counts) of the refresh of ``star``, published once per star.

    Copies, checks and deletes start from this version and leave it as it is.
    """
    def refresh() -> tuple[str, str, DataFrame]:
        root = star.once("stored", lambda: (None, {}))[0] or fresh_dir(star.users.sparkSession, "warehouse")
        return root, *refresh_warehouse(star, root)

    return star.once("published", refresh)


def branch(spark: SparkSession, version: str) -> tuple[str, str]:
    """(root, version) of a new line of versions that starts with the tables of ``version``."""
    root = fresh_dir(spark, "warehouse")
    return root, publish(spark, root, version_paths(spark, version))


def refresh_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the sources, build the star anew and publish it; rows written per table."""
    root = fresh_dir(spark, "warehouse")
    version, _ = refresh_warehouse(build_star(scan_sources(spark, source_dir), root=root), root)
    return table_counts(spark, version)


def import_star_tables_job(spark: SparkSession, source_dir: str, database: str = "haunts_analytics") -> DataFrame:
    root, version, _ = published(load_star(spark, source_dir))
    tables = read_version(spark, version)
    counts = import_star_tables({n: tables[n] for n in STAR_ORDER}, database, location=f"{root}/{database}.db")
    return materialize(counts, "import_counts")


def validate_star_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rule counts taken on the stored tables when the refresh was published."""
    _, _, counts = published(load_star(spark, source_dir))
    return counts


def delete_users_cascade_job(spark: SparkSession, source_dir: str,
                             signed_up_before: str = "2022-07-01 00:00:00") -> DataFrame:
    """Delete users who signed up before the cutoff (UTC wall clock) and their facts."""
    root, v1 = branch(spark, published(load_star(spark, source_dir))[1])
    before = read_version(spark, v1)
    doomed = before["users"].where(F.col("created_at") < F.lit(signed_up_before).cast("timestamp_ntz"))
    v2 = apply_delete(spark, root, v1, delete_users_cascade(before, doomed))
    after = read_version(spark, v2)
    rows = [before[t].agg(F.count(F.lit(1)).alias("rows_before")).select(
        F.lit(t).alias("table_name"), "rows_before",
        after[t].agg(F.count(F.lit(1))).scalar().alias("rows_after")) for t in ("users", "interactions")]
    return rows[0].unionByName(rows[1])


def delete_places_set_null_job(spark: SparkSession, source_dir: str, country: str = "FR") -> DataFrame:
    """Delete the places of one country code and clear their facts' place key."""
    root, v1 = branch(spark, published(load_star(spark, source_dir))[1])
    before = read_version(spark, v1)
    doomed = before["places"].where(F.col("country_code") == country)
    v2 = apply_delete(spark, root, v1, delete_places_set_null(before, doomed))
    after = read_version(spark, v2)

    def n(df: DataFrame) -> Column:
        return df.agg(F.count(F.lit(1))).scalar()

    def n_null(df: DataFrame) -> Column:
        return df.agg(F.count_if(F.col("place_id").isNull())).scalar()

    return before["places"].agg(F.count(F.lit(1)).alias("places_before")).select(
        "places_before", n(after["places"]).alias("places_after"),
        n(before["interactions"]).alias("facts_before"), n(after["interactions"]).alias("facts_after"),
        n_null(before["interactions"]).alias("null_place_before"),
        n_null(after["interactions"]).alias("null_place_after"))


def delete_content_and_properties_job(spark: SparkSession, source_dir: str, platform: str = "tiktok",
                                      category: str = "campaign") -> DataFrame:
    """Withdraw one platform's content and one category of properties; row counts before and after."""
    root, v1 = branch(spark, published(load_star(spark, source_dir))[1])
    before = read_version(spark, v1)
    v2 = apply_delete(spark, root, v1, delete_content_and_properties(
        before, before["content"].where(F.col("platform") == platform),
        before["property"].where(F.col("category_type") == category)))
    after = read_version(spark, v2)
    n = lambda df: df.agg(F.count(F.lit(1))).scalar()
    counts = {f"{label}_{when}": n(tables[table]) for label, table in
              (("content", "content"), ("properties", "property"), ("facts", "interactions"))
              for when, tables in (("before", before), ("after", after))}
    counts |= {f"null_property_{when}": n(tables["interactions"].where("property_id IS NULL"))
               for when, tables in (("before", before), ("after", after))}
    return spark.range(1).select([c.alias(name) for name, c in counts.items()])


# Reference SQL (DuckDB) over the seven source tables, on the star's common
# table expressions.


REFRESH_WAREHOUSE_SQL = STAR_SQL + """
SELECT 'users' AS table_name, count(*) AS row_count FROM dim_users
UNION ALL SELECT 'content', count(*) FROM dim_content
UNION ALL SELECT 'places', count(*) FROM dim_places
UNION ALL SELECT 'property', count(*) FROM dim_property
UNION ALL SELECT 'interactions', count(*) FROM fact"""

IMPORT_STAR_TABLES_SQL = REFRESH_WAREHOUSE_SQL

DELETE_USERS_CASCADE_SQL = STAR_SQL + """,
doomed AS (SELECT id FROM dim_users WHERE created_at < TIMESTAMP '2022-07-01 00:00:00')
SELECT 'users' AS table_name, (SELECT count(*) FROM dim_users) AS rows_before,
       (SELECT count(*) FROM dim_users WHERE id NOT IN (SELECT id FROM doomed)) AS rows_after
UNION ALL
SELECT 'interactions', (SELECT count(*) FROM fact),
       (SELECT count(*) FROM fact WHERE user_key NOT IN (SELECT id FROM doomed))"""

DELETE_PLACES_SET_NULL_SQL = STAR_SQL + """,
doomed AS (SELECT id FROM dim_places WHERE country_code = 'FR')
SELECT (SELECT count(*) FROM dim_places) AS places_before,
       (SELECT count(*) FROM dim_places WHERE id NOT IN (SELECT id FROM doomed)) AS places_after,
       (SELECT count(*) FROM fact) AS facts_before, (SELECT count(*) FROM fact) AS facts_after,
       (SELECT count(*) FROM fact WHERE place_key IS NULL) AS null_place_before,
       (SELECT count(*) FROM fact WHERE place_key IS NULL OR place_key IN (SELECT id FROM doomed))
         AS null_place_after"""


def _validate_star_sql() -> str:
    dims = {"users": ("dim_users", "source_user_id"), "content": ("dim_content", "source_content_id"),
            "places": ("dim_places", "source_place_id"), "property": ("dim_property", "source_property_id")}
    parts = []
    for name, (cte, src) in dims.items():
        parts.append(f"SELECT '{name}' AS table_name, 'not_null' AS rule, "
                     f"count(*) FILTER (WHERE id IS NULL OR {src} IS NULL) AS violations FROM {cte}")
        parts.append(f"SELECT '{name}', 'unique', count(*) FILTER (WHERE id IN (SELECT id FROM {cte} GROUP BY id "
                     f"HAVING count(*) > 1) OR {src} IN (SELECT {src} FROM {cte} GROUP BY {src} "
                     f"HAVING count(*) > 1)) FROM {cte}")
        parts.append(f"SELECT '{name}', 'gap_free', 2 * (count(*) - count(DISTINCT id) FILTER "
                     f"(WHERE id BETWEEN 1 AND (SELECT count(*) FROM {cte}))) FROM {cte}")
    fact = ("(SELECT id, user_key AS user_id, content_key AS content_id, place_key AS place_id, "
            "property_key AS property_id FROM fact)")
    parts.append(f"SELECT 'interactions', 'not_null', count(*) FILTER (WHERE id IS NULL OR user_id IS NULL "
                 f"OR content_id IS NULL) FROM {fact}")
    parts.append(f"SELECT 'interactions', 'unique', count(*) FILTER (WHERE id IN (SELECT id FROM fact GROUP BY id "
                 f"HAVING count(*) > 1)) FROM {fact}")
    parts.append(f"SELECT 'interactions', 'gap_free', 2 * (count(*) - count(DISTINCT id) FILTER "
                 f"(WHERE id BETWEEN 1 AND (SELECT count(*) FROM fact))) FROM {fact}")
    parts.append(f"SELECT 'interactions', 'foreign_key', count(*) FILTER (WHERE user_id IS NULL "
                 f"OR user_id NOT IN (SELECT id FROM dim_users) OR content_id IS NULL "
                 f"OR content_id NOT IN (SELECT id FROM dim_content) "
                 f"OR (place_id IS NOT NULL AND place_id NOT IN (SELECT id FROM dim_places)) "
                 f"OR (property_id IS NOT NULL AND property_id NOT IN (SELECT id FROM dim_property))) FROM {fact}")
    parts.append("SELECT 'places', 'width', count(*) FILTER (WHERE length(country_code) > 2) FROM dim_places")
    return STAR_SQL + " SELECT table_name, rule, violations::BIGINT AS violations FROM (" + \
        " UNION ALL ".join(parts) + ")"


VALIDATE_STAR_SQL = _validate_star_sql()

DELETE_CONTENT_AND_PROPERTIES_SQL = STAR_SQL + """,
kept AS (SELECT f.* FROM fact f JOIN dim_content c ON c.source_content_id = f.source_content_id
  WHERE c.platform IS DISTINCT FROM 'tiktok')
SELECT (SELECT count(*) FROM dim_content) AS content_before,
  (SELECT count(*) FROM dim_content WHERE platform IS DISTINCT FROM 'tiktok') AS content_after,
  (SELECT count(*) FROM dim_property) AS properties_before,
  (SELECT count(*) FROM dim_property WHERE category_type IS DISTINCT FROM 'campaign') AS properties_after,
  (SELECT count(*) FROM fact) AS facts_before, (SELECT count(*) FROM kept) AS facts_after,
  (SELECT count(*) FROM fact WHERE source_property_id IS NULL) AS null_property_before,
  (SELECT count(*) FROM kept WHERE source_property_id IS NULL OR source_property_id IN
    (SELECT source_property_id FROM dim_property WHERE category_type = 'campaign')) AS null_property_after"""
