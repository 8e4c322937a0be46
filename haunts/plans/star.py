"""Build the star schema from the seven source extracts.

Four dimensions (users, content, places, property) keep the latest version
of each source id and number the ids 1..N by source id. The fact
(``interactions``) has one row per save, content place and place property:
a save whose content mentions 2 places carrying 3 properties each becomes 6
fact rows. Every stored save row counts, soft-deleted ones and repeated
rows included; saves of unknown users or contents are dropped; unknown
places and properties become NULL keys but keep their rows.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from haunts.functions.columns import utc_wall_clock
from haunts.operators.dedup import latest_per_key
from haunts.operators.joins import hot_keys, skew_safe_join, task_count
from haunts.operators.numbering import number_rows
from haunts.session import Workspace, fresh_dir, materialize, side_by_side
from haunts.sources.schemas import SOURCE_ORDER
from haunts.sources.tables import SourceError, scan_sources

T = TypeVar("T")


def _ntz(*cols: str) -> list:
    return [utc_wall_clock(c).alias(c) for c in cols]


def _picked(rows: DataFrame, every_version: bool) -> DataFrame:
    """The latest row per id, or one row per id and time of change."""
    return latest_per_key(rows, ["id", "updated_at"], "created_at") if every_version else latest_per_key(rows, ["id"])


def user_rows(users: DataFrame, every_version: bool = False) -> DataFrame:
    """Users dimension rows without ids: the latest per source id, or every stored version."""
    latest = _picked(
        users.select("id", "email", "display_name", "avatar_url", "found_us_source", "created_at", "updated_at"),
        every_version)
    return latest.select(F.col("id").alias("source_user_id"), "email", "display_name", "avatar_url",
                         "found_us_source", *_ntz("created_at", "updated_at"))


def dim_users(users: DataFrame) -> DataFrame:
    """Users dimension: latest row per source id; names, gender and provider dropped."""
    return number_rows(user_rows(users), ["source_user_id"], name="dim_users")


def content_rows(contents: DataFrame, every_version: bool = False) -> DataFrame:
    """Content dimension rows without ids: the latest per source id, or every stored version.

    ``platform`` and ``platform_id`` came with a later app version and are
    NULL when the extract lacks them.
    """
    cols = set(contents.columns)
    platform = F.col("platform") if "platform" in cols else F.lit(None).cast("string")
    platform_id = F.col("platform_id") if "platform_id" in cols else F.lit(None).cast("string")
    slim = contents.select("id", platform.alias("platform"), platform_id.alias("platform_id"), "url",
                           F.col("preview_image_url").alias("thumbnail_url"), "description",
                           "created_at", "updated_at")
    latest = _picked(slim, every_version)
    return latest.select(F.col("id").alias("source_content_id"), "platform", "platform_id", "url",
                         "thumbnail_url", "description", *_ntz("created_at", "updated_at"))


def dim_content(contents: DataFrame) -> DataFrame:
    """Content dimension: latest row per source id; ``preview_image_url`` becomes ``thumbnail_url``."""
    return number_rows(content_rows(contents), ["source_content_id"], name="dim_content")


def place_rows(places: DataFrame, every_version: bool = False) -> DataFrame:
    """Places dimension rows without ids, narrowed to the star's types: the latest per source id, or every version.

    Rating, latitude and longitude are rounded half up to decimal(2,1),
    (10,8) and (11,8); a value that does not fit becomes NULL. A country
    code longer than two characters becomes NULL. Arrays, URLs and the
    report flag are dropped.
    """
    text = ["google_maps_id", "english_display_name", "zhtw_display_name", "english_address",
            "zhtw_address", "phone_number"]
    area = ["english_administrative_area", "zhtw_administrative_area", "english_locality",
            "zhtw_locality", "primary_type"]
    slim = places.select("id", *text, "rating", "latitude", "longitude", "country_code", *area,
                         "created_at", "updated_at")
    latest = _picked(slim, every_version)
    return latest.select(
        F.col("id").alias("source_place_id"), *text,
        F.col("rating").try_cast("decimal(2,1)").alias("rating"),
        F.col("latitude").try_cast("decimal(10,8)").alias("latitude"),
        F.col("longitude").try_cast("decimal(11,8)").alias("longitude"),
        F.when(F.char_length("country_code") <= 2, F.col("country_code")).alias("country_code"),
        *area, *_ntz("created_at", "updated_at"))


def dim_places(places: DataFrame) -> DataFrame:
    """Places dimension: latest row per source id, narrowed to the star's types."""
    return number_rows(place_rows(places), ["source_place_id"], name="dim_places")


def property_rows(property_mapping: DataFrame) -> DataFrame:
    """Property dimension rows without ids: the curated list, inactive entries included."""
    slim = property_mapping.select("id", F.col("english_display_name").alias("english_name"),
                                   F.col("zhtw_display_name").alias("zhtw_name"), "emoji", "category_type",
                                   "created_at", "updated_at")
    latest = latest_per_key(slim, ["id"])
    return latest.select(F.col("id").alias("source_property_id"), "english_name", "zhtw_name", "emoji",
                         "category_type", *_ntz("created_at", "updated_at"))


def dim_property(property_mapping: DataFrame) -> DataFrame:
    """Property dimension from the curated list, inactive entries included."""
    return number_rows(property_rows(property_mapping), ["source_property_id"], name="dim_property")


SAVE = ["user_id", "content_id", "created_at", "updated_at"]
#: Links of contents to places, and fact rows, that one task holds in memory, about.
LINKS_PER_TASK, FACTS_PER_TASK = 100_000, 500_000


def content_place_properties(content_places: DataFrame, place_properties: DataFrame, places: DataFrame,
                             prop: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Per content: every (place, property) it fans out to, with surrogate keys.

    The fan-out happens on the bridge tables, before the saves are joined,
    so the largest table passes through a single join. A place with no
    property gives one row with NULL property. Unknown places and
    properties keep their rows with NULL keys and NULL source ids.
    ``hot`` may pass the places with many links, as :func:`hot_keys` finds them.
    """
    pp = place_properties.select("place_id", "property_id").join(
        prop.select(F.col("source_property_id").alias("property_id"), F.col("id").alias("property_key")),
        "property_id", "left")
    carried = places.select(F.col("source_place_id").alias("place_id"), F.col("id").alias("place_key")).join(pp, "place_id", "full")
    cp = content_places.select("content_id", "place_id")
    # A few landmark places hold a large share of the links; their rows are salted.
    cp = skew_safe_join(cp, carried, "place_id", "left", hot=hot)
    return cp.select(
        "content_id",
        F.when(F.col("place_key").isNotNull(), F.col("place_id")).alias("source_place_id"),
        F.when(F.col("property_key").isNotNull(), F.col("property_id")).alias("source_property_id"),
        "place_key", "property_key")


def save_counts(user_contents: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Saves of known users and contents by surrogate keys and times, with the number of stored rows ``n``."""
    for col in SAVE:
        if col not in user_contents.columns:
            raise SourceError(f"user_contents lacks column {col!r}")
    users = dimensions["users"].select(F.col("source_user_id").alias("user"), F.col("id").alias("user_id"))
    content = dimensions["content"].select(F.col("source_content_id").alias("content"), F.col("id").alias("content_id"))
    rows = user_contents.select(F.col("user_id").alias("user"), F.col("content_id").alias("content"), *_ntz(*SAVE[2:]))
    # One account owns a large share of the saves; its rows are salted.
    rows = skew_safe_join(rows, users, "user").drop("user").join(content, "content")
    # Grouping by the joined column as well spares a shuffle.
    return rows.groupBy("content", *SAVE).agg(F.count(F.lit(1)).alias("n")).drop("content")


def fanout_counts(content_places: DataFrame, place_properties: DataFrame,
                  dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """What one save of each content fans out to, with the number of equal rows ``n``.

    Content that mentions no place has one row without place and property.
    """
    content = dimensions["content"].select(F.col("source_content_id").alias("source"), F.col("id").alias("content_id"))
    # The short ids go through the fan-out in place of the source ids.
    links = content_places.select(F.col("content_id").alias("source"), "place_id").join(content, "source")
    fanned = content_place_properties(links, place_properties, dimensions["places"], dimensions["property"],
                                      hot_keys(content_places, "place_id"))
    fanned = fanned.select("content_id", F.col("place_key").alias("place_id"), F.col("property_key").alias("property_id"))
    # Partitioned by content alone, they are grouped, joined and ordered with one shuffle.
    fanned = fanned.repartition(task_count(content_places, LINKS_PER_TASK), "content_id").groupBy(*fanned.columns).agg(F.count(F.lit(1)).alias("n"))
    return content.select("content_id").join(fanned, "content_id", "left").select(
        *fanned.columns[:-1], F.coalesce("n", F.lit(1)).cast("long").alias("n"))


def _before(value: Column | str, window: WindowSpec) -> Column:
    """Sum of ``value`` over the rows that come before a row in ``window``."""
    return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def fact_rows(user_contents: DataFrame, content_places: DataFrame, place_properties: DataFrame, users: DataFrame,
              content: DataFrame, places: DataFrame, prop: DataFrame, work: Workspace | None = None) -> DataFrame:
    """The fact, numbered by user, content, place, property and times (NULLs first).

    A row's number follows from the position of its save among all saves and of
    its place and property among those of the content. So only the saves are
    sorted, and the many rows that they fan out to are never shuffled.
    ``work`` keeps both sides as counted rows, ``saves`` and ``fanout``.
    """
    dimensions = {"users": users, "content": content, "places": places, "property": prop}
    counted = save_counts(user_contents, dimensions)
    work = work or Workspace(users.sparkSession, "fact")
    saves = work.write(counted, "saves")
    fanout = work.write(fanout_counts(content_places, place_properties, dimensions).withColumn(
        "below", _before("n", Window.partitionBy("content_id").orderBy("place_id", "property_id"))), "fanout")

    parts = int(work.spark.conf.get("spark.sql.shuffle.partitions"))
    fanned = fanout.groupBy("content_id").agg(F.sum("n").alias("fanned"))
    same = Window.partitionBy("user_id", "content_id")
    placed = work.write(
        saves.join(fanned, "content_id").repartitionByRange(parts, "user_id", "content_id")
        .withColumn("part", F.spark_partition_id())
        .select("*", F.sum("n").over(same).alias("alike"), _before("n", same.orderBy(*SAVE[2:])).alias("earlier")), "placed")
    return fan_out(placed, fanout).select("id", "user_id", "content_id", "place_id", "property_id", "created_at", "updated_at")


def fan_out(placed: DataFrame, fanout: DataFrame) -> DataFrame:
    """Fact rows with their ids from the tables ``placed`` and ``fanout`` of :func:`fact_rows`, and all other columns that these have."""
    parts = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = F.col("n") * F.col("fanned")
    # One row per partition reaches this window.
    offsets = placed.groupBy("part").agg(F.sum(rows).alias("rows")).select(
        "part", _before("rows", Window.orderBy("part")).alias("offset"))
    numbered = placed.withColumn("_rows", _before(rows, Window.partitionBy("part").orderBy(*SAVE))).join(F.broadcast(offsets), "part")
    # Where the rows of equal user and content begin.
    numbered = numbered.withColumn("begin", F.col("offset") + F.col("_rows") - F.col("earlier") * F.col("fanned")).drop(
        "part", "fanned", "offset", "_rows")
    # A popular content may hold a large share of the saves.
    facts = skew_safe_join(numbered, fanout.withColumnRenamed("n", "times"), "content_id",
                           hot=hot_keys(placed, "content_id"), partitions=parts)
    before = F.col("begin") + F.col("below") * F.col("alike") + F.col("earlier") * F.col("times")
    return facts.withColumn("id", F.explode(F.sequence(before + 1, before + F.col("n") * F.col("times")))).drop(
        "n", "times", "alike", "earlier", "begin", "below")


@dataclass(frozen=True, eq=False)
class Star:
    """The four dimensions and the fact, keyed by surrogate ids.

    Results that several jobs derive from one star are kept with it, see
    :meth:`once`.
    """

    users: DataFrame
    content: DataFrame
    places: DataFrame
    property: DataFrame
    interactions: DataFrame
    _derived: dict[str, Any] = field(default_factory=dict, repr=False)
    _lock: Any = field(default_factory=threading.RLock, repr=False)

    def once(self, name: str, build: Callable[[], T]) -> T:
        """``build()`` on the first call with ``name``, and the same result after that."""
        with self._lock:
            if name not in self._derived:
                self._derived[name] = build()
            return self._derived[name]

    def derived(self, name: str) -> Any:
        """What :meth:`once` keeps as ``name``."""
        return self._derived[name]

    def tables(self) -> dict[str, DataFrame]:
        return {"users": self.users, "content": self.content, "places": self.places,
                "property": self.property, "interactions": self.interactions}


_DIMENSIONS = {"users": (dim_users, "users"), "content": (dim_content, "contents"), "places": (dim_places, "places"),
               "property": (dim_property, "property_mapping")}


def build_dimensions(sources: Mapping[str, DataFrame], tables: Workspace | None = None) -> dict[str, DataFrame]:
    """The four dimensions, written side by side into ``tables`` as they are independent."""
    tables = tables or Workspace(sources["users"].sparkSession, "star")
    return side_by_side({name: (lambda f=f, t=t, n=name: tables.write(f(sources[t]), n))
                         for name, (f, t) in _DIMENSIONS.items()})


def build_star(sources: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame] | None = None,
               root: str | None = None) -> Star:
    """All five star tables from the seven sources; a missing table is an error.

    ``dimensions`` may pass dimensions that have their ids already. ``root`` is
    the folder of a warehouse that the star is meant for: tables written there
    can be published without another copy.
    """
    missing = [t for t in SOURCE_ORDER if t not in sources]
    if missing:
        raise SourceError(f"missing source table(s): {', '.join(missing)}")
    tables = Workspace(sources["users"].sparkSession, "star", root=root)
    dims = dimensions or build_dimensions(sources, tables)
    users, content, places, prop = dims["users"], dims["content"], dims["places"], dims["property"]
    work = Workspace(users.sparkSession, "fact")
    facts = fact_rows(sources["user_contents"], sources["content_places"], sources["place_properties"],
                      users, content, places, prop, work)
    # Rows are sorted by save time inside each file, so Parquet row-group
    # statistics let time-window filters skip most of the fact.
    interactions = tables.write(facts.sortWithinPartitions("created_at"), "interactions")
    star = Star(users, content, places, prop, interactions)
    star.once("sides", lambda: tuple(work.spark.read.parquet(f"{work.path}/{name}") for name in ("placed", "fanout")))
    if root:
        written = ["interactions"] if dimensions else star.tables()
        star.once("stored", lambda: (root, {name: f"{tables.path}/{name}" for name in written}))
    for name in ("saves", "fanout"):
        star.once(name, lambda: work.spark.read.parquet(f"{work.path}/{name}").drop("below"))
    return star


_STARS: dict[tuple[str, str], tuple[tuple, Star]] = {}
_LOCK = threading.RLock()


def _source_state(spark: SparkSession, source_dir: str) -> tuple:
    """Size, number of files and time of change of each source table."""
    conf, state = spark.sparkContext._jsc.hadoopConfiguration(), []
    for table in SOURCE_ORDER:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{source_dir}/{table}.parquet")
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            held = fs.getContentSummary(path)
            state.append((table, held.getLength(), held.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(state)


def load_star(spark: SparkSession, source_dir: str) -> Star:
    """The star of ``source_dir``, built again whenever a source table has changed.

    The five tables are written to the shared work folder, and later jobs of
    the same application read them back as long as the sources are the same.
    """
    where = source_dir.rstrip("/") if "://" in source_dir else os.path.realpath(source_dir)
    key = (spark.sparkContext.applicationId, where)
    with _LOCK:
        state = _source_state(spark, source_dir)
        if key not in _STARS or _STARS[key][0] != state:
            _STARS[key] = state, build_star(scan_sources(spark, source_dir), root=fresh_dir(spark, "warehouse"))
        return _STARS[key][1]


def fact_hot_keys(star: Star, column: str) -> DataFrame:
    """Keys of one fact column holding at least 1/1000 of the fact's rows, found once per star."""
    return star.once(f"hot_{column}", lambda: materialize(hot_keys(star.interactions, column), f"hot_{column}"))


def _described(star: Star, users: DataFrame, content: DataFrame, places: DataFrame, prop: DataFrame, how: str) -> DataFrame:
    """The fact with the columns that four tables hold for its user_id, content_id, place_id and property_id.

    ``how`` joins users and content. Texts of dimensions are much wider than
    the fact's keys, so where the star was built here they are joined to the
    saves and to what contents fan out to, and not to the many fact rows.
    """
    sides = star.once("sides", lambda: None)
    # One account, a few contents and a few landmark places hold large shares of the rows; these are salted.
    if sides:
        saves = skew_safe_join(skew_safe_join(sides[0], content, "content_id", how), users, "user_id", how)
        return fan_out(saves, skew_safe_join(sides[1], places, "place_id", "left").join(prop, "property_id", "left"))
    f = skew_safe_join(star.interactions, users, "user_id", how, hot=fact_hot_keys(star, "user_id")).join(content, "content_id", how)
    return skew_safe_join(f, places, "place_id", "left", hot=fact_hot_keys(star, "place_id")).join(prop, "property_id", "left")


def fact_with_source_ids(star: Star) -> DataFrame:
    """The fact with source ids in place of surrogate keys."""
    f = _described(star, star.users.select(F.col("id").alias("user_id"), "source_user_id"),
                   star.content.select(F.col("id").alias("content_id"), "source_content_id"),
                   star.places.select(F.col("id").alias("place_id"), "source_place_id"),
                   star.property.select(F.col("id").alias("property_id"), "source_property_id"), "inner")
    return f.select("id", "source_user_id", "source_content_id", "source_place_id", "source_property_id",
                    "created_at", "updated_at")


def wide_interactions(star: Star) -> DataFrame:
    """Every fact row joined to its four dimensions: the dashboard's 20 columns."""
    u = star.users.select(F.col("id").alias("user_id"), "source_user_id", F.col("display_name").alias("username"),
                          "email", F.col("created_at").alias("user_signup_date"))
    c = star.content.select(F.col("id").alias("content_id"), "source_content_id", "platform")
    p = star.places.select(F.col("id").alias("place_id"), "source_place_id",
                           F.col("english_display_name").alias("place_name"),
                           F.col("english_locality").alias("city"),
                           F.col("english_administrative_area").alias("state"),
                           F.col("country_code").alias("country"), "latitude", "longitude",
                           F.col("rating").alias("place_rating"), F.col("primary_type").alias("place_type"))
    r = star.property.select(F.col("id").alias("property_id"), "source_property_id",
                             F.col("english_name").alias("property_name"),
                             F.col("category_type").alias("property_category"))
    return _described(star, u, c, p, r, "left").select(
        F.col("id").alias("interaction_id"), F.col("source_user_id").alias("user_id"),
        F.col("source_content_id").alias("content_id"), F.col("source_place_id").alias("place_id"),
        F.col("source_property_id").alias("property_id"), F.col("created_at").alias("interaction_date"),
        "username", "email", "user_signup_date", "platform", "place_name", "city", "state", "country",
        "latitude", "longitude", "place_rating", "place_type", "property_name", "property_category")


def dim_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The users dimension, built from its source table alone."""
    return dim_users(scan_sources(spark, source_dir, names=("users",))["users"])


def dim_content_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The content dimension, built from its source table alone."""
    return dim_content(scan_sources(spark, source_dir, names=("contents",))["contents"])


def dim_places_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The places dimension, built from its source table alone."""
    return dim_places(scan_sources(spark, source_dir, names=("places",))["places"])


def dim_property_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The property dimension, built from its source table alone."""
    return dim_property(scan_sources(spark, source_dir, names=("property_mapping",))["property_mapping"])


def fact_interactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact of ``source_dir``'s star, with source ids."""
    return fact_with_source_ids(load_star(spark, source_dir))


def wide_interactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20-column wide table of ``source_dir``'s star."""
    return wide_interactions(load_star(spark, source_dir))


# Reference SQL (DuckDB) for the star, as common table expressions over the
# seven source tables registered as views under their own names. Each
# dimension keeps the latest version per source id and numbers rows by
# source id; the fact is numbered by its source-id tuple, NULLs first.
STAR_SQL = """
WITH
dim_users AS (
  SELECT row_number() OVER (ORDER BY id) AS id, id AS source_user_id, email, display_name, avatar_url,
         found_us_source, timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
  FROM (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
),
dim_content AS (
  SELECT row_number() OVER (ORDER BY id) AS id, id AS source_content_id, platform, platform_id, url,
         preview_image_url AS thumbnail_url, description,
         timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
  FROM (SELECT * FROM contents QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
),
dim_places AS (
  SELECT row_number() OVER (ORDER BY id) AS id, id AS source_place_id, google_maps_id, english_display_name,
         zhtw_display_name, english_address, zhtw_address, phone_number,
         TRY_CAST(rating AS DECIMAL(2,1)) AS rating, TRY_CAST(latitude AS DECIMAL(10,8)) AS latitude,
         TRY_CAST(longitude AS DECIMAL(11,8)) AS longitude,
         CASE WHEN length(country_code) <= 2 THEN country_code END AS country_code,
         english_administrative_area, zhtw_administrative_area, english_locality, zhtw_locality, primary_type,
         timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
  FROM (SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
),
dim_property AS (
  SELECT row_number() OVER (ORDER BY id) AS id, id AS source_property_id, english_display_name AS english_name,
         zhtw_display_name AS zhtw_name, emoji, category_type,
         timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
  FROM (SELECT * FROM property_mapping QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
),
cpp AS (
  SELECT cp.content_id, p.source_place_id, r.source_property_id, p.id AS place_key, r.id AS property_key
  FROM content_places cp
  LEFT JOIN place_properties pp ON pp.place_id = cp.place_id
  LEFT JOIN dim_places p ON p.source_place_id = cp.place_id
  LEFT JOIN dim_property r ON r.source_property_id = pp.property_id
),
fact_src AS (
  SELECT uc.user_id AS source_user_id, uc.content_id AS source_content_id, cpp.source_place_id,
         cpp.source_property_id, timezone('UTC', uc.created_at) AS created_at,
         timezone('UTC', uc.updated_at) AS updated_at,
         u.id AS user_key, c.id AS content_key, cpp.place_key, cpp.property_key
  FROM user_contents uc
  JOIN dim_users u ON u.source_user_id = uc.user_id
  JOIN dim_content c ON c.source_content_id = uc.content_id
  LEFT JOIN cpp ON cpp.content_id = uc.content_id
),
fact AS (
  SELECT row_number() OVER (ORDER BY source_user_id NULLS FIRST, source_content_id NULLS FIRST,
           source_place_id NULLS FIRST, source_property_id NULLS FIRST, created_at NULLS FIRST,
           updated_at NULLS FIRST) AS id, *
  FROM fact_src
)
"""

DIM_USERS_SQL = STAR_SQL + "SELECT * FROM dim_users"
DIM_CONTENT_SQL = STAR_SQL + "SELECT * FROM dim_content"
DIM_PLACES_SQL = STAR_SQL + "SELECT * FROM dim_places"
DIM_PROPERTY_SQL = STAR_SQL + "SELECT * FROM dim_property"
FACT_INTERACTIONS_SQL = STAR_SQL + """
SELECT id, source_user_id, source_content_id, source_place_id, source_property_id, created_at, updated_at
FROM fact"""
WIDE_INTERACTIONS_SQL = STAR_SQL + """
SELECT f.id AS interaction_id, f.source_user_id AS user_id, f.source_content_id AS content_id,
       f.source_place_id AS place_id, f.source_property_id AS property_id, f.created_at AS interaction_date,
       u.display_name AS username, u.email, u.created_at AS user_signup_date, c.platform,
       p.english_display_name AS place_name, p.english_locality AS city, p.english_administrative_area AS state,
       p.country_code AS country, p.latitude, p.longitude, p.rating AS place_rating, p.primary_type AS place_type,
       r.english_name AS property_name, r.category_type AS property_category
FROM fact f
LEFT JOIN dim_users u ON u.id = f.user_key
LEFT JOIN dim_content c ON c.id = f.content_key
LEFT JOIN dim_places p ON p.id = f.place_key
LEFT JOIN dim_property r ON r.id = f.property_key"""


def query_star(star: Star, sql: str, extra: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run ad-hoc Spark SQL over the star's five tables and any named extra results.

    The tables are registered as temporary views under their star names
    (users, content, places, property, interactions) for this session.
    """
    views = dict(star.tables())
    views.update(extra or {})
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return star.users.sparkSession.sql(sql)


def calendar_columns(wide: DataFrame) -> DataFrame:
    """The wide table plus the save's UTC ``date`` and ``interaction_month`` and the ``signup_month``."""
    return wide.withColumns({
        "date": F.to_date("interaction_date"),
        "interaction_month": F.date_format("interaction_date", "yyyy-MM"),
        "signup_month": F.date_format("user_signup_date", "yyyy-MM"),
    })


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Turn NaN in floating-point columns into NULL before a write."""
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    return df.select(*[F.nanvl(F.col(c), F.lit(None)).alias(c) if c in floating else F.col(c)
                       for c in df.columns])
