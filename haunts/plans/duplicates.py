"""Places stored under several ids: find them and bring their links together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haunts.operators.components import connected_components
from haunts.operators.dedup import latest_per_key
from haunts.operators.joins import skew_safe_join
from haunts.operators.numbering import number_rows
from haunts.plans.nearby import nearby_places
from haunts.session import Workspace, fresh_dir
from haunts.sources.tables import scan_table

#: Places this near to each other may be the same, in metres.
SAME_PLACE_METRES = 100.0
#: Names of the same place differ in one of this many characters at most.
CHARACTERS_PER_ERROR = 5


def bare_name(name: Column | str) -> Column:
    """Letters and digits of a name, in lower case."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def names_match(a: Column, b: Column) -> Column:
    """Whether few enough single-character changes turn one bare name into the other; empty names match nothing."""
    longer = F.greatest(F.char_length(a), F.char_length(b))
    allowed = F.floor(longer / CHARACTERS_PER_ERROR).cast("int")
    gap = F.abs(F.char_length(a) - F.char_length(b))  # names whose lengths differ more need no comparison
    return F.coalesce((a != "") & (b != "") & (gap <= allowed) & (F.levenshtein(a, b) <= allowed), F.lit(False))


def duplicate_places(places: DataFrame) -> DataFrame:
    """Map every place id to the smallest id of the same place: place_id, kept_id and ids (how many it has).

    Latest rows decide. Ids are the same place if they share a Google Maps id,
    or lie near each other and have matching English or Chinese names. What
    holds for neighbours holds for the whole chain. A place without duplicates
    keeps its own id.
    """
    work = Workspace(places.sparkSession, "duplicate_places")
    latest = latest_per_key(places.select("id", "google_maps_id", "english_display_name", "zhtw_display_name", "updated_at"), ["id"])
    named = latest.where("id IS NOT NULL").select("id", F.nullif("google_maps_id", F.lit("")).alias("maps_id"),
                                                  bare_name("english_display_name").alias("en"), bare_name("zhtw_display_name").alias("zh"))
    # Numbers in order of id: the smallest number of a component is the smallest id.
    numbered = work.write(number_rows(named, ["id"], id_col="n", name="ids", work=work), "numbered")
    of_maps = numbered.where("maps_id IS NOT NULL").groupBy("maps_id").agg(F.min("n").alias("b"))
    same_maps = skew_safe_join(numbered.where("maps_id IS NOT NULL").select("maps_id", F.col("n").alias("a")), of_maps, "maps_id")

    near = nearby_places(places, SAME_PLACE_METRES).select("place_a_id", "place_b_id")
    for side in ("a", "b"):
        near = near.join(numbered.select(F.col("id").alias(f"place_{side}_id"), F.col("n").alias(side),
                                         F.col("en").alias(f"en_{side}"), F.col("zh").alias(f"zh_{side}")), f"place_{side}_id")
    alike = near.where(names_match(F.col("en_a"), F.col("en_b")) | names_match(F.col("zh_a"), F.col("zh_b")))
    found = connected_components(same_maps.select("a", "b").union(alike.select("a", "b")), work)

    kept = numbered.select("id", "n").join(found.withColumnRenamed("node", "n"), "n", "left").select(
        F.col("id").alias("place_id"), F.coalesce("component", "n").alias("kept"))
    ids = kept.groupBy("kept").agg(F.min("place_id").alias("kept_id"), F.count(F.lit(1)).alias("ids"))
    return skew_safe_join(kept, ids, "kept").select("place_id", "kept_id", "ids")


def merge_links(content_places: DataFrame, mapping: DataFrame) -> DataFrame:
    """Links with the kept id of each place, each pair once; links to unknown places stay as they are."""
    # A few landmark places hold a large share of the links.
    linked = skew_safe_join(content_places.select("content_id", "place_id"), mapping.select("place_id", "kept_id"), "place_id", "left")
    return linked.select("content_id", F.coalesce("kept_id", "place_id").alias("place_id")).distinct()


def merge_duplicate_places_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate places, write the links with the ids that stay, and return the mapping."""
    root = fresh_dir(spark, "merged_places")
    duplicate_places(scan_table(spark, source_dir, "places")).write.parquet(f"{root}/mapping")
    mapping = spark.read.parquet(f"{root}/mapping")
    merge_links(scan_table(spark, source_dir, "content_places"), mapping).write.parquet(f"{root}/content_places")
    return mapping


# Reference SQL (DuckDB) for the pairs of ids that are directly the same place, positions compared pair by pair.
SAME_PLACE_PAIRS_SQL = """
WITH latest AS (SELECT *, regexp_replace(lower(english_display_name), '[^\\p{L}\\p{Nd}]', '', 'g') AS en,
    regexp_replace(lower(zhtw_display_name), '[^\\p{L}\\p{Nd}]', '', 'g') AS zh,
    abs(latitude) <= 90 AND abs(longitude) <= 180 AS located, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lon
  FROM places QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT a.id AS a, b.id AS b FROM latest a JOIN latest b ON a.id < b.id AND (
  a.google_maps_id = b.google_maps_id AND a.google_maps_id <> '' OR (
    a.located AND b.located AND abs(a.lat - b.lat) < 0.00002
    AND 2 * 6371000 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 100
    AND (a.en <> '' AND b.en <> '' AND levenshtein(a.en, b.en) <= greatest(length(a.en), length(b.en)) // 5
      OR a.zh <> '' AND b.zh <> '' AND levenshtein(a.zh, b.zh) <= greatest(length(a.zh), length(b.zh)) // 5)))"""
