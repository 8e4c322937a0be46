"""One registry of the app's source tables and the star's tables.

Each entry holds the Spark schema and the schema rules the app's database
declares: NOT NULL columns, primary and unique keys, foreign keys. The
rules are enforced as Spark jobs in :mod:`haunts.plans.validation`, since
Parquet copies enforce nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
D38 = T.DecimalType(38, 18)
ARR = T.ArrayType(T.StringType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    keys: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default=())  # (column, parent table, parent column)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SOURCES: dict[str, TableSpec] = {
    "users": TableSpec(
        "users",
        _schema(("id", S), ("email", S), ("display_name", S), ("first_name", S), ("last_name", S),
                ("avatar_url", S), ("gender", S), ("provider", S), ("created_at", TS),
                ("updated_at", TS), ("found_us_source", S)),
        required=("id", "created_at", "updated_at"),
        keys=(("id",),),
    ),
    "contents": TableSpec(
        "contents",
        _schema(("id", S), ("url", S), ("html", S), ("title", S), ("description", S),
                ("site_name", S), ("icon_url", S), ("preview_image_url", S), ("status", S),
                ("created_at", TS), ("updated_at", TS)),
        required=("id", "url", "status", "created_at", "updated_at"),
        keys=(("id",),),
    ),
    "places": TableSpec(
        "places",
        _schema(("id", S), ("google_maps_id", S), ("latitude", D38), ("longitude", D38),
                ("english_display_name", S), ("zhtw_display_name", S), ("english_address", S),
                ("zhtw_address", S), ("phone_number", S), ("rating", D38), ("photo_urls", ARR),
                ("google_map_url", S), ("website_url", S), ("created_at", TS), ("updated_at", TS),
                ("primary_type", S), ("opening_hours", ARR), ("country_code", S),
                ("english_administrative_area", S), ("zhtw_administrative_area", S),
                ("english_locality", S), ("zhtw_locality", S), ("report", B)),
        required=("id", "google_maps_id", "created_at", "updated_at"),
        keys=(("id",),),
    ),
    "property_mapping": TableSpec(
        "property_mapping",
        _schema(("id", L), ("slug", S), ("zhtw_display_name", S), ("english_display_name", S),
                ("category_type", S), ("zhtw_description", S), ("source", S), ("source_url", S),
                ("is_active", B), ("created_at", TS), ("updated_at", TS), ("emoji", S),
                ("english_description", S), ("cover_img_url", S)),
        required=("id", "slug", "zhtw_display_name", "category_type", "is_active", "created_at", "updated_at"),
        keys=(("id",), ("slug",)),
    ),
    "user_contents": TableSpec(
        "user_contents",
        _schema(("user_id", S), ("content_id", S), ("status", S), ("is_deleted", B),
                ("created_at", TS), ("updated_at", TS)),
        required=("user_id", "content_id", "status", "is_deleted", "created_at", "updated_at"),
        keys=(("user_id", "content_id"),),
        foreign_keys=(("user_id", "users", "id"), ("content_id", "contents", "id")),
    ),
    "content_places": TableSpec(
        "content_places",
        _schema(("content_id", S), ("place_id", S)),
        required=("content_id", "place_id"),
        keys=(("content_id", "place_id"),),
        foreign_keys=(("content_id", "contents", "id"), ("place_id", "places", "id")),
    ),
    "place_properties": TableSpec(
        "place_properties",
        _schema(("place_id", S), ("property_id", L), ("rank", I), ("priority", I), ("pinned", B),
                ("start_at", TS), ("end_at", TS), ("is_active", B), ("note", S),
                ("created_at", TS), ("updated_at", TS)),
        required=("place_id", "property_id", "priority", "pinned", "is_active", "created_at", "updated_at"),
        keys=(("place_id", "property_id"),),
        foreign_keys=(("place_id", "places", "id"), ("property_id", "property_mapping", "id")),
    ),
}

SOURCE_ORDER = ("users", "contents", "places", "property_mapping", "user_contents",
                "content_places", "place_properties")

# Allowed values of the app's CHECK constraints, in the schema's own order.
CATEGORY_TYPES = ("label", "ranking", "award", "campaign")
FOUND_US_SOURCES = ("instagram", "linkedin", "threads", "friends", "web_summit", "app_store", "organic", "other")
# The app's email CHECK, matched case-insensitively against the whole value.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

STAR: dict[str, TableSpec] = {
    "users": TableSpec(
        "users",
        _schema(("id", L), ("source_user_id", S), ("email", S), ("display_name", S), ("avatar_url", S),
                ("found_us_source", S), ("created_at", NTZ), ("updated_at", NTZ)),
        required=("id", "source_user_id"),
        keys=(("id",), ("source_user_id",)),
    ),
    "content": TableSpec(
        "content",
        _schema(("id", L), ("source_content_id", S), ("platform", S), ("platform_id", S), ("url", S),
                ("thumbnail_url", S), ("description", S), ("created_at", NTZ), ("updated_at", NTZ)),
        required=("id", "source_content_id"),
        keys=(("id",), ("source_content_id",)),
    ),
    "places": TableSpec(
        "places",
        _schema(("id", L), ("source_place_id", S), ("google_maps_id", S), ("english_display_name", S),
                ("zhtw_display_name", S), ("english_address", S), ("zhtw_address", S), ("phone_number", S),
                ("rating", T.DecimalType(2, 1)), ("latitude", T.DecimalType(10, 8)),
                ("longitude", T.DecimalType(11, 8)), ("country_code", S),
                ("english_administrative_area", S), ("zhtw_administrative_area", S),
                ("english_locality", S), ("zhtw_locality", S), ("primary_type", S),
                ("created_at", NTZ), ("updated_at", NTZ)),
        required=("id", "source_place_id"),
        keys=(("id",), ("source_place_id",)),
    ),
    "property": TableSpec(
        "property",
        _schema(("id", L), ("source_property_id", L), ("english_name", S), ("zhtw_name", S), ("emoji", S),
                ("category_type", S), ("created_at", NTZ), ("updated_at", NTZ)),
        required=("id", "source_property_id"),
        keys=(("id",), ("source_property_id",)),
    ),
    "interactions": TableSpec(
        "interactions",
        _schema(("id", L), ("user_id", L), ("content_id", L), ("place_id", L), ("property_id", L),
                ("created_at", NTZ), ("updated_at", NTZ)),
        required=("id", "user_id", "content_id"),
        keys=(("id",),),
        foreign_keys=(("user_id", "users", "id"), ("content_id", "content", "id"),
                      ("place_id", "places", "id"), ("property_id", "property", "id")),
    ),
}

STAR_ORDER = ("users", "content", "places", "property", "interactions")
