"""Fetched release metadata: classify, parse and quarantine stored payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.functions.links import strict_record_key

# Fields read from a payload; every other key is ignored.  Numbers read into
# the text fields keep their decimal text.
PAYLOAD_SCHEMA = (
    "title string, artists array<struct<id:bigint,name:string>>, "
    "genres array<string>, styles array<string>, images array<struct<uri:string>>, "
    "main_release bigint, master_id bigint, year string, released string, release string"
)
SCANNED_COLUMNS = (
    "kind",
    "id",
    "title",
    "artists",
    "genres",
    "styles",
    "image_uri",
    "main_release",
    "master_id",
    "year",
    "released",
    "fetched_at",
)
# Fewer keys than this plus one means the fetch returned an error body.
MIN_PAYLOAD_KEYS = 3


def classify_metadata(raw: DataFrame) -> DataFrame:
    """Add ``kind``, ``id`` and ``problem`` (null for a usable row).

    problem is the first of: bad_url (path not exactly /master/N or
    /release/N), bad_json (not a JSON object), too_few_keys (3 or fewer
    top-level keys), no_main_release (a master without main_release).
    """
    kind, key_id = strict_record_key(F.col("url"))
    keys = F.json_object_keys(F.col("payload"))
    problem = (
        F.when(F.col("kind").isNull(), F.lit("bad_url"))
        .when(F.col("payload_keys").isNull(), F.lit("bad_json"))
        .when(F.size("payload_keys") <= MIN_PAYLOAD_KEYS, F.lit("too_few_keys"))
        .when(
            (F.col("kind") == "master") & ~F.array_contains("payload_keys", "main_release"),
            F.lit("no_main_release"),
        )
    )
    keyed = raw.select(
        "url",
        "payload",
        "fetched_at",
        kind.alias("kind"),
        key_id.alias("id"),
        keys.alias("payload_keys"),
    )
    # A one-row inline keeps filters on ``problem`` from being rewritten into
    # second copies of the URL regexes and the JSON key scan.
    return keyed.select("*", F.inline(F.array(F.struct(problem.alias("problem")))))


def parse_payload(df: DataFrame) -> DataFrame:
    """Typed record fields of a usable payload (columns as scan_metadata)."""
    p = F.from_json(F.col("payload"), PAYLOAD_SCHEMA)
    keys = (
        F.col("payload_keys")
        if "payload_keys" in df.columns
        else F.json_object_keys(F.col("payload"))
    )
    empty = F.array().cast("array<string>")
    artists = F.coalesce(p["artists"], F.array().cast("array<struct<id:bigint,name:string>>"))
    return df.select(
        "*",
        p["title"].alias("title"),
        artists.alias("artists"),
        F.coalesce(p["genres"], empty).alias("genres"),
        F.coalesce(p["styles"], empty).alias("styles"),
        F.get(p["images"], 0)["uri"].alias("image_uri"),
        p["main_release"].alias("main_release"),
        p["master_id"].alias("master_id"),
        p["year"].alias("year"),
        p["released"].alias("released"),
        p["release"].alias("release"),
        F.array_contains(keys, "release").alias("has_release_key"),
    )


def scan_metadata(raw: DataFrame) -> DataFrame:
    """Usable fetches as typed records keyed by (kind, id); repeats stay.

    A map-only job: classification and JSON parsing run per row inside one
    stage, so it scales with the number of input files.
    """
    usable = classify_metadata(raw).filter(F.col("problem").isNull())
    return parse_payload(usable).select(*SCANNED_COLUMNS)


def metadata_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine: every unusable fetch with the first problem found."""
    return (
        classify_metadata(raw)
        .filter(F.col("problem").isNotNull())
        .select("url", "fetched_at", "problem")
    )
