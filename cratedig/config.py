"""Defaults shared by the jobs and the scratch-folder policy."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Canonical host of catalogue links: links are rewritten to {BASE_URL}/{kind}/{id}.
BASE_URL = "https://www.recordbase.example"
# Folder of mirrored cover images: artwork becomes {MIRROR_PREFIX}/{object_key}.
MIRROR_PREFIX = "https://cdn.mirror.example/albums"
# Score cells that mark an album as dropped (case-sensitive).
DROP_MARKERS = ("nope", "cant find")
# Reasons that put an album on the sheet for personal reasons only (compared lower-cased).
PERSONAL_REASONS = ("manual", "relation", "recommendation")
# Reason written on appended rows when a request names none.
DEFAULT_ADD_REASON = "Manual"
# A stored metadata record older than this many days is stale (32 weeks).
METADATA_MAX_AGE_DAYS = 224
# The fields a refresh may change, in sheet order (never score or listen date).
REFRESH_FIELDS = (
    "album",
    "artist",
    "year",
    "reason",
    "album_artwork",
    "discogs_url",
    "main_artist_id",
    "genres",
    "styles",
)
SHEET_COLUMNS = (
    "score",
    "album",
    "artist",
    "year",
    "listened_on",
    "reason",
    "album_artwork",
    "discogs_url",
    "main_artist_id",
    "genres",
    "styles",
)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh folder of its own, which is then registered as
    the checkpoint directory so that ``DataFrame.checkpoint`` uses it too.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    root = tempfile.mkdtemp(prefix="cratedig-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint root as a path that Spark's writers take."""
    root = checkpoint_root(spark)
    return root[len("file:") :] if root.startswith("file:") else root


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the checkpoint root for one run of ``job``."""
    return f"{shared_dir(spark)}/out/{job}-{uuid.uuid4().hex}"
