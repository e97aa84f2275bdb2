"""Refreshing the sheet from stored metadata and publishing the results.

A refresh is one pass of left joins over the sheet: the store (own record,
master, main release), the image index (on the slug of the refreshed cells)
and one aggregate for the first duplicate link.  Score and listen date are
never touched.  The refreshed rows are checkpointed once, so the duplicate
check and the final merge do not run the joins again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.config import (
    BASE_URL,
    MIRROR_PREFIX,
    REFRESH_FIELDS,
    SHEET_COLUMNS,
    checkpoint_root,
)
from cratedig.functions.text import normalize_list
from cratedig.operators.enrich import enriched_cells, enrichment_frame, usable_record
from cratedig.operators.exports import (
    export_by_descriptor,
    export_catalog_csv,
    generate_public_csv,
)
from cratedig.operators.images import mirrored_artwork
from cratedig.operators.links import LINK_KINDS, canonicalize_links, duplicate_links, resolve_to_master
from cratedig.operators.metadata import plan_fetches, store_records
from cratedig.operators.parse import fail_on_errors
from cratedig.sources.tables import IMAGE_INDEX_SCHEMA
from cratedig.sources.sheet import HEADER_ROW_ID, header_row, scan_sheet

MAX_STABLE_ROUNDS = 5
OUTPUT_COLUMNS = ("row_id", *SHEET_COLUMNS)
REPORTED_FIELDS = tuple(c for c in REFRESH_FIELDS if c != "album_artwork")
ENRICHED_NAMES = (
    "album",
    "artist",
    "year",
    "album_artwork",
    "discogs_url",
    "main_artist_id",
    "genres",
    "styles",
)


@dataclass
class RefreshResult:
    """Refreshed data rows, the first row that repeats an earlier link, all
    such rows that the refresh reached, and the changed cells where asked for."""

    rows: DataFrame
    first_duplicate: DataFrame
    duplicates: DataFrame
    changes: DataFrame | None = None


def _resolved_cells(scanned: DataFrame, store: DataFrame, base: str) -> DataFrame:
    """Replace release links by their master's link where the store knows it."""
    resolved = resolve_to_master(canonicalize_links(scanned, base), store_records(store), base)
    return (
        scanned.join(
            resolved.select(F.col("row_id").alias("_rid"), F.col("discogs_url").alias("_res")),
            F.col("row_id") == F.col("_rid"),
            "left",
        )
        .withColumns({"discogs_url": F.coalesce(F.col("_res"), F.col("discogs_url")), "stored_link": F.col("discogs_url")})
        .drop("_rid", "_res")
    )


def refresh(
    sheet: DataFrame,
    store: DataFrame,
    index: DataFrame,
    resolve: bool = False,
    on_duplicate: str = "stop",
    prefix: str = MIRROR_PREFIX,
    base: str = BASE_URL,
    changes: bool = False,
) -> RefreshResult:
    """Refresh every data row of ``sheet`` (stored cells, wrappers kept).

    Links become canonical (master-resolved with ``resolve``); linked rows
    with a usable record are enriched; unlinked rows get genres and styles
    re-joined; every reason is re-joined; artwork then points at the mirror.
    With ``on_duplicate='stop'`` the rows after the first row whose refreshed
    link repeats an earlier one keep their original cells.  With ``changes`` the
    old text of each changed cell stays beside the new one, so that listing the
    changes (artwork, score and listen date apart) takes no join with ``sheet``.
    """
    if on_duplicate not in ("stop", "report"):
        raise ValueError("on_duplicate must be 'stop' or 'report'")
    checkpoint_root(sheet.sparkSession)
    original = scan_sheet(sheet, unwrap=False)
    source = _resolved_cells(original, store, base) if resolve else original
    frame = enrichment_frame(source, store, base, wrapped=True)

    usable = usable_record(F.col("linked"))
    new_values = dict(zip(ENRICHED_NAMES, enriched_cells(frame)))
    unlinked = F.col("link_kind") == "none"
    cells = {}
    for c in ENRICHED_NAMES:
        kept = F.col(c)
        if c == "discogs_url":
            kept = F.col("canonical_url")
        elif c in ("genres", "styles"):
            kept = F.when(unlinked, normalize_list(F.col(c))).otherwise(F.col(c))
        cells[c] = F.when(usable, new_values[c]).otherwise(kept).alias(c)
    cells["reason"] = normalize_list(F.col("reason")).alias("reason")
    refreshed = frame.select(
        "row_id",
        "score",
        "listened_on",
        F.col("link_kind").isin(*LINK_KINDS).alias("_has_link"),
        *cells.values(),
        *([F.col("stored_link" if resolve and c == "discogs_url" else c).alias(f"old_{c}") for c in REPORTED_FIELDS] if changes else []),
    )
    if changes:  # stored cells are never null here, so null stands for an unchanged one
        refreshed = refreshed.withColumns({f"old_{c}": F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.col(f"old_{c}")) for c in REPORTED_FIELDS})
    mirrored = mirrored_artwork(refreshed, index, prefix).drop("album_id", "rewritten")
    done = mirrored.checkpoint()

    dups = duplicate_links(done.filter("_has_link").select("row_id", "discogs_url"))
    first_duplicate = dups.orderBy("row_id").limit(1)
    rows = done.select(*OUTPUT_COLUMNS)
    changed = _changes(done) if changes else None
    if on_duplicate == "stop":
        cutoff = dups.select(F.min("row_id")).scalar()
        after = F.coalesce(F.col("row_id") > cutoff, F.lit(False))
        rows = rows.filter(~after).unionByName(original.filter(after).select(*OUTPUT_COLUMNS))
        dups = first_duplicate
        changed = changed.filter(~after) if changes else None
    return RefreshResult(rows=rows, first_duplicate=first_duplicate, duplicates=dups, changes=changed)


def _changes(done: DataFrame) -> DataFrame:
    """(row_id, field, old, new) from refreshed rows with the old text of their changed cells."""
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"old_{c}").alias("old"), F.col(c).alias("new")) for c in REPORTED_FIELDS])
    return done.select("row_id", F.inline(F.filter(cells, lambda cell: cell["old"].isNotNull())))


def refresh_sheet(sheet, store, index, resolve=False, on_duplicate="stop", prefix=MIRROR_PREFIX, base=BASE_URL):
    """The refreshed data rows (see :func:`refresh`)."""
    return refresh(sheet, store, index, resolve, on_duplicate, prefix, base).rows


def refresh_report(
    sheet: DataFrame, store: DataFrame, resolve: bool = False, on_duplicate: str = "report", base: str = BASE_URL
) -> DataFrame:
    """(row_id, field, old, new) of every cell that a refresh changes, artwork,
    score and listen date apart; and field ``duplicate`` with the repeated link
    for each row whose refreshed link an earlier row has."""
    index = sheet.sparkSession.createDataFrame([], IMAGE_INDEX_SCHEMA)
    return report_changes(refresh(sheet, store, index, resolve, on_duplicate, base=base, changes=True))


def report_changes(result: RefreshResult) -> DataFrame:
    """The report of :func:`refresh_report` for a refresh that kept its changes."""
    repeats = result.duplicates.select("row_id", F.lit("duplicate").alias("field"), F.lit(None).cast("string").alias("old"), F.col("discogs_url").alias("new"))
    return result.changes.unionByName(repeats)


def _changed_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    o = old.select("row_id", *[F.col(c).alias(f"o_{c}") for c in SHEET_COLUMNS])
    differs = None
    for c in SHEET_COLUMNS:
        d = ~F.col(f"o_{c}").eqNullSafe(F.col(c))
        differs = d if differs is None else (differs | d)
    return new.join(o, "row_id", "full_outer").filter(differs)


def refresh_until_stable(
    sheet: DataFrame, store: DataFrame, index: DataFrame, prefix=MIRROR_PREFIX, base=BASE_URL
) -> tuple[DataFrame, int]:
    """Repeat the refresh (duplicates reported, not stopping) on its own
    output until a round changes no cell, at most five rounds.

    Returns (rows, rounds).  Each refresh checkpoints its rows, so the
    lineage stays one round long.
    """
    previous = scan_sheet(sheet, unwrap=False)
    rounds = 0
    for _ in range(MAX_STABLE_ROUNDS):
        rounds += 1
        current = refresh(previous, store, index, on_duplicate="report", prefix=prefix, base=base).rows
        unchanged = _changed_cells(previous, current).limit(1).count() == 0
        previous = current
        if unchanged:
            break
    return previous, rounds


@dataclass
class UpdateResult:
    snapshot: DataFrame
    cells_written: int
    changes: DataFrame
    first_duplicate: DataFrame
    fetches: DataFrame


def metadata_update(
    sheet: DataFrame,
    store: DataFrame,
    index: DataFrame,
    out_dir: str,
    resolve: bool = False,
    on_duplicate: str = "stop",
    prefix: str = MIRROR_PREFIX,
    base: str = BASE_URL,
) -> UpdateResult:
    """Refresh the sheet and write the new snapshot (header kept) to
    ``out_dir/sheet``, the field changes to ``out_dir/changes`` and the
    fetch work list to ``out_dir/fetches``.  ``out_dir`` must not be the
    folder ``sheet`` was read from."""
    spark = sheet.sparkSession
    result = refresh(sheet, store, index, resolve, on_duplicate, prefix, base, changes=True)
    header = header_row(sheet).select(
        "row_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in SHEET_COLUMNS]
    )
    header.unionByName(result.rows).write.mode("overwrite").parquet(f"{out_dir}/sheet")
    snapshot = spark.read.parquet(f"{out_dir}/sheet")
    data_rows = snapshot.filter(F.col("row_id") != HEADER_ROW_ID)
    result.changes.write.mode("overwrite").parquet(f"{out_dir}/changes")
    fetches = plan_fetches(canonicalize_links(data_rows, base), store, base=base).filter(
        F.col("status") == "missing"
    )
    fetches.write.mode("overwrite").parquet(f"{out_dir}/fetches")
    return UpdateResult(
        snapshot=snapshot,
        cells_written=len(REFRESH_FIELDS) * data_rows.count(),
        changes=spark.read.parquet(f"{out_dir}/changes"),
        first_duplicate=result.first_duplicate,
        fetches=spark.read.parquet(f"{out_dir}/fetches"),
    )


def write_back(
    current: DataFrame,
    prior: DataFrame,
    store: DataFrame,
    index: DataFrame,
    out_path: str,
    prefix: str = MIRROR_PREFIX,
    base: str = BASE_URL,
) -> tuple[DataFrame, int]:
    """Merge a refresh of the earlier snapshot ``prior`` into ``current``:
    refreshed rows take the nine refreshable cells, score and listen date
    always stay current.  Writes the new snapshot to ``out_path`` and returns
    (snapshot, cells written)."""
    rows = scan_sheet(current, unwrap=False)
    if rows.limit(1).count() == 0:
        raise ValueError("cannot write back into an empty sheet")
    refreshed = refresh(prior, store, index, prefix=prefix, base=base).rows
    r = refreshed.select(F.col("row_id").alias("_rid"), *[F.col(c).alias(f"r_{c}") for c in REFRESH_FIELDS])
    merged = rows.join(r, F.col("row_id") == F.col("_rid"), "left")
    hit = F.col("_rid").isNotNull()
    out = merged.select(
        "row_id",
        *[
            (F.when(hit, F.col(f"r_{c}")).otherwise(F.col(c)) if c in REFRESH_FIELDS else F.col(c)).alias(c)
            for c in SHEET_COLUMNS
        ],
    )
    out.write.mode("overwrite").parquet(out_path)
    matched = rows.join(refreshed.select("row_id"), "row_id", "left_semi").count()
    return rows.sparkSession.read.parquet(out_path), len(REFRESH_FIELDS) * matched


def publish(
    sheet: DataFrame,
    store: DataFrame,
    index: DataFrame,
    out_dir: str,
    strict: bool = False,
    resolve: bool = False,
    on_duplicate: str = "stop",
    prefix: str = MIRROR_PREFIX,
    base: str = BASE_URL,
) -> DataFrame:
    """The whole update run: refresh and write the sheet, then from that one
    persisted snapshot the public CSV, the per-reason extracts and the
    catalogue extract, in that order; a failing step stops the run.

    Returns one row per written output with its data row count.
    """
    spark = sheet.sparkSession
    update = metadata_update(sheet, store, index, out_dir, resolve, on_duplicate, prefix, base)
    scanned = scan_sheet(update.snapshot)
    generate_public_csv(scanned, f"{out_dir}/public")
    if strict:
        fail_on_errors(scanned)
    export_by_descriptor(scanned, f"{out_dir}/reasons")
    export_catalog_csv(scanned, f"{out_dir}/all")

    from cratedig.operators.exports import read_extracts
    from cratedig.sources.files import EXTRACT_SCHEMA, PUBLIC_SCHEMA, read_csv_cells

    def counted(name, df):
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")

    reasons = (
        read_extracts(spark, f"{out_dir}/reasons")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.concat(F.lit("reason:"), F.col("name")).alias("output"), "rows")
    )
    return (
        counted("sheet", spark.read.parquet(f"{out_dir}/sheet").filter(F.col("row_id") != HEADER_ROW_ID))
        .unionByName(counted("public", read_csv_cells(spark, f"{out_dir}/public", PUBLIC_SCHEMA)))
        .unionByName(reasons)
        .unionByName(counted("all", read_csv_cells(spark, f"{out_dir}/all", EXTRACT_SCHEMA)))
    )
