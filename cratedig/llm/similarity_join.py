"""Exact join of similar documents in the metric space of Jaccard distances."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.config import checkpoint_root
from cratedig.llm.arrays import bound_batches, mix64, ranges, row_slices, shingle_sets, utf8_view, whole_groups
from cratedig.operators.graph import connected_components

# The most frequent shingles, at most this many, come last in the order of shingles.  Any order gives the same links.
FREQUENT = 100_000
# Buckets of the shingle counts that bound a distance from below.
BUCKETS = 64
# Members up to which a cell is screened in one task; a larger one goes on unscreened.
CELL_MEMBERS = 5_000
# Shingles that one task compares at once; a region with more is split by rings around its pivot, at most ROUNDS times.
REGION_SHINGLES = 2_000_000
ROUNDS = 4
# A region splits around this many pivots until it has FEW members.
PIVOTS, FEW = 6, 24

Arrow = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _shingles(batches: Iterable[pa.RecordBatch], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle sets of all rows, end to end, and their offsets."""
    parts = [shingle_sets(*utf8_view(s.column("text")), words) for s in row_slices(batches, "text")]
    sizes = np.concatenate([np.diff(limits) for _, limits in parts]) if parts else np.zeros(0, np.int64)
    codes = np.concatenate([codes for codes, _ in parts]) if parts else np.zeros(0, np.uint64)
    return codes, np.append(0, np.cumsum(sizes)).astype(np.int64)


def _repeated(words: int) -> Arrow:
    def repeated(batches):
        for batch in batches:
            codes, seen = np.unique(_shingles([batch], words)[0], return_counts=True)
            often = seen > 1
            yield pa.RecordBatch.from_arrays([pa.array(codes[often].astype(np.int64)), pa.array(seen[often])], ["shingle", "seen"])

    return repeated


def frequent_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """The shingles that repeat most within batches of documents, sorted; at most ``FREQUENT``."""
    seen = texts.mapInArrow(_repeated(words), "shingle long, seen long").groupBy("shingle").agg(F.sum("seen").alias("seen"))
    most = seen.filter("seen >= 50").orderBy(F.desc("seen"), "shingle").limit(FREQUENT).select("shingle").toPandas()
    return np.sort(most["shingle"].to_numpy(np.uint64))


def _sketch(words: int, percent: int, frequent: np.ndarray) -> Arrow:
    """Per text: size and key of its set, its first shingles in the common
    order (similar sets share one of them), and its shingle counts by bucket."""

    def sketch(batches):
        for batch in row_slices(batches, "text"):
            codes, limits = _shingles([batch], words)
            sizes = np.diff(limits)
            row = np.repeat(np.arange(len(sizes)), sizes)
            mixed = mix64(codes.copy())
            often = np.zeros(len(codes), bool)
            if len(frequent):
                often = frequent[np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)] == codes
            ordered = codes[np.lexsort((mixed, often, row))]
            first = np.arange(len(codes)) - limits[row] < (sizes - -(-percent * sizes // 100) + 1)[row]
            per_row = np.bincount(row[first], minlength=len(sizes))
            counts = np.bincount(row * BUCKETS + (mixed % np.uint64(BUCKETS)).astype(np.int64), minlength=len(sizes) * BUCKETS)
            counts = np.minimum(counts, 255).astype(np.uint8).reshape(-1, BUCKETS)
            sums = [np.append(np.uint64(0), np.cumsum(mix64(codes + np.uint64(salt << 52)))) for salt in (1, 2)]
            keys = np.stack([s[limits[1:]] - s[limits[:-1]] for s in sums], axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array([k.tobytes() if n else None for k, n in zip(keys, sizes)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_row)), pa.int32()), pa.array(ordered[first].astype(np.int64))),
                    pa.array([c.tobytes() for c in counts], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "first", "counts"],
            )

    return sketch


def _screen(percent: int) -> Arrow:
    """Keep the members of a cell that may have a similar one there.

    Sets of one cell are sorted by size.  The sum of differences of two sets'
    counts never exceeds the number of shingles that only one of them has.
    What stays goes to the region of one of its members, the cell's pivot.
    """

    def screen(batches):
        for table, groups in whole_groups(batches, ["cell"]):
            ids, sizes = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy()
            counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint8).reshape(-1, BUCKETS).astype(np.int16)
            end = np.repeat(groups[1:], np.diff(groups))
            near = np.zeros(len(ids), bool)
            step, left = 1, np.arange(len(ids))
            while len(left := left[left + step < end[left]]):
                left = left[100 * sizes[left] >= percent * sizes[left + step]]
                i = left[~(near[left] & near[left + step])]
                apart = np.abs(counts[i] - counts[i + step]).sum(axis=1, dtype=np.int64)
                i = i[apart * (100 + percent) <= (100 - percent) * (sizes[i] + sizes[i + step])]
                near[i] = near[i + step] = True
                step += 1
            kept = np.flatnonzero(near)
            cell = np.searchsorted(groups, kept, side="right")
            order = np.lexsort((mix64(ids[kept].astype(np.uint64)), cell))
            kept, cell = kept[order], cell[order]
            lead = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else np.zeros(0, np.int64)
            pivots = np.repeat(ids[kept[lead]], np.diff(np.append(lead, len(cell))))
            yield pa.RecordBatch.from_arrays([pa.array(pivots), pa.array(ids[kept]), pa.array(sizes[kept])], ["region", "doc_id", "n_shingles"])

    return screen


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """(region, doc_id, n_shingles, own): sets at a distance below 1 of a
    pivot.  Any two similar sets meet in a region."""
    cells = sets.select("doc_id", "n_shingles", F.explode("first").alias("cell"))
    shared = cells.groupBy("cell").agg(
        F.count(F.lit(1)).alias("members"), F.min_by("doc_id", F.xxhash64("doc_id")).alias("region")
    ).filter("members > 1")
    met = cells.join(shared, "cell")
    screened = (
        met.filter(F.col("members") <= CELL_MEMBERS).select("cell", "doc_id", "n_shingles")
        .join(sets.select("doc_id", "counts"), "doc_id")
        .repartition("cell").sortWithinPartitions("cell", "n_shingles", "doc_id")
        .select("cell", "doc_id", "n_shingles", "counts")
        .mapInArrow(_screen(percent), "region long, doc_id long, n_shingles long")
    )
    large = met.filter(F.col("members") > CELL_MEMBERS).select("region", "doc_id", "n_shingles")
    return screened.unionByName(large).distinct().withColumn("own", F.lit(True))


class _Members:
    """Sets of one region, joined step by step into groups of similar ones."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, limits: np.ndarray, percent: int):
        self.ids, self.starts, self.sizes, self.percent = ids, limits[:-1], np.diff(limits), percent
        names, self.codes = np.unique(codes, return_inverse=True)
        self.mark = np.zeros(len(names), np.int64)
        self.group = np.unique(ids, return_inverse=True)[1]
        self.links: list[tuple[int, int]] = []

    def measure(self, one: int, others: np.ndarray) -> np.ndarray:
        """Distances of ``others`` from ``one``; similar ones are linked to it."""
        own = self.codes[self.starts[one] : self.starts[one] + self.sizes[one]]
        self.mark[own] = 1
        sizes = self.sizes[others]
        both = np.add.reduceat(self.mark[self.codes[ranges(self.starts[others], sizes)]], np.cumsum(sizes) - sizes)
        self.mark[own] = 0
        either = sizes + self.sizes[one] - both
        groups, first = np.unique(self.group[others[100 * both >= self.percent * either]], return_index=True)
        near = others[100 * both >= self.percent * either][first]
        near = near[groups != self.group[one]]
        self.links += [(int(self.ids[one]), int(self.ids[j])) for j in near]
        self.group[np.isin(self.group, self.group[near])] = self.group[one]
        return 1 - both / either

    def compare(self, own: np.ndarray, guests: np.ndarray) -> None:
        """Every pair with an own member, but for pairs already joined or too unequal in size."""
        everyone = np.append(own, guests)
        for k, one in enumerate(own):
            others = everyone[k + 1 :]
            small, large = np.minimum(self.sizes[others], self.sizes[one]), np.maximum(self.sizes[others], self.sizes[one])
            others = others[(self.group[others] != self.group[one]) & (100 * small >= self.percent * large)]
            if len(others):
                self.measure(one, others)

    def join(self, own: np.ndarray, guests: np.ndarray) -> None:
        """Split around pivots into Voronoi regions, and join each in turn.

        A member similar to one of another region is at most twice the largest
        distance of similar sets farther from that region's pivot than from
        its own, so it enters that region as a guest.
        """
        window = 2 * (100 - self.percent) / 100 + 1e-9
        todo = [(own, guests)]
        while todo:
            own, guests = todo.pop()
            everyone = np.append(own, guests)
            if not len(own) or (self.group[everyone] == self.group[everyone[0]]).all():
                continue
            if len(everyone) <= FEW or len(own) == 1:
                self.compare(own, guests)
                continue
            apart = [self.measure(own[0], everyone)]
            while len(apart) < PIVOTS:
                farthest = int(np.min(apart, axis=0)[: len(own)].argmax())
                apart.append(self.measure(own[farthest], everyone))
            apart = np.stack(apart)
            nearest, least = apart.argmin(axis=0), apart.min(axis=0)
            for k in range(PIVOTS):
                mine = nearest[: len(own)] == k
                close = apart[k] <= least + window
                close[: len(own)] &= ~mine
                mine, close = own[mine], everyone[close]
                if len(mine) + len(close) > 0.8 * len(everyone):
                    self.compare(mine, close)
                else:
                    todo.append((mine, close))


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["src", "dst"])


def _join(words: int, percent: int) -> Arrow:
    def join(batches):
        for table, groups in whole_groups(batches, ["region"], min_rows=1):
            codes, limits = _shingles(table.to_batches(), words)
            ids, own = (table.column(c).to_numpy() for c in ("doc_id", "own"))
            for a, b in zip(groups[:-1], groups[1:]):
                members = _Members(ids[a:b], codes[limits[a] : limits[b]], limits[a : b + 1] - limits[a], percent)
                filled = members.sizes > 0
                members.join(np.flatnonzero(own[a:b] & filled), np.flatnonzero(~own[a:b] & filled))
                yield _pairs(members.links)

    return join


def _rings(words: int, percent: int) -> Arrow:
    """Each member's ring around its region's pivot: 0 holds the sets similar
    to the pivot; each further ring is as wide as similar sets can be apart."""

    def rings(batches):
        part, pivot = None, None
        for batch in row_slices(batches, "text"):
            codes, limits = _shingles([batch], words)
            found = []
            for i, (region, slot, lead) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("region", "slot", "lead")))):
                own = codes[limits[i] : limits[i + 1]]
                if (region, slot) != part:
                    part, pivot = (region, slot), own
                both = len(np.intersect1d(own, pivot, assume_unique=True))
                either = max(len(own) + len(pivot) - both, 1)
                found.append(None if lead else max(-(-100 * (either - both) // (either * (100 - percent))) - 1, 0))
            kept = pa.array([k is not None for k in found])
            out = batch.select(["region", "pivot", "doc_id", "n_shingles", "own"])
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(found, pa.int32())], [*out.schema.names, "ring"]).filter(kept)

    return rings


def _split(regions: DataFrame, sizes: DataFrame, texts: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Rings of large regions as new regions, and the links to their pivots.

    Members are dealt over many tasks; the pivot comes first in each.  Similar
    members lie in the same ring or in neighbouring ones, so members visit
    those.  Members of ring 0 are joined by the pivot and only meet others.
    """
    dealt = regions.join(sizes, "region").select(
        "region", "pivot", "doc_id", "n_shingles", "own", F.pmod(F.xxhash64("doc_id"), "slots").cast("int").alias("slot"), F.lit(False).alias("lead")
    )
    leads = sizes.select(
        "region", "pivot", F.col("pivot").alias("doc_id"), F.lit(0).cast("long").alias("n_shingles"), F.lit(True).alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot"), F.lit(True).alias("lead"),
    )
    measured = (
        dealt.unionByName(leads).join(texts, "doc_id")
        .repartition("region", "slot").sortWithinPartitions("region", "slot", F.desc("lead"))
        .select("region", "pivot", "doc_id", "n_shingles", "own", "slot", "lead", "text")
        .mapInArrow(_rings(words, percent), "region long, pivot long, doc_id long, n_shingles long, own boolean, ring int")
        .checkpoint()
    )
    ring = F.col("ring")
    visits = F.when(F.col("own"), F.array(ring, ring + 1)).when(ring == 0, F.array(ring + 1)).otherwise(F.array(ring - 1, ring, ring + 1))
    moved = measured.select("region", "doc_id", "n_shingles", "own", "ring", F.explode(visits).alias("to"))
    moved = moved.select(F.xxhash64("region", "to").alias("region"), "doc_id", "n_shingles", (F.col("own") & (ring == F.col("to"))).alias("own"), "to")
    living = moved.groupBy("region").agg(F.bool_or("own").alias("owned"), F.count(F.lit(1)).alias("members"), F.bool_or(~F.col("own") | (F.col("to") > 0)).alias("open"))
    living = living.filter("owned and open and members > 1").select("region")
    links = measured.filter("ring = 0 and pivot != doc_id").select(F.col("pivot").alias("src"), F.col("doc_id").alias("dst"))
    return moved.drop("to").join(living, "region", "left_semi"), links


def _tiles(regions: DataFrame, sizes: DataFrame) -> DataFrame:
    """Large regions as one region for every pair of blocks of their members."""
    block = F.pmod(F.xxhash64("doc_id"), "slots").cast("int")
    cut = regions.join(sizes.select("region", "slots"), "region").select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("other"))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return cut.select(F.xxhash64("region", low, high).alias("region"), "doc_id", "n_shingles", "own")


def similar_documents(docs: DataFrame, words: int = 5, similarity: float = 0.8, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Join all documents whose sets of ``words``-word shingles have a Jaccard
    similarity of at least ``similarity`` (in whole percent), and name the
    groups that the links form.  No link is missed.

    ``docs`` needs doc_id (integer) and text; other columns are ignored.
    Returns one row per input row: doc_id, n_shingles (distinct shingles) and
    component_id (smallest doc_id reachable by links, itself included).

    Only sets that share a shingle are less than 1 apart, so pivots gather
    their regions through shared shingles.  Regions then split around further
    pivots; the triangle inequality tells which members to repeat in a
    neighbouring region.  Regions too large for a task split into rings first.

    A null, empty or blank text has no shingles and is linked with nothing.
    Equal texts are one set, compared once.  Rows that repeat a doc_id are one
    document.  A row without doc_id has no component_id and links nothing.
    """
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    percent = round(100 * similarity)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    frequent = frequent_shingles(texts.select("text"), words)
    rows = texts.mapInArrow(
        _sketch(words, percent, frequent), "doc_id long, n_shingles long, set_key binary, first array<long>, counts binary"
    ).checkpoint()
    named = rows.filter("doc_id is not null and set_key is not null")
    sets = named.groupBy("set_key").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "first", "counts"), "doc_id").alias("least")
    ).select("set_key", "least.*")

    regions = _regions(sets, percent).checkpoint()
    links = None
    for round_ in range(ROUNDS + 1):
        sizes = (
            regions.groupBy("region").agg(F.sum("n_shingles").alias("volume"), F.min_by("doc_id", F.when(F.col("own"), F.xxhash64("doc_id", F.lit(round_)))).alias("pivot"))
            .filter(F.col("volume") > region_shingles)
            .select("region", "pivot", F.ceil(2 * F.col("volume") / region_shingles).cast("int").alias("slots")).checkpoint()
        )
        if sizes.isEmpty():
            break
        rest = regions.join(sizes, "region", "left_anti")
        if round_ == ROUNDS:
            regions = rest.unionByName(_tiles(regions, sizes))
            break
        rings, found = _split(regions, sizes, texts, words, percent)
        links = found if links is None else links.unionByName(found)
        regions = rest.unionByName(rings).groupBy("region", "doc_id", "n_shingles").agg(F.bool_or("own").alias("own")).checkpoint()

    joined = (
        regions.join(texts, "doc_id")
        .repartition("region").sortWithinPartitions("region")
        .select("region", "doc_id", "own", "text")
        .mapInArrow(_join(words, percent), "src long, dst long")
    )
    own_set = sets.select("set_key", F.col("doc_id").alias("first_id"))
    homes = named.select("doc_id", "set_key").join(own_set, "set_key").select("doc_id", F.col("first_id").alias("dst"))
    several = homes.groupBy("doc_id").agg(F.min("dst").alias("src"), F.max("dst").alias("last")).filter("src != last")
    several = homes.join(several, "doc_id").select("src", "dst")
    links = joined.unionByName(several) if links is None else joined.unionByName(several).unionByName(links)
    groups = connected_components(links)
    component = (
        own_set.join(groups, own_set.first_id == groups.node, "left")
        .select("set_key", F.coalesce("component", "first_id").alias("component_id"))
    )
    alone = rows.filter("set_key is null or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.select("doc_id", "n_shingles", "set_key").join(component, "set_key").select("doc_id", "n_shingles", "component_id").unionByName(alone)
