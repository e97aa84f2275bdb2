"""Allow and block rules on URL prefixes, by a sorted range join."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SAMPLE_PER_RANGE = 50


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a URL; both empty for a null or a text without ``://``."""
    text = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def host_key(host: Column | str) -> Column:
    """The host's labels from last to first, each closed by a dot: a domain's
    key begins the keys of all its subdomains, so they sort as one interval."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass over keys in order with a stack of the rule hosts that hold the current one."""
    part, stack = None, []  # stack of (host key, {path: (length, blocks, rule)})
    for batch in batches:
        found: list[tuple] = []
        for page_id, piece, key, host, path, blocks, rule in zip(*(c.to_pylist() for c in batch.columns)):
            if piece != part:
                part, stack = piece, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                mine = (len(rule), blocks, rule)
                stack[-1][1][path] = max(mine, stack[-1][1].get(path, mine))
                continue
            fits = []
            for _, paths in stack:
                if len(paths) > len(path):
                    fits += [paths[path[:n]] for n in range(len(path) + 1) if path[:n] in paths]
                else:
                    fits += [verdict for start, verdict in paths.items() if path.startswith(start)]
            _, blocks, rule = max(fits, default=(0, None, None))
            found.append((page_id, host, path, rule, blocks))
        kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_())
        columns = zip(*found) if found else [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["page_id", "host", "path", "rule", "blocks"])


def judge_urls(pages: DataFrame, rules: DataFrame, ranges: int | None = None) -> DataFrame:
    """The verdict of the longest rule that fits each page's URL.

    ``pages`` needs page_id and url; ``rules`` host, path and verdict (``block``
    or ``allow``).  A rule fits its host and all subdomains where the URL's path
    starts with the rule's.  The longest host and path together win; of two as
    long, a block, then the later in alphabetical order.  Returns page_id,
    host, path, rule (host and path; null if none fits) and verdict, which is
    ``allow`` where no rule fits.

    Pages and rules meet in ranges of their sort keys.  Range limits come from a
    sample of ``SAMPLE_PER_RANGE`` keys per range; they steer only how evenly
    rows are dealt.  Pages of one host may fall into many ranges, and a rule
    goes to each range that its interval touches.

    Rules with a null part are left out; a null URL has no host and path.
    """
    spark = pages.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_parts("url")
    keyed = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path")).withColumn("key", host_key("host"))
    spread = F.concat("key", F.lower(F.hex(F.xxhash64("page_id", "path"))))
    total = max(1, pages.count())
    sample = keyed.select(spread.alias("k")).sample(min(1.0, SAMPLE_PER_RANGE * ranges / total), seed=7)
    keys = sorted(row.k.encode() for row in sample.collect())
    limits = sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []

    @F.arrow_udf("int")
    def range_of(values: pa.Array) -> pa.Array:
        return pa.array([bisect_right(limits, v.encode()) for v in values.to_pylist()], pa.int32())

    none = F.lit(None)
    rows = keyed.select(
        "page_id", range_of(spread).alias("part"), "key", "host", "path", none.cast("boolean").alias("blocks"), none.cast("string").alias("rule")
    )
    ruled = rules.dropna(subset=["host", "path", "verdict"]).select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
    ruled = ruled.withColumn("key", host_key("host"))
    ruled = ruled.select(
        F.lit(None).cast("long").alias("page_id"),
        F.explode(F.sequence(range_of("key"), range_of(F.concat("key", F.lit("\U0010ffff"))))).alias("part"),
        "key", "host", "path",
        (F.col("verdict") == "block").alias("blocks"),
        F.concat("host", "path").alias("rule"),
    )
    judged = (
        rows.unionByName(ruled).repartition(ranges, "part")
        .sortWithinPartitions("part", "key", F.col("rule").isNull())
        .mapInArrow(_sweep, "page_id long, host string, path string, rule string, blocks boolean")
    )
    return judged.select("page_id", "host", "path", "rule", F.when(F.col("blocks"), "block").otherwise("allow").alias("verdict"))
