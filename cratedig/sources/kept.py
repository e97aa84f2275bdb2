"""Tables with one row per key that are kept between runs and take in batches."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.config import shared_dir

# Parts of a kept table, by a hash of the key.  A batch rewrites only the parts that its keys fall into.
BUCKETS = 64
_LOG = "epoch int, version long, bucket int, folder string, source string"


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A folder written earlier, empty before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_keys(rows: DataFrame, *keys: str) -> list[str]:
    """What to group rows of a kept table by: its keys, behind the bucket where the rows have one."""
    return [*(["bucket"] if "bucket" in rows.columns else []), *keys]


class KeptTable:
    """One row per key, in a folder of its own.

    ``merge`` reduces rows of equal keys to one; it must give the same result
    whatever the order and grouping of the rows, and for repeated ones.  Its rows
    lie together by ``bucket``, which it groups by as well (see :func:`table_keys`)
    and keeps, so that they are dealt out once for merging and writing.

    An intake writes new versions of the touched buckets, then appends one
    small file to the log, which names them and the sources taken in.  Before
    that nothing new is visible, so a stopped intake can simply run again.  One
    writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], merge: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.keys, self.merge, self.buckets = spark, path, schema, keys, merge, buckets

    def log(self) -> DataFrame:
        """Log rows since the last restart."""
        log = read_written(self.spark, f"{self.path}/log", _LOG)
        return log.join(log.agg(F.max("epoch").alias("epoch")), "epoch")

    def sources(self) -> DataFrame:
        """What the table has taken in: one name per batch or file."""
        return self.log().filter("source is not null").select("source")

    def _folders(self) -> dict[int, str]:
        """The folder that holds the current version of each bucket."""
        current = self.log().filter("bucket is not null").groupBy("bucket").agg(F.max_by("folder", "version").alias("folder"))
        return {r.bucket: f"{r.folder}/bucket={r.bucket}" for r in current.collect()}

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The table."""
        return self._rows(list(self._folders().values()))

    def _write(self, rows: DataFrame) -> dict[int, str]:
        """Merge rows and write them to a new folder by bucket; returns the folder for each of their buckets."""
        folder = f"{self.path}/rows/{uuid.uuid4().hex}"
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        names = self.spark.createDataFrame([], self.schema).columns
        dealt = rows.select(*names, bucket.alias("bucket")).repartitionById(self.buckets, F.col("bucket"))
        self.merge(dealt).select(*names, "bucket").write.partitionBy("bucket").parquet(folder, compression="zstd")
        written = self.spark.read.schema(f"{self.schema}, bucket int").parquet(folder).select("bucket").distinct()
        return {r.bucket: folder for r in written.collect()}

    def take_in(self, rows: DataFrame, sources: DataFrame, restart: bool = False) -> list[int]:
        """Merge ``rows`` into the table and note their ``sources``; returns
        the rewritten buckets.  With ``restart`` the rows replace the table.

        The new rows are written once.  Where the table has no rows yet they
        stay as written; only buckets with earlier rows are merged and written again."""
        folders = self._write(rows)
        kept = {} if restart else {b: path for b, path in self._folders().items() if b in folders}
        if kept:
            fresh = self._rows([f"{folders[b]}/bucket={b}" for b in kept])
            folders |= self._write(self._rows(list(kept.values())).unionByName(fresh))
        touched = sorted(folders)
        state = self.log().agg(F.max("epoch").alias("epoch"), F.max("version").alias("version")).first()
        epoch, version = state.epoch or 0, (state.version or 0) + 1
        entry = [F.lit(epoch + restart).cast("int").alias("epoch"), F.lit(version).cast("long").alias("version")]
        written = self.spark.createDataFrame([(b, folders[b], None) for b in touched], "bucket int, folder string, source string")
        noted = sources.select(F.lit(None).cast("int").alias("bucket"), F.lit(None).cast("string").alias("folder"), "source")
        written.unionByName(noted).select(*entry, "bucket", "folder", "source").coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return touched


def _file_name() -> Column:
    """The file that a row was read from, with its size and time of writing."""
    written = F.unix_micros(F.col("_metadata.file_modification_time"))
    return F.concat_ws("|", "_metadata.file_path", "_metadata.file_size", written).alias("source")


def follow_files(kept: KeptTable, table: DataFrame, prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring ``kept`` up to date with the files of ``table`` and read it.

    Files that it has taken in are not read again.  If one of them is gone or
    was written anew, the table is built afresh.
    """
    files, known = table.select(_file_name()).distinct(), kept.sources()
    changed = not known.join(files, "source", "left_anti").isEmpty()
    new = files if changed else files.join(known, "source", "left_anti")
    new = new.checkpoint()
    if not new.isEmpty():
        rows = table.select("*", _file_name())
        kept.take_in(prepare(rows.join(F.broadcast(new), "source", "left_semi").drop("source")), new, restart=changed)
    return kept.read()


def kept_path(spark: SparkSession, name: str, origin: str) -> str:
    """The folder of a table that is kept for the tables at ``origin``."""
    return f"{shared_dir(spark)}/kept/{name}-{hashlib.sha256(origin.encode()).hexdigest()[:16]}"
