"""Token-id files for training: flat integer shards with 64-bit document offsets."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.arrays import bound_batches, row_slices
from cratedig.llm.pieces import PieceEncoder

SHARDS = "shards.parquet"


@lru_cache(maxsize=2)
def _encoder(tokenizer_path: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True

    def encode(pieces: list[str]) -> list[list[int]]:
        ids: list[list[int]] = []
        for k in range(0, len(pieces), 20_000):
            ids += [e.ids for e in tokenizer.encode_batch_fast(pieces[k : k + 20_000], add_special_tokens=False)]
        return ids

    return PieceEncoder(encode)


def _folder(uri: str) -> tuple[pa.fs.FileSystem, str]:
    if "://" in uri or uri.startswith("file:"):
        return pa.fs.FileSystem.from_uri(uri)
    return pa.fs.LocalFileSystem(), os.path.abspath(uri)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0, shards: int | None = None) -> None:
    """Encode every whole text with a byte-level tokenizer file and write the
    ids, each document's followed by ``end_id``, in ascending doc_id order.

    ``folder`` is a new folder that all executors reach.  Shard k holds the
    documents after those of shard k - 1:

    - ``k.ids``: the token ids as little-endian unsigned integers, 16 bits wide
      if the vocabulary fits, else 32;
    - ``k.offsets``: n + 1 64-bit offsets of its n documents in those ids;
    - ``k.docs``: their doc_ids, 64 bits each.

    ``shards.parquet`` lists each shard's width, number of documents and of
    ids, and its base: the ids in all shards before it.

    A null text counts as empty and consists of ``end_id`` alone.  Rows without
    doc_id come first and are stored under the lowest 64-bit integer.  Rows that
    repeat a doc_id are all written.  A task that runs again replaces its
    files with the same content.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    files, root = _folder(folder)
    files.create_dir(root, recursive=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _folder(folder)
        shard = TaskContext.get().partitionId()
        encoder = _encoder(tokenizer_path)
        draft = f"{root}/.{shard}-{uuid.uuid4().hex}"
        total, ends, doc_ids = 0, [np.zeros(1, np.int64)], []
        with files.open_output_stream(f"{draft}.ids") as out:
            for batch in row_slices(batches, "text"):
                ids, offsets = encoder(batch.column("text"))
                ids = np.insert(ids, offsets[1:], end_id)
                out.write(ids.astype(f"<u{width}").tobytes())
                ends.append(total + offsets[1:] + np.arange(1, len(offsets)))
                doc_ids.append(batch.column("doc_id").fill_null(-(1 << 63)).to_numpy())
                total += len(ids)
        for name, parts in (("offsets", ends), ("docs", doc_ids)):
            with files.open_output_stream(f"{draft}.{name}") as out:
                for part in parts:
                    out.write(part.astype("<i8").tobytes())
        for name in ("ids", "offsets", "docs"):
            files.move(f"{draft}.{name}", f"{root}/{shard}.{name}")
        count = sum(map(len, doc_ids))
        figures = {"shard": shard, "width": width, "documents": count, "ids": total}
        yield pa.RecordBatch.from_pydict({name: pa.array([value], pa.int64()) for name, value in figures.items()})

    from tokenizers import Tokenizer

    width = 2 if max(Tokenizer.from_file(tokenizer_path).get_vocab_size() - 1, end_id) < 1 << 16 else 4
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    # One row per shard comes to the driver, which adds up the bases.
    written = ordered.mapInArrow(write, "shard long, width long, documents long, ids long").toPandas().sort_values("shard")
    written["base"] = written["ids"].cumsum() - written["ids"]
    with files.open_output_stream(f"{root}/{SHARDS}") as out:
        pa.parquet.write_table(pa.Table.from_pandas(written, preserve_index=False), out)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files: doc_id, start (ids of all
    documents before it), n_tokens and ids (little-endian unsigned 32-bit
    integers, end id included).  Local files are mapped, not read whole."""
    files, root = _folder(folder)
    with files.open_input_file(f"{root}/{SHARDS}") as source:
        shards = {row["shard"]: row for row in pa.parquet.read_table(source).to_pylist()}

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _folder(folder)

        def array(name: str, kind: str) -> np.ndarray:
            path = f"{root}/{name}"
            if not files.get_file_info(path).size:
                return np.zeros(0, kind)
            if isinstance(files, pa.fs.LocalFileSystem):
                return np.memmap(path, kind, "r")
            with files.open_input_file(path) as source:
                return np.frombuffer(source.read(), kind)

        for shard in (k for batch in batches for k in batch.column(0).to_pylist() if k in shards):
            row = shards[shard]
            ids, offsets, docs = array(f"{shard}.ids", f"<u{row['width']}"), array(f"{shard}.offsets", "<i8"), array(f"{shard}.docs", "<i8")
            first = 0
            while first < len(docs):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 20), side="right")) - 1)
                bounds = offsets[first : last + 1]
                wide = ids[bounds[0] : bounds[-1]].astype("<u4").tobytes()
                starts = (bounds - bounds[0]).tolist()
                names = docs[first:last]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names, pa.int64(), mask=names == -(1 << 63)),
                        pa.array(row["base"] + bounds[:-1], pa.int64()),
                        pa.array(np.diff(bounds), pa.int64()),
                        pa.array([wide[4 * a : 4 * b] for a, b in zip(starts, starts[1:])], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )
                first = last

    count = max(shards, default=-1) + 1
    return spark.range(0, count, 1, max(1, count)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
