"""A corpus stored as token files sorted by document ID, plus a manifest of each file's global token offset.

Each task attempt writes to unique file names. Spark then commits the manifest, which lists only the files from
successful attempts, so a lost executor at worst leaves an orphaned file that is never read.
"""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.llm.columns import or_empty
from lexitally.llm.tasks import (
    Batches,
    bounded_ranges,
    map_batches,
    offsets_of,
    small_batches,
)
from lexitally.llm.token_files.encoder import BatchEncoder
from lexitally.llm.token_files.file_format import TokenFile, write_token_file
from lexitally.operators.skew import lookup_join
from lexitally.session import shuffle_partitions
from lexitally.sources.filesystem import FileStore, escape_glob
from lexitally.workspace import materialize

TOKENS_PER_FILE = 1 << 24

_TEXT_BYTES_PER_BATCH = 12 << 20
_TOKENS_PER_BATCH = 1 << 18
_TASK_OFFSET_BITS = 24


@dataclass(frozen=True)
class TokenDataset:
    """A persisted token dataset. ``folder`` must be on a filesystem accessible to both Spark and Arrow."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return one row per ``file`` with its global token offset (``start``), ``n_docs`` and ``n_tokens``."""
        return self.spark.read.parquet(escape_glob(f"{self.folder}/manifest"))

    def documents(self) -> DataFrame:
        """Read documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian 32-bit integers)."""
        files_dir = _files_folder(self.spark, self.folder)

        def read_files(batches: Batches) -> Batches:
            for batch in batches:
                for entry in batch.to_pylist():
                    with _open_input(f"{files_dir}/{entry['file']}") as source:
                        yield from _read_documents(TokenFile(source), entry["start"])

        entries = (
            self.manifest()
            .select("file", "start")
            .repartitionByRange(shuffle_partitions(self.spark), "start")
        )
        return map_batches(
            entries, read_files, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct in-range ``position``, using a few small reads per lookup."""
        files_dir = _files_folder(self.spark, self.folder)

        def fetch_tokens(batches: Batches) -> Batches:
            for batch in batches:
                token_ids = []
                for file_name, requests in groupby(
                    batch.to_pylist(), key=itemgetter("file")
                ):
                    with _open_input(f"{files_dir}/{file_name}") as source:
                        read_tokens = TokenFile(source).tokens
                        token_ids += [
                            int(read_tokens(row["place"], row["place"] + 1)[0])
                            for row in requests
                        ]
                yield pa.record_batch(
                    {"position": batch["position"], "token_id": token_ids}
                )

        first, last = (
            F.shiftright(F.expr(bound), _TASK_OFFSET_BITS)
            for bound in ("start", "start + n_tokens - 1")
        )
        files_by_bucket = (
            self.manifest()
            .withColumn("stretch", F.explode(F.sequence(first, last)))
            .groupBy("stretch")
            .agg(F.collect_list(F.struct("file", "start", "n_tokens")).alias("files"))
        )
        bucketed = positions.select(
            "position", F.shiftright("position", _TASK_OFFSET_BITS).alias("stretch")
        ).distinct()
        requests = (
            lookup_join(bucketed, files_by_bucket, ["stretch"])
            .select(F.col("position").cast("long"), F.inline("files"))
            .withColumn("place", F.col("position") - F.col("start"))
            .filter("place >= 0 AND place < n_tokens")
        )
        return map_batches(
            requests.orderBy("position"), fetch_tokens, "position long, token_id long"
        )


def write_token_dataset(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> TokenDataset:
    """Tokenize each text, append ``eos_id``, and write the token IDs to a new folder in ascending ``doc_id`` order.

    Texts are range-partitioned in a single shuffle. Files roll over after the document that reaches the token limit.
    A null or empty text is encoded as just ``eos_id``. Null document IDs sort first, ties are broken by a hash
    of the text, and rows are not deduplicated. Empty input produces a dataset with no token files.
    """
    spark = docs.sparkSession
    store = FileStore(docs.sparkSession)
    if store.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token dataset")
    files_dir = _files_folder(spark, folder)
    store.ensure_folder(files_dir)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_files(batches: Batches) -> Batches:
        task_id = TaskContext.get().partitionId()
        offset = 0
        for doc_ids, lengths, chunks in _iter_file_contents(
            batches, _get_cached_encoder(definition), eos_id, tokens_per_file
        ):
            name = f"tokens-{task_id:06d}-{offset:012d}-{uuid.uuid4().hex}.dac"
            n_tokens = int(lengths.sum())
            filesystem, path = _resolve(f"{files_dir}/{name}")
            with filesystem.open_output_stream(path) as output:
                write_token_file(output, doc_ids, lengths, chunks)
            entry = {
                "task": task_id,
                "file": name,
                "start": offset,
                "n_docs": len(doc_ids),
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])
            offset += n_tokens

    texts = docs.select(
        docs["doc_id"].cast("long"), F.make_valid_utf8(or_empty("text")).alias("text")
    )
    ordered = texts.repartitionByRange(
        "doc_id", F.xxhash64("text")
    ).sortWithinPartitions("doc_id", F.xxhash64("text"))
    schema = "task long, file string, start long, n_docs long, n_tokens long"
    _with_global_offsets(
        materialize(map_batches(ordered, write_files, schema))
    ).write.parquet(f"{folder}/manifest")
    return TokenDataset(spark, folder)


def _iter_file_contents(
    batches: Batches, encoder: BatchEncoder, eos_id: int, tokens_per_file: int
) -> Iterator[tuple[pa.Array, np.ndarray, list[np.ndarray]]]:
    doc_ids, lengths, chunks = [], [], []
    for batch in small_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        token_ids, counts = encoder.encode(batch["text"])
        ids_with_eos = np.insert(token_ids, np.cumsum(counts), eos_id)
        offsets = offsets_of(counts + 1)
        start = 0
        while start < len(counts):
            remaining = tokens_per_file - sum(map(len, chunks))
            stop = int(
                np.clip(
                    np.searchsorted(offsets, offsets[start] + remaining),
                    start + 1,
                    len(counts),
                )
            )
            doc_ids += batch["doc_id"][start:stop].to_pylist()
            lengths.append(counts[start:stop] + 1)
            chunk = ids_with_eos[offsets[start] : offsets[stop]]
            start = stop
            chunks.append(chunk.astype(np.min_scalar_type(chunk.max())))
            if len(chunk) >= remaining:
                yield pa.array(doc_ids, pa.int64()), np.concatenate(lengths), chunks
                doc_ids, lengths, chunks = [], [], []
    if chunks:
        yield pa.array(doc_ids, pa.int64()), np.concatenate(lengths), chunks


def _with_global_offsets(entries: DataFrame) -> DataFrame:
    """Convert ``start`` from a task-local to a global offset. The unpartitioned window has only one row per task."""
    preceding_window = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = entries.groupBy("task").agg(F.sum("n_tokens").alias("n_tokens"))
    tasks = tasks.select(
        "task", F.zeroifnull(F.sum("n_tokens").over(preceding_window)).alias("before")
    )
    return entries.join(tasks, "task").select(
        "file", F.expr("before + start AS start"), "n_docs", "n_tokens"
    )


def _read_documents(token_file: TokenFile, global_offset: int) -> Batches:
    doc_ids = token_file.doc_ids()
    offsets = token_file.doc_offsets()
    for doc_range in bounded_ranges(np.diff(offsets), _TOKENS_PER_BATCH):
        batch_offsets = offsets[doc_range.start : doc_range.stop + 1]
        token_ids = token_file.tokens(int(batch_offsets[0]), int(batch_offsets[-1]))
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_range],
                "start": global_offset + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "ids": [
                    tokens.tobytes()
                    for tokens in np.split(
                        token_ids, batch_offsets[1:-1] - batch_offsets[0]
                    )
                ],
            }
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: Broadcast) -> BatchEncoder:
    """Return the Python worker's encoder, cached across tasks. Parallelism defaults to off as a worker has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchEncoder(definition.value)


def _files_folder(spark: SparkSession, folder: str) -> str:
    return FileStore(spark).full_path(f"{folder}/files")


def _resolve(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and path, adding the URI escaping that Hadoop omits."""
    return pyarrow.fs.FileSystem.from_uri(quote(path, safe="/:@"))


def _open_input(path: str) -> pa.NativeFile:
    filesystem, resolved_path = _resolve(path)
    return filesystem.open_input_file(resolved_path)
