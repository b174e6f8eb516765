"""Read and write a tokenised corpus as binary shards that a trainer can memory-map.

Shard file layout (all values are little-endian):

1. the concatenated token ids of its documents, as 16-bit or 32-bit integers, starting at byte 0;
2. the document boundaries, Elias-Fano encoded instead of stored as a table of 64-bit offsets;
3. the delta-encoded document ids and their null bitmap, compressed with zstandard;
4. a trailer: the sizes of sections 1 to 3 in bytes, the width of a token id, and `MAGIC`.

The folder's Parquet `manifest` lists the shards in order. Spark commits it last, and each task
attempt writes to a unique file name, so orphaned files from lost executors are never read.
"""

import struct
import uuid
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenderlake.llm import arrays, corpus
from tenderlake.llm.arrays import Batches
from tenderlake.llm.elias_fano import EliasFano
from tenderlake.llm.tokenizing import Encoder
from tenderlake.operators.slices import shuffle_partitions
from tenderlake.sources.files import resolve_hadoop_path
from tenderlake.sources.workspace import SMALL_ARROW_BATCHES, session_defaults

MAGIC = b"TOKEF01"

_TRAILER_FORMAT = "<QQQB7s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_MANIFEST_SCHEMA = (
    "shard int, file string, n_docs long, n_tokens long, boundary_bytes long"
)
_TOKENS_PER_READ = 1 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    order_by: str = "doc_id",
) -> DataFrame:
    """Encode the texts, append `end_id` to each and write them to a new folder in sorted order.

    Returns the manifest. Writes one shard per non-empty shuffle partition. Nulls sort first, and
    ties are broken by `doc_id`, then by text hash. A null or empty text is encoded as just
    `end_id`. Duplicate rows are preserved. Empty input produces an empty manifest.
    """
    if not 0 <= end_id <= np.iinfo(encoder.id_type).max:
        raise ValueError(f"the end id {end_id} does not fit the tokenizer's ids")
    spark = docs.sparkSession
    keyed_docs = docs.select(
        col(order_by).alias("place"),
        corpus.build_doc_key().alias("doc"),
        corpus.text().alias("text"),
    )
    sort_cols = ["place", "doc.doc_id", "doc.text_hash"]
    sorted_docs = keyed_docs.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    write = partial(_write_shard, _resolve_folder_uri(spark, folder), encoder, end_id)
    shards = sorted_docs.select("doc.doc_id", "text").mapInArrow(
        partial(_run_with_memory_cleanup, write), _MANIFEST_SCHEMA
    )
    arrays.release_memory()
    with session_defaults(spark, SMALL_ARROW_BATCHES):
        shards.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, where `start` is the total token count of all preceding shards."""
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    # An unpartitioned window is safe here: there is one small row per write task, not per document.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shards.withColumn("start", cumulative_tokens - col("n_tokens"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: `doc_id`, `shard`, `start`, `n_tokens` and `ids`.

    `start` is the total token count of all preceding documents. `ids` holds little-endian unsigned
    32-bit integers, including the end id.
    """
    shards = read_manifest(spark, folder).repartition(shuffle_partitions(spark))
    schema = "doc_id long, shard int, start long, n_tokens long, ids binary"
    read = partial(_read_shards, _resolve_folder_uri(spark, folder))
    return shards.mapInArrow(partial(_run_with_memory_cleanup, read), schema)


class TokenShard:
    """Random-access reader for the documents in an open shard file. Requires no Spark session."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer = file.read_at(_TRAILER_BYTES, max(0, file.size() - _TRAILER_BYTES))
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(MAGIC):
            raise ValueError("this is not a complete token shard")
        token_bytes, boundary_bytes, doc_id_bytes, width, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._file = file
        self._id_type = np.dtype(f"<u{width}")
        self.boundaries = EliasFano.from_bytes(
            file.read_at(boundary_bytes, token_bytes)
        )
        self.doc_ids = _unpack_doc_ids(
            file.read_at(doc_id_bytes, token_bytes + boundary_bytes), len(self)
        )

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at zero-based index `number`."""
        return self.ids(*self.boundaries.select([number, number + 1]))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the range `[start, end)`, which may cross document boundaries."""
        width = self._id_type.itemsize
        data = self._file.read_at((end - start) * width, start * width)
        return np.frombuffer(data, self._id_type)


def _resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve the folder as Spark does and return a URI that Arrow filesystems accept."""
    fs, path = resolve_hadoop_path(spark, folder)
    scheme, _, rest = fs.makeQualified(path).toUri().toASCIIString().partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def _run_with_memory_cleanup(
    task: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Release unused memory before and after running a task, since Python workers are reused."""
    arrays.release_memory()
    yield from task(batches)
    arrays.release_memory()


def _pack_doc_ids(doc_ids: pa.Array) -> bytes:
    deltas = np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0).astype("<i8")
    nulls = np.packbits(doc_ids.is_null().to_numpy(zero_copy_only=False))
    return zstandard.compress(deltas.tobytes() + nulls.tobytes())


def _unpack_doc_ids(packed: bytes, count: int) -> pa.Array:
    data = zstandard.decompress(packed)
    nulls = np.unpackbits(np.frombuffer(data, np.uint8, offset=8 * count), count=count)
    return pa.array(np.frombuffer(data, "<i8", count).cumsum(), mask=nulls.astype(bool))


def _write_shard(
    address: str, encoder: Encoder, end_id: int, batches: Batches
) -> Batches:
    """Stream a partition's token ids to one file, buffering only document lengths and ids."""
    batches = arrays.split_batches(batches)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    relative_path = f"shards/{shard_id:07d}-{uuid.uuid4().hex}.tokens"
    fs, folder = pyarrow.fs.FileSystem.from_uri(address)
    fs.create_dir(f"{folder}/shards")
    sizes, doc_ids = [], []
    with fs.open_output_stream(f"{folder}/{relative_path}") as file:
        for batch in chain([first_batch], batches):
            ids, offsets = encoder.encode(batch["text"])
            file.write(np.insert(ids, offsets[1:], end_id).tobytes())
            sizes.append(np.diff(offsets) + 1)
            # Copy the column, since a slice would keep the whole batch and its texts in memory.
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
        offsets = arrays.sizes_to_offsets(np.concatenate(sizes))
        boundaries = EliasFano.encode(offsets).to_bytes()
        packed_doc_ids = _pack_doc_ids(pa.concat_arrays(doc_ids))
        width = encoder.id_type.itemsize
        section_sizes = offsets[-1] * width, len(boundaries), len(packed_doc_ids)
        file.write(
            boundaries
            + packed_doc_ids
            + struct.pack(_TRAILER_FORMAT, *section_sizes, width, MAGIC)
        )
    yield pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "file": [relative_path],
            "n_docs": [len(offsets) - 1],
            "n_tokens": offsets[-1:],
            "boundary_bytes": [len(boundaries)],
        }
    )


def _read_shards(address: str, batches: Batches) -> Batches:
    fs, folder = pyarrow.fs.FileSystem.from_uri(address)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{entry['file']}") as file:
            shard = TokenShard(file)
            offsets = shard.boundaries.select(np.arange(len(shard) + 1))
            for chunk in arrays.slice_by_size(np.diff(offsets), _TOKENS_PER_READ):
                chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                ids = (
                    shard.ids(chunk_offsets[0], chunk_offsets[-1])
                    .astype("<u4")
                    .view(np.uint8)
                )
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[chunk],
                        "shard": np.full(
                            len(chunk_offsets) - 1, entry["shard"], dtype=np.int32
                        ),
                        "start": entry["start"] + chunk_offsets[:-1],
                        "n_tokens": np.diff(chunk_offsets),
                        "ids": arrays.strings(
                            ids, 4 * (chunk_offsets - chunk_offsets[0])
                        ).view(pa.binary()),
                    }
                )
