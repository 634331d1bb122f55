"""Binary storage for token ids with random access by document.

Each document's token ids are stored as little-endian unsigned integers in one zstandard frame. Short frames have too
little history to compress well, so all frames share a compression dictionary. A store is a directory containing:

- ``frames/``: files that start with ``MAGIC`` and the dictionary's SHA-256, followed by frames in document id order;
- ``index/``: each document's file, frame offset, frame size and token count;
- ``files/``: for each file, the total token count of all preceding files;
- ``manifest/``: the dictionary, its hash and the token id width. It is written last and marks the store as complete.

Each task attempt writes a uniquely named file, and Spark commits the index rows of only one attempt. A failed
or retried task can therefore leave an orphan file behind, but cannot corrupt the store.
"""

from __future__ import annotations

import hashlib
import itertools
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.batches import (
    BATCH_BYTES,
    balanced_slices,
    split_batches_by_bytes,
    sizes_to_offsets,
    replace_text_column,
)
from wardlens.llm.corpus import (
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    select_text_bytes,
    filter_documents_by_id,
)
from wardlens.llm.storage import store
from wardlens.llm.vocabularies import broadcast_encoder, vocabulary_size
from wardlens.operators.joins import broadcast_if_small
from wardlens.operators.ordering import OrderedGroups, running_sum
from wardlens.operators.partitioning import get_shuffle_partitions
from wardlens.session import create_local_dataframe
from wardlens.sources import files

MAGIC = b"WLTOKEN1"
# Token id arrays are split into samples of at most this many bytes to train the dictionary.
SAMPLE_BYTES = 2048
_INDEX_SCHEMA = f"{IDENTITY_SCHEMA}, file string, offset long, n_bytes long, start_in_file long, n_tokens long"

Serialiser = Callable[[pa.Array], list[bytes]]


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written token store."""

    spark: SparkSession
    path: str
    dictionary: bytes
    id_bytes: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        """Open the store at ``path``, raising ``ValueError`` if its dictionary does not match the checksum."""
        manifest = spark.read.parquet(f"{path}/manifest").first()
        if (
            hashlib.sha256(manifest.dictionary).hexdigest()
            != manifest.dictionary_sha256
        ):
            raise ValueError(f"The dictionary of {path} is damaged")
        return cls(
            spark,
            files.qualify_path(spark, path),
            bytes(manifest.dictionary),
            manifest.id_bytes,
        )

    def index(self) -> DataFrame:
        """Return each document's frame location, ``n_tokens`` and global token offset ``start``."""
        file_offsets = broadcast_if_small(self.spark.read.parquet(f"{self.path}/files"))
        start = (F.col("file_start") + F.col("start_in_file")).alias("start")
        index_df = self.spark.read.parquet(f"{self.path}/index").join(
            file_offsets, "file"
        )
        return index_df.select(
            *IDENTITY_COLUMNS, start, "n_tokens", "file", "offset", "n_bytes"
        )

    def read(self, predicate: Column | None = None, packed: bool = False) -> DataFrame:
        """Read ``doc_id``, ``text_hash``, ``start`` and ``ids`` for documents whose index rows match ``predicate``.

        Only the matching frames are fetched. With ``packed``, ``ids`` is a binary value of little-endian unsigned
        32-bit integers instead of an array. The read fails on a dictionary mismatch or a corrupt frame.
        """
        frames_dir = f"{self.path}/frames"
        dictionary = self.dictionary
        id_dtype = f"<u{self.id_bytes}"

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            decompress = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            ).decompress
            for batch in batches:
                for batch_slice in balanced_slices(
                    4 * batch["n_tokens"].to_numpy(), BATCH_BYTES
                ):
                    frames = _fetch_frames(
                        frames_dir, batch[batch_slice], _build_header(dictionary)
                    )
                    arrays = [
                        np.frombuffer(decompress(frame), id_dtype).astype("<i4")
                        for frame in frames
                    ]
                    ids = pa.array(
                        [array.tobytes() for array in arrays] if packed else arrays
                    )
                    yield batch[batch_slice].select(
                        [*IDENTITY_COLUMNS, "start"]
                    ).append_column("ids", ids)

        index = self.index() if predicate is None else self.index().where(predicate)
        # Index rows are much smaller than the frames they reference, so Spark must not size tasks by them.
        repartitioned = index.repartition(
            get_shuffle_partitions(index), "file", F.shiftright("offset", 23)
        )
        schema = (
            f"{IDENTITY_SCHEMA}, start long, ids {'binary' if packed else 'array<int>'}"
        )
        return repartitioned.sortWithinPartitions("file", "offset").mapInArrow(
            read_frames, schema
        )


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    dictionary_bytes: int = 1 << 16,
    dictionary_samples: int = 4000,
    compression_level: int = 3,
) -> TokenStore:
    """Tokenize the documents and write each one's token ids, followed by ``eos_id``.

    ``path`` is a new directory that executors can access through PyArrow: a shared mount, HDFS, S3 or GCS. Token ids
    take two bytes if the vocabulary fits, otherwise four. The compression dictionary is trained on at most
    ``dictionary_samples`` chunks of token ids and is empty if there are too few. It affects size only, never contents.

    Documents are stored in full, sorted by ascending id (nulls last) and then by ``text_hash``. Duplicate rows are
    preserved. A null or empty text is stored as just ``eos_id``. Extra columns are ignored, and empty input
    produces an empty store. Text with no safe boundary, such as base64, is tokenized as a single span, which needs
    on the order of 100 times its size in memory.
    """
    spark = documents.sparkSession
    if not 0 <= eos_id < 1 << 31:
        raise ValueError(f"{eos_id} is no token id")
    if files.list_visible_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    path = files.qualify_path(spark, path)
    id_bytes = 2 if max(eos_id, vocabulary_size(tokenizer_path) - 1) < 1 << 16 else 4
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def serialise(texts: pa.Array) -> list[bytes]:
        ids, offsets = get_encoder().encode(texts)
        ids_with_eos = np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], eos_id)
        return [
            array.tobytes()
            for array in np.split(
                ids_with_eos, offsets[1:-1] + np.arange(1, len(texts))
            )
        ]

    dictionary = _train_dictionary(
        documents, serialise, dictionary_bytes, dictionary_samples, compression_level
    )

    def write_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches_by_bytes(batches)
        if (first_batch := next(batches, None)) is None:
            return
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            compression_level, zstd_dict, write_checksum=True, write_dict_id=False
        ).compress
        file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        n_tokens_written = 0
        fs, frames_dir = _resolve_file_system(f"{path}/frames")
        fs.create_dir(frames_dir)
        with fs.open_output_stream(f"{frames_dir}/{file_name}") as file:
            file.write(_build_header(dictionary))
            for batch in itertools.chain([first_batch], batches):
                arrays = serialise(batch["text"])
                frames = list(map(compress, arrays))
                n_bytes, n_tokens = (
                    np.array(list(map(len, frames))),
                    np.array(list(map(len, arrays))) // id_bytes,
                )
                yield replace_text_column(
                    batch,
                    file=[file_name] * len(batch),
                    offset=file.tell() + sizes_to_offsets(n_bytes)[:-1],
                    n_bytes=n_bytes,
                    start_in_file=n_tokens_written + sizes_to_offsets(n_tokens)[:-1],
                    n_tokens=n_tokens,
                )
                file.write(b"".join(frames))
                n_tokens_written += n_tokens.sum()

    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    sorted_df = (
        select_text_bytes(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    index = store(sorted_df.mapInArrow(write_frames, _INDEX_SCHEMA), f"{path}/index")
    store(_compute_file_offsets(index), f"{path}/files")
    manifest = [(dictionary, hashlib.sha256(dictionary).hexdigest(), id_bytes, eos_id)]
    schema = "dictionary binary, dictionary_sha256 string, id_bytes int, end_id int"
    store(create_local_dataframe(spark, manifest, schema), f"{path}/manifest")
    return TokenStore.open(spark, path)


def _train_dictionary(
    documents: DataFrame,
    serialise: Serialiser,
    dictionary_bytes: int,
    n_samples: int,
    compression_level: int,
) -> bytes:
    """Train a dictionary on at most ``n_samples * SAMPLE_BYTES`` bytes from the documents with the lowest id hashes."""

    def split_into_samples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            arrays = serialise(batch["text"])
            chunks = [
                array[start : start + SAMPLE_BYTES]
                for array in arrays
                for start in range(0, len(array), SAMPLE_BYTES)
            ]
            yield pa.record_batch({"sample": chunks})

    sampled_ids = (
        documents.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(n_samples)
    )
    samples_df = select_text_bytes(
        filter_documents_by_id(documents, sampled_ids)
    ).mapInArrow(split_into_samples, "sample binary")
    samples = (
        samples_df.distinct()
        .orderBy(F.xxhash64("sample"))
        .limit(n_samples)
        .toArrow()["sample"]
        .to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, level=compression_level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compute_file_offsets(index: DataFrame) -> DataFrame:
    """Compute each file's global token offset.

    File names start with their range partition id, so they sort in document order.
    """
    token_counts = index.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    running_totals = (
        OrderedGroups.of(token_counts, [], ["file"])
        .add(end=running_sum("n_tokens"))
        .rows()
    )
    return running_totals.select(
        "file", (F.col("end") - F.col("n_tokens")).alias("file_start")
    )


def _fetch_frames(
    frames_dir: str, index: pa.RecordBatch, header: bytes
) -> Iterator[bytes]:
    """Yield the frames for a batch of index rows, coalescing contiguous frames into a single read."""
    fs, frames_dir = _resolve_file_system(frames_dir)
    file_names = index["file"].to_numpy(zero_copy_only=False)
    starts = index["offset"].to_numpy()
    ends = starts + index["n_bytes"].to_numpy()
    run_boundaries = (
        np.flatnonzero((file_names[1:] != file_names[:-1]) | (starts[1:] != ends[:-1]))
        + 1
    )
    for file_name, runs in itertools.groupby(
        np.split(np.arange(len(index)), run_boundaries), lambda run: file_names[run[0]]
    ):
        with fs.open_input_file(f"{frames_dir}/{file_name}") as file:
            if file.read(len(header)) != header:
                raise ValueError(
                    f"{file_name} was not written with the dictionary of this store"
                )
            for run in runs:
                run_start = starts[run[0]]
                data = file.read_at(ends[run[-1]] - run_start, run_start)
                yield from (
                    data[start:end]
                    for start, end in zip(
                        starts[run] - run_start, ends[run] - run_start
                    )
                )


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, location = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), location
    return FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else path)
