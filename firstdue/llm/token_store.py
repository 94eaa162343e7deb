"""On-disk token id storage, compressed per document with a shared Zstandard dictionary.

Individual documents are too short to compress well, and compressing them together prevents random
access. A dictionary trained on a sample of id arrays solves both problems. Directory layout:

* `dictionary.zstd`: the compression dictionary.
* `shards/*.ids`: shard files, whose names sort in ascending `doc_id` order. Each has 8 magic bytes,
  the dictionary's SHA-256, and one frame per document containing its ids as little-endian integers.
* `index/`: a Parquet table of each document's shard, offset, length and token count.
* `manifest.json`: the dictionary hash, the token id dtype, and the starting token offset of each
  shard. Written last.

Each task attempt writes its own shard, and only shards referenced by the committed index belong to
the store, so failed or retried tasks are safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstdue.llm.arrays import iter_run_bounds, to_list_array, lengths_to_offsets
from firstdue.llm.frames import hash_sample
from firstdue.llm.runtime import create_output_dir, prepare_workers, resolve_file_system
from firstdue.llm.tokenizing import TextEncoder
from firstdue.llm.words import map_texts, sanitize_text, text_chunk_ranges
from firstdue.operators.rows import create_literal_df
from firstdue.sources import files

MAGIC = b"TOKZSTD1"
SAMPLE_BYTES_PER_DOCUMENT = 8192
READ_BYTES = 2 << 20

_INDEX_SCHEMA = "doc_id long, shard string, offset long, length long, n_tokens long, shard_start long"


class TokenStore:
    """A committed token store at `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.manifest = files.read_json(spark, files.join(self.path, "manifest.json"))
        if not self.manifest:
            raise FileNotFoundError(f"{path} holds no finished token store")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        encoder: TextEncoder,
        path: str,
        sample_documents: int = 2000,
        dictionary_bytes: int = 64 << 10,
        level: int = 3,
    ) -> TokenStore:
        """Tokenize each row's full `text` and write it to a new directory, keyed by `doc_id`.

        Null texts are stored as empty. Null ids sort first, and rows with duplicate ids are all
        stored, ordered by text hash. Other columns are ignored, and empty input produces an empty
        store.

        Args:
            sample_documents: Maximum number of documents used to train the dictionary, each
                truncated to `SAMPLE_BYTES_PER_DOCUMENT` of token ids. Affects only the store's
                size. Too small a sample produces an empty dictionary.
        """
        spark = docs.sparkSession
        path = create_output_dir(spark, path)
        shards_dir = create_output_dir(spark, files.join(path, "shards"))
        texts = docs.select(
            F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        sample = hash_sample(texts.select("text"), sample_documents)
        dictionary = _train_dictionary(sample, encoder, dictionary_bytes, level)
        files.write_bytes(spark, files.join(path, "dictionary.zstd"), dictionary)

        # Including the source partition id lets even exact duplicates be split across partitions.
        tiebreakers = {"version": F.xxhash64("text"), "origin": F.spark_partition_id()}
        sorted_df = texts.withColumns(tiebreakers).repartitionByRange(
            "doc_id", *tiebreakers
        )
        sorted_df = sorted_df.sortWithinPartitions("doc_id", *tiebreakers).drop(
            *tiebreakers
        )
        index_path = files.join(path, "index")
        write_shard = partial(_write_shard, shards_dir, encoder, dictionary, level)
        sorted_df.mapInArrow(write_shard, _INDEX_SCHEMA).write.parquet(index_path)

        index = spark.read.schema(_INDEX_SCHEMA).parquet(index_path)
        shard_tokens = dict(sorted(index.groupBy("shard").sum("n_tokens").collect()))
        manifest = {
            "dictionary_sha256": sha256(dictionary).hexdigest(),
            "tokenizer_sha256": encoder.digest,
            "id_type": encoder.id_type,
            "shard_starts": dict(
                zip(shard_tokens, accumulate(shard_tokens.values(), initial=0))
            ),
        }
        files.write_json(spark, files.join(path, "manifest.json"), manifest)
        return cls(spark, path)

    def index(self) -> DataFrame:
        """Return each document's `shard` location, `n_tokens` and global token offset (`start`)."""
        shard_starts = self.manifest["shard_starts"].items()
        shards = create_literal_df(self.spark, shard_starts, "shard string, start long")
        return (
            self.spark.read.schema(_INDEX_SCHEMA)
            .parquet(files.join(self.path, "index"))
            .join(F.broadcast(shards), "shard")
            .withColumn("start", F.col("start") + F.col("shard_start"))
            .drop("shard_start")
        )

    def read(self, where: Column | None = None, packed: bool = False) -> DataFrame:
        """Read the `doc_id`, `start`, `n_tokens` and `ids` of the stored documents.

        Args:
            where: A predicate on the `index`. Only matching frames are read.
            packed: Return the ids as little-endian int32 bytes instead of an array.
        """
        prepare_workers(self.spark)
        dictionary = files.read_bytes(
            self.spark, files.join(self.path, "dictionary.zstd")
        )
        if sha256(dictionary).hexdigest() != self.manifest["dictionary_sha256"]:
            raise ValueError(f"{self.path} was written with another dictionary")
        entries = self.index() if where is None else self.index().filter(where)
        shards_dir = files.join(self.path, "shards")
        id_type = self.manifest["id_type"]
        return entries.mapInArrow(
            partial(_read_frames, shards_dir, dictionary, id_type, packed),
            f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
        )


def _train_dictionary(
    sample: DataFrame, encoder: TextEncoder, size: int, level: int
) -> bytes:
    ids = map_texts(
        "text", lambda texts: pa.array(encoder.encode(texts), pa.binary()), "binary"
    )
    prefixes = sample.select(ids.substr(1, SAMPLE_BYTES_PER_DOCUMENT))
    training_samples = sorted(prefix for (prefix,) in prefixes.collect())
    try:
        return zstandard.train_dictionary(
            size, training_samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + sha256(dictionary).digest()


def _write_shard(
    folder: str,
    encoder: TextEncoder,
    dictionary: bytes,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in text_chunk_ranges(batch["text"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.ids"
    file_system, path = resolve_file_system(files.join(folder, name))
    with file_system.open_output_stream(path) as shard:
        byte_offset, token_offset = shard.write(_build_header(dictionary)), 0
        for docs in chain([first_chunk], chunks):
            encoded = encoder.encode(docs["text"])
            frames = [compressor.compress(ids) for ids in encoded]
            frame_lengths = np.array([len(frame) for frame in frames])
            token_counts = (
                np.array([len(ids) for ids in encoded])
                // np.dtype(encoder.id_type).itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "shard": [name] * len(docs),
                    "offset": byte_offset + lengths_to_offsets(frame_lengths)[:-1],
                    "length": frame_lengths,
                    "n_tokens": token_counts,
                    "shard_start": token_offset + lengths_to_offsets(token_counts)[:-1],
                }
            )
            byte_offset += shard.write(b"".join(frames))
            token_offset += token_counts.sum()


def _read_frames(
    folder: str,
    dictionary: bytes,
    id_type: str,
    packed: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    header = _build_header(dictionary)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    file_system, folder = resolve_file_system(folder)
    for entries in chain.from_iterable(map(_group_adjacent_entries, batches)):
        name, offsets = entries["shard"][0].as_py(), lengths_to_offsets(
            entries["length"].to_numpy()
        )
        with file_system.open_input_file(files.join(folder, name)) as shard:
            if shard.read_at(len(header), 0) != header:
                raise ValueError(f"{name} was not written with this store's dictionary")
            content = shard.read_at(offsets[-1], entries["offset"][0].as_py())
        frames = (content[start:end] for start, end in zip(offsets, offsets[1:]))
        ids = [
            np.frombuffer(decompressor.decompress(f), id_type).astype("<i4")
            for f in frames
        ]
        token_counts = np.array([len(values) for values in ids])
        ids_column = (
            [v.tobytes() for v in ids]
            if packed
            else to_list_array(np.concatenate(ids), token_counts)
        )
        yield pa.record_batch(
            [entries["doc_id"], entries["start"], token_counts, ids_column],
            ["doc_id", "start", "n_tokens", "ids"],
        )


def _group_adjacent_entries(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index entries with contiguous frames so each group takes a single bounded read."""
    offsets = entries["offset"].to_numpy()
    lengths = entries["length"].to_numpy()
    shard_indices = entries["shard"].dictionary_encode().indices.to_numpy()
    is_boundary = (
        (offsets[1:] != (offsets + lengths)[:-1])
        | (np.diff(shard_indices) != 0)
        | (np.diff(offsets // READ_BYTES) != 0)
    )
    return (
        entries[start:end]
        for start, end in iter_run_bounds(lengths_to_offsets(is_boundary))
    )
