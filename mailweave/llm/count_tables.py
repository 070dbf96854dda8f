"""Counts by 64-bit key, aggregated by Spark and stored as sorted arrays that workers memory-map.

Each table is range-partitioned by key into shards. Counts are shuffled as one compressed block
per shard, and each shard is written as one uncompressed Arrow file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs

from mailweave.llm import arrays
from mailweave.llm.words import combine_hashes

# A shard's keys in ascending order, followed by its count columns.
Shard = list[np.ndarray]


class NgramCounts(NamedTuple):
    """Counts of n-grams, stored as hash sequences. Both arrays have one column per n-gram."""

    grams: np.ndarray
    counts: np.ndarray

    def added_up(self) -> NgramCounts:
        """Return the summed counts for each distinct n-gram, sorted by key."""
        keys = combine_hashes(self.grams)
        order = np.argsort(keys)
        starts = arrays.run_starts(keys[order])
        counts = [
            np.add.reduceat(row[order], starts, dtype=np.int64) for row in self.counts
        ]
        return NgramCounts(self.grams.take(order[starts], axis=1), np.stack(counts))

    def blocks(self, num_shards: int) -> Iterator[tuple[int, bytes]]:
        """Aggregate the counts and yield the ID and serialized block of each non-empty shard."""
        ngrams, counts = self.added_up()
        for shard_id, key_slice in shard_slices(combine_hashes(ngrams), num_shards):
            yield shard_id, NgramCounts(
                ngrams[:, key_slice], counts[:, key_slice]
            ).packed()

    def packed(self) -> bytes:
        """Serialize to a compressed block: a four-integer header followed by both arrays."""
        counts = _downcast_counts(self.counts)
        header = np.array([len(self.grams), *counts.shape, counts.itemsize], np.uint64)
        return zstandard.compress(
            header.tobytes() + self.grams.tobytes() + counts.tobytes(), 1
        )

    @classmethod
    def unpacked(cls, blocks: pa.ChunkedArray) -> NgramCounts:
        """Deserialize and concatenate one or more blocks."""
        ngrams, counts = [], []
        for block in blocks:
            data = zstandard.decompress(block.as_buffer())
            width, num_columns, num_ngrams, itemsize = np.frombuffer(
                data, np.uint64, 4
            ).tolist()
            ngrams.append(
                np.frombuffer(data, np.uint64, width * num_ngrams, 32).reshape(
                    width, num_ngrams
                )
            )
            flat_counts = np.frombuffer(
                data, f"u{itemsize}", offset=32 + ngrams[-1].nbytes
            )
            counts.append(flat_counts.reshape(num_columns, num_ngrams))
        return cls(np.hstack(ngrams), np.hstack(counts))


class ShardFiles(NamedTuple):
    """The shard files of count tables, under a directory URI accessible to all executors."""

    folder: str
    shards: int

    def is_mounted(self) -> bool:
        """Return whether the directory is mounted on every node, which allows memory mapping."""
        return self.folder.startswith("file:")

    def write(self, table: str, shard_id: int, ngram_counts: NgramCounts) -> int:
        """Write already aggregated counts as a shard, and return their size in bytes.

        The data goes to a temporary file that is renamed once complete. Writes are idempotent, as
        a retried task produces the same bytes.
        """
        columns = [
            combine_hashes(ngram_counts.grams),
            *map(_downcast_counts, ngram_counts.counts),
        ]
        names = ["key", *(f"count_{i}" for i in range(len(ngram_counts.counts)))]
        batch = pa.record_batch(columns, names)
        filesystem, path = self._locate(table, shard_id)
        filesystem.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, path)
        return batch.nbytes

    def open(self, table: str, shard_id: int) -> Shard:
        """Memory-map a shard, or read it into memory if it is in remote storage."""
        filesystem, path = self._locate(table, shard_id)
        with (
            pa.memory_map(path)
            if self.is_mounted()
            else filesystem.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source.read_buffer()).get_batch(0)
        return [column.to_numpy() for column in batch.columns]

    def _locate(self, table: str, shard_id: int) -> tuple[fs.FileSystem, str]:
        filesystem, base_path = fs.FileSystem.from_uri(self.folder)
        return filesystem, f"{base_path}/{table}/{shard_id}.arrow"


def shard_slices(
    sorted_keys: np.ndarray, num_shards: int
) -> Iterator[tuple[int, slice]]:
    """Partition ascending keys by shard, yielding each non-empty shard's ID and key slice."""
    shard_ids = ((sorted_keys >> np.uint64(32)) * np.uint64(num_shards)) >> np.uint64(
        32
    )
    starts = arrays.run_starts(shard_ids).tolist()
    for start, end in zip(starts, [*starts[1:], len(sorted_keys)]):
        yield int(shard_ids[start]), slice(start, end)


def look_up(
    keys: np.ndarray, num_shards: int, open_shard: Callable[[int], Shard]
) -> np.ndarray:
    """Return counts for one or more `keys`, with one row per count column and 0 for missing keys."""
    dict_encoded = pa.array(keys).dictionary_encode()
    distinct_keys = dict_encoded.dictionary.to_numpy()
    order = np.argsort(distinct_keys)
    sorted_keys, counts = distinct_keys[order], None
    for shard_id, key_slice in shard_slices(sorted_keys, num_shards):
        shard_keys, *columns = open_shard(shard_id)
        if counts is None:
            counts = np.zeros((len(columns), len(sorted_keys)), np.int64)
        found, positions = arrays.find(shard_keys, sorted_keys[key_slice])
        counts[:, order[key_slice][found]] = [column[positions] for column in columns]
    return counts.take(dict_encoded.indices.to_numpy(), axis=1)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
