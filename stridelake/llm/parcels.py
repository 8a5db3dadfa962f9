"""Shuffle (document id, 64-bit value) pairs in packed batches, using under half the bytes of one row per pair."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from stridelake.llm.arrays import run_start_mask, mix_hash64

PACKED_BATCH_SCHEMA = {"bucket": "bigint", "doc_ids": "binary", "values": "binary"}


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte plane, so that unused high bytes take almost no space."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(byte_planes, axis=1).view(np.int64).ravel()


def pack_deltas(values: np.ndarray) -> bytes:
    """Delta-encode and `pack` the values. Works best when consecutive values are close."""
    return pack(np.diff(values, prepend=0))


def unpack_deltas(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))


def unpack_batches(batches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed batches into arrays of document ids and values."""
    return (
        np.concatenate([unpack_deltas(ids.as_py()) for ids in batches["doc_ids"]]),
        np.concatenate([unpack(values.as_py()) for values in batches["values"]]),
    )


class ShuffleRoute(NamedTuple):
    """Routing for a multi-stage shuffle. `bucket_of` maps each (document id, value) pair to one of `buckets`.

    Each sender emits at most `fan_out` batches, which keeps batches large regardless of the bucket count. With
    more buckets than that, a batch covers a range of buckets and is sent to one of them to be repartitioned.
    """

    bucket_of: Callable[[np.ndarray, np.ndarray], np.ndarray]
    buckets: int
    fan_out: int

    def spans(self) -> list[int]:
        """Return the number of buckets a batch covers at each shuffle stage, ending with one."""
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def send(
        self, doc_ids: np.ndarray, values: np.ndarray, sender_id: int, stage: int = 0
    ) -> dict[str, pa.Array]:
        """Pack pairs into batches. A pair's bucket depends only on it and `sender_id`, so retries are deterministic."""
        span = self.spans()[stage]
        range_ids = self.bucket_of(doc_ids, values).astype(np.int64) // span
        order = np.argsort(
            (range_ids % self.fan_out).astype(np.min_scalar_type(self.fan_out)),
            kind="stable",
        )
        starts = np.flatnonzero(run_start_mask(range_ids[order]))
        indices_by_batch = np.split(order, starts)[1:]
        batch_range_ids = range_ids[order[starts]]
        bucket_offsets = mix_hash64(
            mix_hash64(batch_range_ids) + np.uint64(sender_id)
        ) % np.uint64(span)
        return {
            "bucket": pa.array(
                batch_range_ids * span + bucket_offsets.astype(np.int64)
            ),
            "doc_ids": pa.array(
                [pack_deltas(doc_ids[indices]) for indices in indices_by_batch],
                pa.binary(),
            ),
            "values": pa.array(
                [pack(values[indices]) for indices in indices_by_batch], pa.binary()
            ),
        }

    def delivered(self, batches: DataFrame) -> DataFrame:
        """Repartition the batches produced by `send` until each contains only the pairs for its own bucket."""

        def make_repartitioner(stage: int) -> Callable[[pa.Table], pa.Table]:
            return lambda group: pa.table(
                self.send(*unpack_batches(group), group["bucket"][0].as_py(), stage)
            )

        for stage in range(1, len(self.spans())):
            batches = batches.groupBy("bucket").applyInArrow(
                make_repartitioner(stage), batches.schema
            )
        return batches
