"""Shuffle small records in packed form, since per-row overhead would be several times their size.

Records are bucketed by the leading bits of their ``key``, a 64-bit hash. A task packs its records
for each bucket into one binary value, transposed into byte planes so that Spark's shuffle
compression can exploit their redundancy. Large bucket counts are handled in several shuffle hops,
each finer than the last, which keeps the packed values large at any corpus size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from litdex.llm.batches import parse_arrow_schema, map_batches, find_runs

PACK_SCHEMA = "bucket int, pack binary"


@dataclass(frozen=True)
class Exchange:
    """Shuffles ``record`` values into ``2 ** bucket_bits`` buckets, keeping ``key_bits`` additional bits of each key.

    ``combine`` pre-aggregates the records before every hop to limit skew from hot keys.
    """

    record: np.dtype
    bucket_bits: int
    key_bits: int
    combine: Callable[[np.ndarray], np.ndarray] = np.asarray
    hop_bits: int = 10

    def pack(self, **fields: np.ndarray) -> dict:
        """Pack records with the given fields into ``PACK_SCHEMA`` columns; omitted fields default to zero."""
        records = np.zeros(len(fields["key"]), self.record)
        for name, values in fields.items():
            records[name] = values
        unused_bits = np.uint64(max(64 - self.bucket_bits - self.key_bits, 0))
        records["key"] = records["key"] >> unused_bits << unused_bits
        return self._deal(records, min(self.bucket_bits, self.hop_bits))

    def deliver(
        self, packs: DataFrame, schema: str, handler: Callable[[np.ndarray], dict]
    ) -> DataFrame:
        """Shuffle the packs and call ``handler`` on each bucket's records; it must return columns matching ``schema``."""
        n_partitions = int(packs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        arrow_schema = parse_arrow_schema(schema)
        for bits in range(self.hop_bits, self.bucket_bits, self.hop_bits):
            salt = pmod(F.hash("pack"), (n_partitions >> bits) + 1)
            sorted_packs = packs.repartition("bucket", salt).sortWithinPartitions(
                "bucket"
            )
            packs = map_batches(
                sorted_packs,
                PACK_SCHEMA,
                partial(self._hop, min(bits + self.hop_bits, self.bucket_bits)),
            )

        def handle_bucket(bucket: pa.Table) -> pa.Table:
            return pa.table(handler(self._unpack(bucket["pack"])), schema=arrow_schema)

        # With few buckets, round-robin assignment balances the partitions better than hash partitioning.
        return (
            packs.repartitionById(n_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(handle_bucket, schema)
        )

    def _hop(self, bits: int, batch: pa.RecordBatch) -> Iterator[dict]:
        yield self._deal(self._unpack(batch["pack"]), bits)

    def _deal(self, records: np.ndarray, bits: int) -> dict:
        records = self.combine(records)
        buckets = (records["key"] >> np.uint64(64 - bits)).astype(
            np.min_scalar_type(1 << bits)
        )
        order = np.argsort(buckets, kind="stable")
        starts, _ = find_runs(buckets[order])
        record_bytes = (
            records.view(np.uint8).reshape(-1, self.record.itemsize).take(order, axis=0)
        )
        packs = [
            record_bytes[start:end].T.copy().tobytes()
            for start, end in pairwise([*starts, len(records)])
        ]
        return {"bucket": buckets[order[starts]].astype(np.int32), "pack": packs}

    def _unpack(self, packs: pa.Array) -> np.ndarray:
        pack_planes = (
            np.frombuffer(pack.as_buffer(), np.uint8).reshape(self.record.itemsize, -1)
            for pack in packs
        )
        return (
            np.concatenate([planes.T.copy() for planes in pack_planes])
            .view(self.record)
            .ravel()
        )
