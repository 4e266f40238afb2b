"""Shuffle large numbers of small records as a few binary packets, one row per task and bucket.

With one row per record, Spark's overhead would be several times the record's own size and cost.
"""

import struct
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from aislewise.llm.arrays import lengths_to_offsets, group_indices
from aislewise.session import get_shuffle_partitions

PACKETS = "bucket int, payload binary"

# Equal-length columns. Unsigned columns hold hashes; signed ones hold integers in a narrow range.
Records = dict[str, np.ndarray]

# Maximum number of destinations per task, which keeps packets large.
FAN_OUT = 2048

# Header formats: the record count, and each signed column's minimum and delta width in bytes.
_LENGTH, _FRAME = "<q", "<qB"


def encode(records: Records) -> bytes:
    """Serialise records by column, frame-of-reference encoding signed columns as byte planes."""
    chunks = [struct.pack(_LENGTH, len(next(iter(records.values()))))]
    for values in records.values():
        if values.dtype.kind == "u":
            chunks.append(values.tobytes())
            continue
        min_value = int(values.min()) if values.size else 0
        deltas = values.astype("<i8") - min_value
        width = (int(deltas.max(initial=0)).bit_length() + 7) // 8
        byte_planes = deltas.view(np.uint8).reshape(-1, 8)[:, :width].T
        chunks += [struct.pack(_FRAME, min_value, width), byte_planes.tobytes()]
    return b"".join(chunks)


def decode(payloads: pa.Array | pa.ChunkedArray, fields: Mapping[str, type]) -> Records:
    """Deserialise and concatenate the payloads. Signed fields must be declared as `np.int64`."""
    buffers = [payload.as_buffer() for payload in payloads]
    offsets = lengths_to_offsets(
        np.int64([struct.unpack_from(_LENGTH, data)[0] for data in buffers])
    )
    records = {name: np.zeros(offsets[-1], dtype) for name, dtype in fields.items()}
    for data, start, end in zip(buffers, offsets.tolist(), offsets[1:].tolist()):
        cursor = struct.calcsize(_LENGTH)
        n_records = end - start
        for values in (column[start:end] for column in records.values()):
            if values.dtype.kind == "u":
                values[:] = np.frombuffer(data, values.dtype, n_records, cursor)
                cursor += values.nbytes
                continue
            min_value, width = struct.unpack_from(_FRAME, data, cursor)
            cursor += struct.calcsize(_FRAME)
            for byte in range(width):
                values.view(np.uint8)[byte::8] = np.frombuffer(
                    data, np.uint8, n_records, cursor
                )
                cursor += n_records
            values += min_value
    return records


@dataclass(frozen=True)
class Exchange:
    """Shuffles records with the given fields into their buckets.

    With more than `FAN_OUT` buckets, the shuffle has two stages: by bucket range, then by bucket.
    """

    fields: Mapping[str, type]
    n_buckets: int
    range_size: int

    @classmethod
    def of(cls, fields: Mapping[str, type], n_buckets: int) -> "Exchange":
        """Create an exchange over `n_buckets` buckets numbered from 0."""
        return cls(fields, n_buckets, -(-n_buckets // FAN_OUT))

    def send(self, buckets: np.ndarray, records: Records) -> pa.RecordBatch:
        """Encode records as rows with the `PACKETS` schema. Runs inside a task."""
        return self._packets(
            {**records, "bucket": buckets.astype(np.int64)}, self.range_size
        )

    def receive(self, packets: pa.Table | pa.RecordBatch) -> Records:
        """Decode packets into records, including their `bucket`. Runs inside a task."""
        return decode(packets["payload"], {**self.fields, "bucket": np.int64})

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Shuffle the packets produced by `send` and group them by bucket."""

        def split_by_bucket(range_packets: pa.Table) -> pa.Table:
            return pa.table(self._packets(self.receive(range_packets), 1))

        if self.range_size > 1:
            salted = packets.withColumn(
                "share", F.pmod(F.xxhash64("payload"), self.range_size)
            )
            packets = salted.groupBy("bucket", "share").applyInArrow(
                split_by_bucket, PACKETS
            )
        return self.grouped(packets)

    def grouped(self, rows: DataFrame) -> GroupedData:
        """Group any rows by `bucket`, spread evenly over the same partitions that `deliver` uses."""
        n_partitions = min(self.n_buckets, get_shuffle_partitions(rows.sparkSession))
        return rows.repartitionById(n_partitions, "bucket").groupBy("bucket")

    def _packets(self, records: Records, range_size: int) -> pa.RecordBatch:
        destinations = []
        payloads = []
        field_names = (*self.fields, "bucket")
        for destination, indices in group_indices(records["bucket"] // range_size):
            destinations.append(destination)
            payloads.append(
                encode({name: records[name][indices] for name in field_names})
            )
        columns = [pa.array(destinations, pa.int32()), pa.array(payloads, pa.binary())]
        return pa.record_batch(columns, ["bucket", "payload"])
