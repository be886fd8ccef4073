"""Pack tokenised documents into training sequences using best-fit decreasing, splitting only oversized documents.

See Ding et al., "Fewer truncations improve language modeling" (2024). The pipeline stages are ``tokenise_into_pieces``,
``pack_best_fit`` and ``assemble_sequences``.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from gridtally.llm.batches import chunk_texts
from gridtally.llm.frames import (
    column,
    limit_batch_bytes,
    unpack_row,
    to_utf8_bytes,
    pack_row,
)
from gridtally.llm.scratch import materialise
from gridtally.llm.tokens import ID_BYTES, Encoder

_CHUNK_BYTES = 4 * 2**20
_PIECE_FIELDS = "piece int, start long, length long, ids binary"
_PIECE_TYPE = pa.struct(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)
# The low bits of a sequence id hold its index within the group; the remaining high bits hold the group id.
_SEQUENCE_BITS = 36


class OpenBins:
    """Open bins indexed by free space, with a segment tree for best-fit lookup in logarithmic time.

    Leaf ``r`` stores ``r`` if any bin has that much free space, and each internal node stores its subtree's maximum.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.count = capacity, 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the fullest bin that fits it, or to a new bin. Return the bin id and the item's offset."""
        free_space = self._least_room(max(length, 1))
        if free_space is None:
            free_space, bin_id = self.capacity, self.count
            self.count += 1
        else:
            bin_id = self._by_room[free_space].pop()
            if not self._by_room[free_space]:
                self._set_leaf(free_space, 0)
        if remaining := free_space - length:
            self._by_room.setdefault(remaining, []).append(bin_id)
            self._set_leaf(remaining, remaining)
        return bin_id, self.capacity - free_space

    def _least_room(self, length: int) -> int | None:
        tree, node = self._tree, 1
        if tree[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < length)
        return tree[node]

    def _set_leaf(self, free_space: int, value: int) -> None:
        tree, node = self._tree, self._leaves + free_space
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node >>= 1


def tokenise_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document in full, append ``end_id``, and split only those longer than ``capacity`` tokens.

    Returns the id, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Only a document's first piece can be shorter than ``capacity``. Null or empty text produces
    just ``end_id``. Each row is treated as a separate document, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for at least one token")
    spark = documents.sparkSession
    limit_batch_bytes(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = documents.select(
        column(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    schema = StructType([texts.schema["id"], *StructType.fromDDL(_PIECE_FIELDS)])
    return texts.mapInArrow(
        partial(_tokenise_and_split, definition, capacity, end_id), schema
    ).withColumnRenamed("id", id_column)


def pack_best_fit(
    pieces: DataFrame,
    capacity: int = 2048,
    keys: Sequence[str] = ("doc_id", "piece"),
    group_pieces: int = 50_000,
) -> DataFrame:
    """Bin-pack rows by ``length`` into sequences of at most ``capacity``, adding ``sequence_id`` and ``offset``.

    Pieces are hash-partitioned by ``keys`` into groups of about ``group_pieces`` with the same length distribution.
    Each group is packed in descending order of length, with ties broken by key. Compared with packing globally, this
    costs about one extra sequence per group. If null or duplicate keys would skew a group, pieces are partitioned by
    input position instead. Duplicate rows are packed separately, a null length is treated as 0, and a length above
    ``capacity`` raises ``ValueError``.
    """
    length = coalesce(column("length").cast("long"), lit(0)).alias("length")
    row_id = monotonically_increasing_id().alias("serial")
    keyed_df = materialise(
        pieces.select(
            pack_row(), F.struct(*map(column, keys)).alias("key"), length, row_id
        )
    )
    count, invalid_count = keyed_df.agg(
        F.count("*"), count_if(~col("length").between(0, capacity))
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces have a length outside 0 to {capacity}"
        )
    partitioned_df = _assign_groups(keyed_df, count, group_pieces).repartition("group")
    sorted_df = partitioned_df.sortWithinPartitions(
        "group", desc("length"), "key"
    ).select("row", "group", "length")
    schema = StructType(
        [sorted_df.schema["row"], *StructType.fromDDL("sequence_id long, offset long")]
    )
    packed_df = sorted_df.mapInArrow(partial(_pack_partition, capacity), schema)
    return unpack_row(
        packed_df, {"sequence_id": col("sequence_id"), "offset": col("offset")}
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and the ``offsets`` where attention resets."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped_df.select(
        "sequence_id", token_ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _assign_groups(df: DataFrame, count: int, group_pieces: int) -> DataFrame:
    """Add a ``group`` column. Hashing by key is preferred because it is independent of the input partitioning."""
    num_groups = lit(max(math.ceil(count / group_pieces), 1))
    max_group_size = 2 * group_pieces
    hashed_df = df.withColumn("group", pmod(xxhash64("key", "length"), num_groups))
    if (
        count <= max_group_size
        or hashed_df.groupBy("group")
        .count()
        .filter(col("count") > max_group_size)
        .isEmpty()
    ):
        return hashed_df
    return df.withColumn("group", pmod(xxhash64("serial"), num_groups))


def _tokenise_and_split(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    eos_bytes = struct.pack("<I", end_id)
    for batch in batches:
        encoder = encoder or Encoder(definition.value)
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
            row_indices, pieces = [], []
            for row_idx, token_ids in enumerate(
                encoder.encode(batch["text"][chunk].to_pylist()), chunk.start
            ):
                token_ids += eos_bytes
                num_tokens = len(token_ids) // ID_BYTES
                for piece_idx, end in enumerate(
                    range(num_tokens % capacity or capacity, num_tokens + 1, capacity)
                ):
                    start = max(end - capacity, 0)
                    row_indices.append(row_idx)
                    pieces.append(
                        (
                            piece_idx,
                            start,
                            end - start,
                            token_ids[start * ID_BYTES : end * ID_BYTES],
                        )
                    )
            piece_batch = pa.RecordBatch.from_struct_array(
                pa.array(pieces, _PIECE_TYPE)
            )
            yield piece_batch.add_column(0, "id", batch["id"].take(row_indices))


def _pack_partition(
    capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a sorted partition in one streaming pass, keeping only the current group's open bins in memory."""
    current_group, bins = None, None
    for batch in batches:
        assignments = np.empty((2, len(batch)), np.int64)
        for row_idx, (group, length) in enumerate(
            zip(batch["group"].to_pylist(), batch["length"].to_pylist())
        ):
            if group != current_group:
                current_group, bins = group, OpenBins(capacity)
            bin_id, offset = bins.place(length)
            assignments[:, row_idx] = (group << _SEQUENCE_BITS) + bin_id, offset
        yield pa.record_batch(
            {
                "row": batch["row"],
                "sequence_id": assignments[0],
                "offset": assignments[1],
            }
        )
