"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

A document is split only if it exceeds the maximum sequence length (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024). Pieces are hash-partitioned into shards of bounded size, so each
shard is a representative sample of the corpus packed by one task. Only ids and lengths are shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

# Training cost per sequence, in tokens: a fixed overhead, a linear term for the tokens, and a
# quadratic term for attention.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 49_152 for length in (512, 1024, 2048, 4096)
}

_PLACEMENTS_SCHEMA = "doc_id long, doc_offset long, n_tokens long, bin_id long, bin_offset long, capacity long"


def pack_documents(
    doc_lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Pack (doc_id, n_tokens) rows into bins; ``costs`` maps each allowed capacity to its cost.

    Returns one row per piece: ``n_tokens`` tokens of ``doc_id`` starting at ``doc_offset``, placed
    at ``bin_offset`` in bin ``bin_id`` of size ``capacity``. Documents above the maximum capacity
    are split into full-size pieces and a remainder. Each task packs about ``shard_pieces`` pieces.

    A null, zero or negative length produces one row with zero tokens and a null bin. Duplicate rows
    and null ids are packed normally. Ties in length are broken by id, so the result is independent
    of input order. Other columns are ignored, and empty input produces no rows.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "packing needs at least one capacity, and all must be positive"
        )
    costs, max_capacity = dict(costs), max(costs)

    normalized_df = doc_lengths.selectExpr(
        "bigint(doc_id) AS doc_id", "greatest(n_tokens, 0L) AS length"
    )
    pieces = materialize(
        normalized_df.groupBy("doc_id", "length")
        .count()
        .selectExpr("*", "explode(sequence(1, count)) AS copy")
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(length - 1, 0), {max_capacity})) AS doc_offset",
        )
        .selectExpr(
            "doc_id",
            "doc_offset",
            f"least(length - doc_offset, {max_capacity}) AS n_tokens",
            "xxhash64(doc_id, length, copy, doc_offset) AS draw",
        )
    )
    n_shards = max(math.ceil(pieces.count() / shard_pieces), 1)

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("doc_offset", "ascending"),
        ]
        shard = shard.select(["doc_id", "doc_offset", "n_tokens"]).sort_by(sort_keys)
        sizes = [size for size in shard["n_tokens"].to_pylist() if size]
        bin_indices, offsets, capacities = pack_best_fit(sizes, costs)
        placement_columns = {
            "bin_id": [
                bin_index * n_shards + key[0].as_py() for bin_index in bin_indices
            ],
            "bin_offset": offsets,
            "capacity": [capacities[bin_index] for bin_index in bin_indices],
        }
        null_padding = [None] * (len(shard) - len(sizes))
        for name, values in placement_columns.items():
            shard = shard.append_column(
                name, pa.array(values + null_padding, pa.int64())
            )
        return shard

    sharded_df = pieces.withColumn("shard", F.pmod("draw", F.lit(n_shards))).drop(
        "draw"
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, _PLACEMENTS_SCHEMA)


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack positive, descending sizes; return each piece's bin and offset, and each bin's capacity.

    Each piece goes to the open bin with the least free space that fits it. If none fits, a new bin
    is opened at the capacity with the lowest cost per token, given the tokens left to pack. Finally,
    each bin is downsized to the cheapest capacity that holds its contents.
    """
    capacities = sorted(costs)
    open_bins: list[tuple[int, int]] = []
    loads, bin_indices, offsets = [], [], []
    remaining_tokens = sum(sizes)

    def choose_capacity(min_capacity: int, available_tokens: int) -> int:
        candidates = capacities[bisect_left(capacities, min_capacity) :]
        return min(
            candidates,
            key=lambda capacity: costs[capacity] / min(capacity, available_tokens),
        )

    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit_index)
        else:
            free_space = choose_capacity(size, remaining_tokens)
            bin_index = len(loads)
            loads.append(0)
        bin_indices.append(bin_index)
        offsets.append(loads[bin_index])
        loads[bin_index] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bin_indices, offsets, [choose_capacity(load, load) for load in loads]
