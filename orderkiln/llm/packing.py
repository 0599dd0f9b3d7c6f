"""Pack document pieces into training sequences using best-fit-decreasing vector bin packing.

A sequence has a capacity in three dimensions: tokens, documents and attention cost (the sum of its
pieces' squared lengths). Each piece is assigned to the open sequence where it fits in all three and
leaves the least remaining capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkiln.llm import segments
from orderkiln.llm.columns import hash_bucket
from orderkiln.llm.tables import materialise_and_count
from orderkiln.operators.lookup import disable_broadcast


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity limits and the heuristic for choosing among open sequences."""

    max_tokens: int = 1024
    max_documents: int = 128
    max_attention: int = 1024**2
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    """Per-dimension weights applied to the remaining fraction of capacity."""
    rule: Literal["norm", "dot"] = "norm"
    """Minimise either the norm of the weighted remaining capacity or its dot product with the piece's demand."""
    pieces_per_group: int = 32_768
    """Approximate number of pieces packed together in one group. Larger groups waste slightly less capacity."""


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to every row of `pieces` (`doc_id`, `piece`, `length`).

    Pieces are contiguous from offset 0 within a sequence. They are hash-partitioned into groups, so document
    source and size cause no skew, and only their lengths are passed to the packer. Length ties are broken
    by `doc_id` and `piece`, and ties between sequences by the order they were opened. Duplicate rows
    are packed separately. Other columns pass through, except that existing `sequence_id` and `offset`
    columns are replaced. The job fails if a piece has no length or does not fit in an empty sequence.
    """
    wrapped = pieces.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
    )
    materialised, n_pieces = materialise_and_count(wrapped)
    doc_key = F.coalesce(F.col("row.doc_id").cast("long"), "serial").alias("doc_id")
    group_id = hash_bucket(
        max(math.ceil(n_pieces / config.pieces_per_group), 1), doc_key, "row.piece"
    )

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "serial")]
        )
        local_ids, offsets = pack_best_fit(
            table["length"].fill_null(0).to_numpy(), config
        )
        global_ids = table["group"][0].as_py() << 32 | local_ids
        return pa.table(
            {"serial": table["serial"], "sequence_id": global_ids, "offset": offsets}
        )

    assignments = (
        materialised.select(
            group_id.alias("group"), "serial", doc_key, "row.piece", "row.length"
        )
        .groupBy("group")
        .applyInArrow(pack_group, "serial long, sequence_id long, offset long")
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        materialised.join(disable_broadcast(assignments), "serial")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids`, plus `doc_ids` and `lengths`, in offset order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence ID and offset of each piece under best-fit-decreasing packing.

    The best sequence for a given length remains the best until it is full, so all pieces of that
    length are assigned in one vectorised step, with the same result as assigning them one by one.
    """
    capacity = np.array([config.max_tokens, config.max_documents, config.max_attention])
    remaining = np.tile(capacity, (len(lengths), 1))
    n_open = 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    bounds = segments.find_run_bounds(lengths[order])
    for indices in (order[start:end] for start, end in zip(bounds, bounds[1:])):
        length = int(lengths[indices[0]])
        demand = np.array([length, 1, length**2])
        if length < 1 or (demand > capacity).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        candidates = np.flatnonzero(remaining[:n_open, 0] >= length)
        candidates = candidates[(remaining[candidates] >= demand).all(axis=1)]
        residual = (remaining[candidates] - demand) / capacity * config.weights
        waste = (
            residual * (residual if config.rule == "norm" else demand / capacity)
        ).sum(axis=1)
        ranked = candidates[np.argsort(waste, kind="stable")[: len(indices)]]
        assigned = np.repeat(ranked, (remaining[ranked] // demand).min(axis=1))[
            : len(indices)
        ]
        assigned = np.append(
            assigned,
            n_open
            + np.arange(len(indices) - len(assigned)) // (capacity // demand).min(),
        )

        counts = np.diff(segments.find_run_bounds(assigned))
        sequence_ids[indices] = assigned
        offsets[indices] = (
            capacity[0]
            - remaining[assigned, 0]
            + length * segments.concat_ranges(np.zeros_like(counts), counts)
        )
        np.subtract.at(remaining, assigned, demand)
        n_open = max(n_open, assigned.max() + 1)
    return sequence_ids, offsets
