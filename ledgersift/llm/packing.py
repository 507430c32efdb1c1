"""Packs document pieces into training sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so bin packing is planned on a length histogram with at most
`capacity` entries, regardless of corpus size. The plan is then joined back to the pieces.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.session import get_shuffle_partitions
from ledgersift.workspace import materialize

SEQUENCE_TOKENS = 2048

# `bins` sequences, numbered from `first_bin`, each hold `per_bin` pieces of this length starting at `first_offset`.
_SLOT_FIELDS = ("length", "first_rank", "bins", "per_bin", "first_bin", "first_offset")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in it, heuristically minimizing the number of sequences.

    Pieces are contiguous from offset 0. Raises ValueError if a `length` is null or outside 1 to `capacity`.
    Other columns pass through and may be null, but existing `sequence_id` and `offset` columns are overwritten.
    Every row gets its own position, including duplicates. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    materialized = materialize(
        pieces.select(F.col("length").cast("long"), F.struct("*").alias("piece"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"Every piece needs a length of 1 to {capacity}.")

    plan = pd.DataFrame(
        _slots(length_counts, capacity), columns=_SLOT_FIELDS, dtype="int64"
    )
    slots = spark.createDataFrame(
        plan, ", ".join(f"{name} bigint" for name in _SLOT_FIELDS)
    )
    rank_in_slot = F.col("rank") - F.col("first_rank")
    assigned = _rank_within_length(materialized).join(F.broadcast(slots), "length")
    assigned = assigned.where(
        (rank_in_slot >= 0) & (rank_in_slot < F.col("bins") * F.col("per_bin"))
    )
    sequence_id = F.col("first_bin") + F.expr("(rank - first_rank) div per_bin")
    offset = F.col("first_offset") + rank_in_slot % F.col("per_bin") * F.col("length")
    piece = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token `ids` concatenated in order and their source `pieces`."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack all pieces in `length_counts`, yielding each packing pattern and the number of bins that use it.

    A bin starts with the longest remaining piece (Fleszar and Hindi, 2002) and is filled to minimize slack.
    That pattern stays optimal until too few pieces of one of its lengths remain, so it is reused until then.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = _max_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


def _max_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Select the pieces with the largest total length up to `capacity`. Bit s of `sums` is set if s is reachable.

    `length_counts` lists long pieces first. They are preferred because short ones are needed to fill gaps.
    """
    sums, mask, steps = 1, (2 << capacity) - 1, []
    for length, count in length_counts.items():
        for _ in range(min(count, capacity // length)):
            steps.append((length, sums))
            sums = (sums | sums << length) & mask
        if sums >> capacity:
            break
    total, selected = sums.bit_length() - 1, Counter()
    for length, previous_sums in reversed(steps):
        if not previous_sums >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the plan as `_SLOT_FIELDS` rows. Each pattern at least halves one length's count, bounding the plan size."""
    first_bin, assigned_counts = 0, Counter()
    for pattern, num_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, assigned_counts[length], num_bins, count, first_bin, offset
            assigned_counts[length] += num_bins * count
            offset += length * count
        first_bin += num_bins


def _rank_within_length(materialized: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0. To avoid skew, lengths are salted and each salt is numbered separately."""
    row_index = F.col("_metadata.row_index")
    salt = F.pmod(
        F.xxhash64(row_index), get_shuffle_partitions(materialized.sparkSession)
    )
    pieces = materialized.select(
        "*",
        row_index.alias("position"),
        F.col("_metadata.file_name"),
        salt.alias("lane"),
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    salt_offsets = (
        pieces.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("earlier"))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", "lane").orderBy("file_name", "position")
        )
        - 1
    )
    return pieces.join(salt_offsets, ["length", "lane"]).select(
        "length", "piece", (F.col("earlier") + local_rank).alias("rank")
    )
