"""Pack pieces into fixed-length sequences using shortest-pack-first histogram packing (Krell et al. 2021).

The packing plan is built from the length histogram alone, so its size depends on the sequence length rather
than the corpus size. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagwarden.functions.text import cell
from tagwarden.llm.frames import (
    PLACE,
    SLICE,
    materialize_partitions,
    unwrap_row,
    wrap_row,
)
from tagwarden.llm.memory import small_batches
from tagwarden.operators.joins import LookupTable
from tagwarden.sources.config_rows import create_config_df

_SLOT_SCHEMA = "slot_length long, first_rank long, last_rank long, repeats long, first_sequence long, first_offset long"


class PackingPattern(NamedTuple):
    """A layout shared by `count` sequences: `runs` of (length, repeats) totalling `used` tokens per sequence."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> PackingPattern:
        """Return a pattern for `count` sequences with one piece appended, no longer than any existing piece."""
        *leading_runs, (last_length, repeats) = self.runs
        tail_runs = (
            [(length, repeats + 1)]
            if last_length == length
            else [(last_length, repeats), (length, 1)]
        )
        return PackingPattern(self.used + length, (*leading_runs, *tail_runs), count)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign lengths in descending order to the least-filled sequences, opening new ones when none has room.

    Each length adds at most two patterns.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, num_assigned))
            if num_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - num_assigned)
                )
            remaining -= num_assigned
        max_repeats = capacity // length
        for repeats, count in (
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ):
            if repeats and count:
                heapq.heappush(
                    patterns,
                    PackingPattern(length * repeats, ((length, repeats),), count),
                )
    return sorted(patterns, reverse=True)


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add a zero-based `sequence_id` and a contiguous, zero-based `offset` to pieces of 1 to `capacity` tokens.

    Pieces are materialized once, sorted by length within each partition. A piece's rank is its position among
    same-length pieces in its partition plus their count in preceding partitions, so ranking shuffles only counts,
    however skewed the lengths are. Duplicate rows each get their own slot. Both added columns are null if the
    length is null or out of range. Other columns are preserved unless they share a name with an added column.
    Empty input returns an empty result.
    """
    wrapped = pieces.select(
        cell(length_col).cast("long").alias("length"), wrap_row(pieces)
    )
    with small_batches(pieces.sparkSession):
        materialized = materialize_partitions(wrapped.sortWithinPartitions("length"))
    length_groups = materialized.filter(F.col("length").between(1, capacity)).groupBy(
        "length", SLICE
    )
    preceding_window = (
        Window.partitionBy("length")
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_shift = F.zeroifnull(F.sum("count").over(preceding_window)) - F.col("first")
    partition_counts = length_groups.agg(
        F.count("*").alias("count"), F.min(PLACE).alias("first")
    )
    shift_lookup = LookupTable.of(
        partition_counts.select("length", SLICE, "count", rank_shift.alias("shift"))
    )

    histogram = dict(shift_lookup.entries.groupBy("length").sum("count").collect())
    # There are at most 2 * capacity patterns, each with at most sqrt(2 * capacity) distinct lengths.
    slots = create_config_df(
        pieces.sparkSession,
        _iter_slots(plan_patterns(histogram, capacity)),
        StructType.fromDDL(_SLOT_SCHEMA),
    )
    rank = F.col(PLACE) + F.col("shift")
    join_condition = (F.col("length") == F.col("slot_length")) & rank.between(
        F.col("first_rank"), F.col("last_rank")
    )
    joined = shift_lookup.attach(materialized, ["length", SLICE]).join(
        F.broadcast(slots), join_condition, "left"
    )
    relative_rank = rank - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", relative_rank, F.col("repeats")
    )
    offset = F.col("first_offset") + relative_rank % F.col("repeats") * F.col("length")
    return unwrap_row(joined, {"sequence_id": sequence_id, "offset": offset})


def assemble_sequences(
    packed: DataFrame, capacity: int, pad_id: int = 0, key_col: str = "doc_id"
) -> DataFrame:
    """Group packed `tokens.tokenise_into_pieces` rows by sequence into `tokens`, padded `ids` and ordered `pieces`."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", cell(key_col), "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), parts.alias("parts")
    )
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    return sequences.select(
        "sequence_id",
        "tokens",
        F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _iter_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_SCHEMA` row for each run of each pattern, mapping a rank range to sequences and offsets."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.count
            yield length, first_rank, next_rank[
                length
            ] - 1, repeats, first_sequence, offset
            offset += length * repeats
        first_sequence += pattern.count
