"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Best-fit decreasing treats pieces of equal length as interchangeable, so it can run on a histogram
of lengths. The resulting plan stays small regardless of corpus size, and each piece is assigned a
slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import add_arrow_columns
from skyledger.llm.tokens import ID_BYTES, DocumentEncoder, read_tokenizer
from skyledger.operators.running import add_row_numbers
from skyledger.operators.slicing import SliceSpec
from skyledger.sources.scratch import materialize_and_count
from skyledger.sources.values import literal_rows

MAX_SEQUENCE_LENGTH = 2_048
MIN_SLICE_ROWS = 200


class SlotRange(NamedTuple):
    """Slots for `count` equal-length pieces, `per_sequence` adjacent ones per consecutive sequence."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the result into pieces of `capacity` tokens.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length`, and `ids`
    as little-endian 32-bit integers. Only a document's last piece can be shorter. A null or empty
    text yields one piece containing `eos_id`. Duplicate rows each produce their own pieces.
    """
    encoder_factory = partial(DocumentEncoder, read_tokenizer(tokenizer_path), eos_id)
    encoded = add_arrow_columns(
        docs.select("doc_id", "text"), encoder_factory, "ids binary"
    )
    stride = capacity * ID_BYTES
    starts = F.sequence(F.lit(1), F.length("ids"), F.lit(stride))
    pieces = F.transform(starts, lambda start: F.substring("ids", start, stride))
    return encoded.select("doc_id", F.posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` using best-fit decreasing bin packing.

    Raises ValueError if any `length` is null or outside 1 to `capacity`. Sequence ids start at 0
    and each sequence is filled from offset 0, both without gaps. Rows of equal length are assigned
    slots in hash order, and duplicate rows each get their own slot.
    """
    length = F.col("length").cast("bigint")
    materialized, invalid_count = materialize_and_count(
        pieces.select(
            length.alias("length"),
            F.xxhash64("*").alias("lot"),
            F.monotonically_increasing_id().alias("copy"),
            F.struct("*").alias("piece"),
        ),
        length.isNull() | ~length.between(1, capacity),
    )
    if invalid_count:
        raise ValueError(f"{invalid_count} pieces have no length from 1 to {capacity}")

    # The histogram has at most `capacity` rows, which also bounds the size of the plan.
    plan = plan_slots(dict(materialized.groupBy("length").count().collect()), capacity)
    ddl = ", ".join(f"{name} bigint" for name in SlotRange._fields)
    slots = F.broadcast(literal_rows(pieces.sparkSession, plan, ddl))
    slice_spec = SliceSpec.sample(
        materialized, ["length"], ["lot", "copy"], MIN_SLICE_ROWS
    )

    slot_index = F.col("rank") - 1 - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    candidates = add_row_numbers(materialized, slice_spec, "rank").join(slots, "length")
    input_columns = pieces.drop("sequence_id", "offset").columns
    return candidates.where((slot_index >= 0) & (slot_index < F.col("count"))).select(
        *(F.col("piece")[name].alias(name) for name in input_columns),
        (
            F.col("first_sequence") + F.call_function("div", slot_index, per_sequence)
        ).alias("sequence_id"),
        (F.col("first_offset") + slot_index % per_sequence * length).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, listing the pieces' `doc_ids` and `offsets` in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a length histogram, grouping equally full sequences into ranges.

    Each length adds at most three ranges, and each reuse of a range more than halves its free
    space. The plan therefore has O(capacity * log(capacity)) entries regardless of the counts.
    """
    plan: list[SlotRange] = []
    ranges: list[tuple[int, int, int]] = []
    next_id = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit = bisect_left(ranges, (length,))
            if best_fit < len(ranges):
                free_space, first_id, num_sequences = ranges.pop(best_fit)
            else:
                free_space = capacity
                first_id = next_id
                num_sequences = -((rank - count) // (capacity // length))
                next_id += num_sequences
            per_sequence = free_space // length
            num_placed = min(count - rank, num_sequences * per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    num_placed,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_placed

            num_full, remainder = divmod(num_placed, per_sequence)
            num_partial = min(remainder, 1)
            num_unused = num_sequences - num_full - num_partial
            for num_pieces, size in (
                (per_sequence, num_full),
                (remainder, num_partial),
                (0, num_unused),
            ):
                if size:
                    insort(ranges, (free_space - num_pieces * length, first_id, size))
                first_id += size
    return plan
