"""Executor-side logic for `fragments`: track record fragments through one block of lines.

The scan uses only each line's `comma_parity_counts`, not its text. Appending a line adds its even and odd
comma counts to the fragment's, swapping the fragment's counts first if the line flips the parity. A
fragment ends when its even count reaches `expected_commas`, the number of commas in a complete record.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

# Possible fragment outcomes.
JOINED = "joined"
DISPLACED = "displaced"
END_OF_FILE = "end_of_file"

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block's lines in order, each as (line_no, even, odd, flips, position in the block). A complete line that follows
# another complete line cannot end a fragment, so it is omitted.
Block = Sequence[tuple[int, int, int, bool, int]]


class PendingFragment(NamedTuple):
    """State of an in-progress fragment: its comma counts and starting line number, if any."""

    even: int = 0
    odd: int = 0
    start: int | None = None


def iter_blocks(column: pa.ListArray) -> Iterator[Block]:
    """Yield each block in an Arrow list column."""
    fields = [field.to_numpy(zero_copy_only=False) for field in column.values.flatten()]
    offsets = column.offsets.to_pylist()
    for start, end in zip(offsets, offsets[1:]):
        yield list(zip(*(field[start:end].tolist() for field in fields)))


def _iter_fragments(
    block: Block, start_index: int, pending: PendingFragment, expected_commas: int
) -> Iterator[tuple[int, int, PendingFragment]]:
    """Yield (start index, terminating index, final state) for each fragment from `start_index` onward.

    The last fragment is unterminated and may be empty. Its terminating index is `len(block)`.
    """
    even, odd, start_line = pending
    for index in range(start_index, len(block)):
        line_no, line_even, line_odd, flips_parity, _ = block[index]
        even, odd = (
            (odd + line_even, even + line_odd)
            if flips_parity
            else (even + line_even, odd + line_odd)
        )
        start_line = line_no if start_line is None else start_line
        if even >= expected_commas:
            yield start_index, index, PendingFragment(even, odd, start_line)
            start_index = index + 1
            even = 0
            odd = 0
            start_line = None
    # Cap the odd count, since all values that would give a record too many fields are equivalent.
    yield start_index, len(block), PendingFragment(
        even, min(odd, expected_commas + 1), start_line
    )


def _classify_fragment(block: Block, index: int, expected_commas: int) -> str:
    """Return the outcome of a fragment terminated by the line at `index`."""
    return DISPLACED if block[index][1] >= expected_commas else JOINED


def summarize_block(
    block: Block, may_have_incoming: bool, expected_commas: int
) -> list[tuple]:
    """Build the block's state transition table: one entry per incoming even count from 0, then per odd count from 1.

    Each entry holds the outgoing fragment and, if the incoming fragment ends in this block, its terminating line
    number and outcome. A block that cannot have an incoming fragment needs only the first entry.
    """
    last_complete_index = next(
        (
            i
            for i in reversed(range(len(block)))
            if _classify_fragment(block, i, expected_commas) == DISPLACED
        ),
        -1,
    )

    @cache
    def get_outgoing_after(index: int) -> PendingFragment:
        return list(
            _iter_fragments(block, index + 1, PendingFragment(), expected_commas)
        )[-1][2]

    def compute_transition(incoming: PendingFragment) -> tuple:
        _, end_index, fragment = next(
            _iter_fragments(block, 0, incoming, expected_commas)
        )
        if end_index == len(block):
            return fragment, None
        return get_outgoing_after(max(end_index, last_complete_index)), (
            block[end_index][0],
            _classify_fragment(block, end_index, expected_commas),
        )

    if not may_have_incoming:
        return [compute_transition(PendingFragment())]
    return [
        compute_transition(PendingFragment(even=n)) for n in range(expected_commas)
    ] + [
        compute_transition(PendingFragment(odd=n + 1))
        for n in range(expected_commas + 1)
    ]


def split_block(
    block: Block, incoming: PendingFragment, outgoing_outcome: str, expected_commas: int
) -> list[tuple]:
    """Split the block into fragment segments, each as (start, outcome, is_wide, first, size)."""
    segments = []
    for start_index, end_index, fragment in _iter_fragments(
        block, 0, incoming, expected_commas
    ):
        outcome = (
            outgoing_outcome
            if end_index == len(block)
            else _classify_fragment(block, end_index, expected_commas)
        )
        if outcome == JOINED and end_index < len(block):
            segments.append(
                (
                    fragment.start,
                    outcome,
                    fragment.even > expected_commas,
                    block[start_index][-1],
                    end_index - start_index + 1,
                )
            )
        elif start_index < end_index:
            segments.append(
                (
                    fragment.start,
                    outcome,
                    False,
                    block[start_index][-1],
                    end_index - start_index,
                )
            )
    return segments
