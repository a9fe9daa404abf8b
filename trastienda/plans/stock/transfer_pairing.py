"""Match transfer dispatches to arrivals chronologically. This module is shipped to executors."""

from collections import deque
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa

_PAIRS_PER_BATCH = 10_000


class Transfer(NamedTuple):
    variant_id: int
    hundredths: int
    micros: int
    is_arrival: bool
    movement_id: int
    branch_id: int


def pair_transfers(
    batches: Iterator[pa.RecordBatch], max_micros: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of matched `dispatch_id` and `arrival_id` pairs from sorted `Transfer` rows."""
    rows = (
        Transfer(*row) for batch in batches for row in zip(*batch.to_pydict().values())
    )
    pairs = (
        pair
        for _, group in groupby(rows, lambda row: (row.variant_id, row.hundredths))
        for pair in _match_transfers(group, max_micros)
    )
    while chunk := list(islice(pairs, _PAIRS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*chunk))), names=["dispatch_id", "arrival_id"]
        )


def _match_transfers(
    transfers: Iterator[Transfer], max_micros: int
) -> Iterator[tuple[int, int]]:
    # Buffer only in-transit dispatches, oldest first, in consecutive runs from the same branch. The
    # oldest dispatch from a branch other than the arrival's is then at the head of run 0 or run 1.
    runs: deque[deque[Transfer]] = deque()
    for transfer in transfers:
        while runs and runs[0][0].micros < transfer.micros - max_micros:
            _pop_dispatch(runs, 0)
        if transfer.is_arrival:
            run_index = int(bool(runs) and runs[0][0].branch_id == transfer.branch_id)
            if run_index < len(runs):
                yield _pop_dispatch(runs, run_index).movement_id, transfer.movement_id
        elif runs and runs[-1][0].branch_id == transfer.branch_id:
            runs[-1].append(transfer)
        else:
            runs.append(deque([transfer]))


def _pop_dispatch(runs: deque[deque[Transfer]], run_index: int) -> Transfer:
    dispatch = runs[run_index].popleft()
    if not runs[run_index]:
        del runs[run_index]
        if len(runs) > 1 and runs[0][0].branch_id == runs[1][0].branch_id:
            runs[0].extend(runs[1])
            del runs[1]
    return dispatch
