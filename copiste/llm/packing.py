"""Packing of pieces into as few sequences of a fixed length as possible.

Pieces are dealt out at random, and each task packs those it has by bin completion: take the
largest piece left, list the fillings of the room beside it that no other filling dominates,
and try them from the least waste on. Branches whose waste already exceeds what a better
packing may waste are cut. The best-fit decreasing packing is the first incumbent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_TOKENS = 1 << 22
SEARCH_STEPS = 100_000
_STEPS_PER_BIN = 2_000


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below (Martello and Toth's second bound)."""
    by_length = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number = np.cumsum(by_length)
    total = np.cumsum(by_length * np.arange(capacity + 1))
    half = capacity // 2
    k = np.arange(1, half + 1)
    alone = number[-1] - number[capacity - k]
    large = number[capacity - k] - number[half]
    room = large * capacity - (total[capacity - k] - total[half])
    small = total[half] - total[k - 1]
    rest = np.maximum(0, -(-(small - room) // capacity))
    return int(max(-(-total[-1] // capacity), (alone + large + rest).max(initial=0)))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of lengths: each length, largest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a bin has room r
    for length in sorted(lengths, reverse=True):
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(length)
        by_room.setdefault(room - length, []).append(at)
        rooms |= 1 << (room - length)
    return bins


class _Stock:
    """Lengths not yet packed."""

    def __init__(self, lengths: list[int], capacity: int):
        self.left = np.bincount(lengths, minlength=capacity + 1).tolist()
        self.mask = sum(1 << i for i, n in enumerate(self.left) if n)

    def take(self, length: int) -> None:
        self.left[length] -= 1
        if not self.left[length]:
            self.mask ^= 1 << length

    def give(self, length: int) -> None:
        self.left[length] += 1
        self.mask |= 1 << length

    def largest(self, most: int) -> int:
        return (self.mask & ((1 << (most + 1)) - 1)).bit_length() - 1


def _fillings(stock: _Stock, room: int, steps: list[int]) -> list[tuple[int, tuple[int, ...]]]:
    """(waste, lengths) of undominated fillings of ``room``, the least waste first."""
    found: list[tuple[int, tuple[int, ...]]] = []
    chosen: list[int] = []
    most = room
    while True:
        if 0 < room <= most and stock.left[room]:
            found.append((0, (*chosen, room)))  # one length that fills the room dominates all else
            break
        length = stock.largest(min(room, most))
        if length <= 0:
            if stock.largest(room) <= 0:  # else a longer piece would still fit
                swap = any(stock.largest(x + room) > x for x in set(chosen))
                if not swap:  # swapping a piece for a longer one would dominate
                    found.append((room, tuple(chosen)))
            if room == 0:  # nothing is left to waste: such a filling is tried before any other
                break
        while chosen and (length <= 0 or steps[0] <= 0):  # back to the last piece that can be shorter
            last = chosen.pop()
            stock.give(last)
            room += last
            length = stock.largest(last - 1)
        if length <= 0 or steps[0] <= 0:
            break
        steps[0] -= 1
        stock.take(length)
        chosen.append(length)
        room, most = room - length, length
    for length in chosen:
        stock.give(length)
    found.sort(key=lambda f: f[0])
    return found


def _complete(lengths: list[int], capacity: int, n_bins: int, steps: int) -> list[list[int]] | None:
    """A packing into ``n_bins`` bins, or None if there is none or ``steps`` ran out."""
    stock = _Stock(lengths, capacity)
    spare = n_bins * capacity - sum(lengths)
    bins: list[list[int]] = []
    waste: list[int] = []
    choices: list[Iterator] = []

    def open_bin() -> None:
        first = stock.largest(capacity)
        stock.take(first)
        bins.append([first])
        waste.append(0)
        nonlocal steps
        budget = [min(steps, _STEPS_PER_BIN)]
        steps -= budget[0]
        fillings = _fillings(stock, capacity - first, budget)
        steps += budget[0]
        choices.append(iter(fillings))

    if spare < 0:
        return None
    open_bin()
    while bins:
        steps -= 1
        for length in bins[-1][1:]:
            stock.give(length)
        spare += waste[-1]
        waste[-1] = 0
        del bins[-1][1:]
        filling = next(choices[-1], None) if steps > 0 else None
        if filling is None or filling[0] > spare:
            stock.give(bins.pop()[0])
            waste.pop()
            choices.pop()
            if steps <= 0:
                return None
            continue
        for length in filling[1]:
            stock.take(length)
        bins[-1].extend(filling[1])
        waste[-1] = filling[0]
        spare -= filling[0]
        if not stock.mask:
            return bins
        open_bin()
    return None


def pack_lengths(lengths: np.ndarray, capacity: int, steps: int = SEARCH_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each length, in as few bins as the search finds."""
    if not len(lengths):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    values = lengths.tolist()
    bins, fewest = best_fit(values, capacity), fewest_bins(lengths, capacity)
    for target in range(fewest, len(bins)):
        better = _complete(values, capacity, target, steps + 10 * target)
        if better is not None:
            bins = better
            break
    number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    packed = np.array([x for b in bins for x in b], dtype=np.int64)
    offset = np.cumsum(packed) - packed
    offset -= offset[np.searchsorted(number, number)]
    by_length, order = np.argsort(packed, kind="stable"), np.argsort(lengths, kind="stable")
    place = np.empty((2, len(lengths)), dtype=np.int64)
    place[:, order] = number[by_length], offset[by_length]
    return place[0], place[1]


def pack_pieces(pieces: DataFrame, capacity: int = 4096, key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """The pieces with sequence_id and offset, their place in gapless sequences.

    ``length`` gives a piece's tokens, from 1 to ``capacity``; no piece is cut. ``key`` names
    the columns that identify a piece. A task packs about ``CHUNK_TOKENS`` tokens at a time, so
    its memory does not grow with the table, and each such chunk wastes one sequence at most
    beyond its own best packing. Columns named sequence_id or offset are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType(
        [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40

        def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            table = pa.Table.from_batches(held)
            number, offset = pack_lengths(table["length"].to_numpy(), capacity)
            table = table.append_column("sequence_id", pa.array(number + next_id))
            next_id += int(number.max()) + 1
            yield from table.append_column("offset", pa.array(offset)).to_batches(max_chunksize=10_000)

        held, tokens = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                tokens += int(batch.column("length").to_numpy().sum())
            if tokens >= CHUNK_TOKENS:
                yield from packed(held)
                held, tokens = [], 0
        if held:
            yield from packed(held)

    # By hash, so that every task and chunk gets pieces of all lengths, in the same order again after a loss.
    return pieces.repartition(*key).sortWithinPartitions(F.xxhash64(*key), *key).mapInArrow(pack, schema)
