"""Pack tokenised documents into sequences of a fixed length, cutting only what can't fit.

Packing starts best-fit and is then improved by local search over the underfull
sequences: a document moves to a fuller sequence, or one or two documents of an
emptier one replace a smaller one there. Only exchanges that raise the sum of
squared fill are made, so the gaps gather in few sequences until those are empty.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from arenastat.llm.tokens import encode, encoder, tokenizer_dir
from arenastat.session import TEXT_ROWS, run_dir, text_batches, write_table

SEQUENCE_TOKENS = 2048
END_ID = 0
# Pieces packed together, and the tokens that a task holds for it. Each such group leaves about one sequence underfull.
GROUP_PIECES = 1 << 14
GROUP_TOKENS = 1 << 23
# A partition keeps a sequence that wastes at most this fraction of its tokens.
WASTE = 256
PASSES = 4
# Larger partners tried for a two-for-one exchange.
_PAIRS = 12

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _piece_schema(id_col: str) -> StructType:
    types = {id_col: LongType(), "piece": IntegerType(), "start": LongType(), "length": LongType(), "ids": BinaryType()}
    return StructType([StructField(name, kind) for name, kind in types.items()])


def _binary(parts: list[np.ndarray]) -> pa.Array:
    """The bytes of each array, in one buffer of just their size."""
    ends = np.cumsum([0, *(part.nbytes for part in parts)])
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(parts))]
    return pa.Array.from_buffers(pa.large_binary(), len(parts), buffers).cast(pa.binary())


def _cut(folder: str, length: int, end_id: int, names: list[str]) -> Step:
    """Batches of ids and texts to batches of pieces. Equal texts in a row, such as copies, are encoded once."""
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, last, ids = encoder(folder), None, None
        for batch in batches:
            for at in range(0, len(batch), TEXT_ROWS):
                part = batch.slice(at, TEXT_ROWS)
                rows: tuple[list, ...] = ([], [], [], [], [])
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    if ids is None or text != last:
                        last, ids = text, np.array([*encode(encoding, text or ""), end_id], "<u4")
                    first = len(ids) % length or length
                    edges = [0, *range(min(first, len(ids)), len(ids) + 1, length)]
                    for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                        for column, value in zip(rows, (doc, piece, start, stop - start, ids[start:stop])):
                            column.append(value)
                yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(rows, types)), _binary(rows[-1])], names=names)

    return run


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))


def cut_into_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE_TOKENS,
                    folder: str | None = None, end_id: int = END_ID) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length`` and ``ids`` (unsigned 32-bit, little-endian).

    A document is its token ids and then ``end_id``; a null text is empty. Only
    a document longer than ``length`` is cut, into pieces of ``length`` after a
    first one that may be shorter.
    """
    schema = _piece_schema(id_col)
    return _texts(docs, id_col, text_col).mapInArrow(_cut(tokenizer_dir(folder), length, end_id, schema.names), schema)


class _Pool:
    """Documents of the sequences still open, by length."""

    def __init__(self, most: int) -> None:
        self.items: list[list[tuple[int, int]]] = [[] for _ in range(most + 1)]
        self.sizes = 0  # bit n is set if a document of length n is here
        self.where: dict[int, int] = {}

    def add(self, item: int, size: int, bin_: int) -> None:
        self.items[size].append((item, bin_))
        self.where[item] = bin_
        self.sizes |= 1 << size

    def remove(self, item: int) -> None:
        del self.where[item]

    def largest(self, most: int) -> int:
        """The greatest length up to ``most`` of which a document is here, or 0."""
        while most > 0:
            size = (self.sizes & ((1 << (most + 1)) - 1)).bit_length() - 1
            if size <= 0:
                return 0
            held = self.items[size]
            while held and self.where.get(held[-1][0]) != held[-1][1]:
                held.pop()  # it has moved on since
            if held:
                return size
            self.sizes &= ~(1 << size)
        return 0

    def take(self, size: int) -> tuple[int, int]:
        item, bin_ = self.items[size].pop()
        del self.where[item]
        return item, bin_


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest bin with room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[bin_].append(item)
        else:
            room, bin_ = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(bin_)
        rooms |= 1 << (room - size)
    return bins


def exchange(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """One pass of local search: fill the sequences in turn, fullest first, from those behind them."""
    fill = [sum(sizes[i] for i in b) for b in bins]
    held = [set(b) for b in bins]
    order = sorted((k for k, f in enumerate(fill) if f < capacity), key=lambda k: (-fill[k], k))
    pool = _Pool(capacity)
    for k in order:
        for item in bins[k]:
            pool.add(item, sizes[item], k)
    for k in order:
        for item in held[k]:
            pool.remove(item)
        while held[k] and fill[k] < capacity:
            out, wanted = _best_exchange([None, *sorted(held[k])], sizes, capacity - fill[k], pool)
            if not wanted:
                break
            taken = [(*pool.take(size), size) for size in wanted]
            change = Counter({k: sum(wanted)})
            for _, home, size in taken:
                change[home] -= size
            home = None
            if out is not None:
                home = next((h for _, h, _ in taken if fill[h] + change[h] + sizes[out] <= capacity), None)
                change.update({home: sizes[out], k: -sizes[out]})
            gain = sum((fill[b] + by) ** 2 - fill[b] ** 2 for b, by in change.items() if b is not None)
            if gain <= 0 or None in change:  # it wouldn't gather the gaps, or no donor has room for what would leave
                for item, donor, size in taken:
                    pool.add(item, size, donor)
                break
            for b, by in change.items():
                fill[b] += by
            for item, donor, _ in taken:
                held[donor].discard(item)
            if out is not None:
                held[k].discard(out)
                held[home].add(out)
                pool.add(out, sizes[out], home)
            held[k].update(item for item, _, _ in taken)
    return [sorted(b) for b in held if b]


def _best_exchange(leaving: list[int | None], sizes: list[int], gap: int, pool: _Pool) -> tuple[int | None, tuple[int, ...]]:
    """What to give away (None: nothing) for which one or two lengths, to close most of ``gap``."""
    gain, out, wanted = 0, None, ()
    for item in leaving:
        size = sizes[item] if item is not None else 0
        large = pool.largest(size + gap)
        if large - size > gain:
            gain, out, wanted = large - size, item, (large,)
        for _ in range(_PAIRS):
            if gain == gap or not large:
                break
            two = pool.largest(min(large - 1, size + gap - large))
            if two and large + two - size > gain:
                gain, out, wanted = large + two - size, item, (large, two)
            large = pool.largest(large - 1)
        if gain == gap:
            break
    return out, wanted


def pack(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers, each within ``capacity``; see the module's text for the method."""
    bins, plain = best_fit(sizes, capacity), [int(s) for s in sizes]
    least = -(-int(sizes.sum()) // capacity)
    for _ in range(PASSES):
        if len(bins) <= least:
            break
        better = exchange(bins, plain, capacity)
        if better == bins:
            break
        bins = better
    return bins


def _place(names: list[str], capacity: int, first_id: int, waste: int | None) -> Step:
    """Batches of pieces to the same with their places, packed about ``GROUP_PIECES`` or ``GROUP_TOKENS`` at a time.

    Sequences that waste more than ``waste`` tokens are dissolved: their pieces get no place.
    """
    def placed(held: list[pa.RecordBatch], first: int) -> Iterator[pa.RecordBatch]:
        sizes = np.concatenate([batch.column("length").to_numpy() for batch in held])
        sequence, offset = np.full(len(sizes), -1), np.zeros(len(sizes), np.int64)
        for number, members in enumerate(pack(sizes, capacity), first):
            if waste is None or capacity - sizes[members].sum() <= waste:
                sequence[members] = number
                offset[members] = np.cumsum(sizes[members]) - sizes[members]
        at = 0
        for batch in held:
            own = slice(at, at + len(batch))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence[own], mask=sequence[own] < 0), pa.array(offset[own])], names=names)
            at += len(batch)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held, rows, tokens = first_id + (TaskContext.get().partitionId() << 32), [], 0, 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            tokens += int(batch.column("length").to_numpy().sum())
            if rows >= GROUP_PIECES or tokens >= GROUP_TOKENS:
                yield from placed(held, first)
                first, held, rows, tokens = first + rows, [], 0, 0
        if rows:
            yield from placed(held, first)

    return run


def _pack(rows: DataFrame, schema: StructType, capacity: int, before: Step = iter) -> DataFrame:
    """Pack the pieces that ``before`` makes of the batches of ``rows``; ``schema`` is that of the pieces."""
    spark = rows.sparkSession
    full = StructType([*schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    place = _place(full.names, capacity, 0, capacity // WASTE)
    with text_batches(spark):
        first = write_table(rows.mapInArrow(lambda batches: place(before(batches)), full), run_dir(spark, "packing"))
    left = first.where("sequence_id is null").drop("sequence_id", "offset")
    pieces, tokens = left.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    groups = max(1, -(-pieces // GROUP_PIECES), -(-tokens // GROUP_TOKENS))
    again = left.repartition(groups).mapInArrow(_place(full.names, capacity, 1 << 62, None), full)
    return first.where("sequence_id is not null").unionByName(again)


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; each sequence is filled from 0 without gaps.

    ``pieces`` needs a ``length`` of 1 to ``capacity`` in every row; all its
    columns are kept, and older columns with the new names are replaced. Ids
    may repeat or be null.

    Each partition is packed where it lies, and stored. Only the pieces of
    sequences that stay underfull move on, to be packed again with those of all
    other partitions. So few token ids are shuffled, and however many
    partitions there are, about one sequence in ``GROUP_PIECES`` pieces is underfull.
    """
    pieces = pieces.drop("sequence_id", "offset")
    return _pack(pieces, pieces.schema, capacity)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE_TOKENS,
                   folder: str | None = None, end_id: int = END_ID) -> DataFrame:
    """What ``pack_sequences`` gives for the pieces of ``cut_into_pieces``, with their token ids.

    Documents are cut and packed by the same Python worker, so a task needs one
    instead of two, and token ids pass from Python to Spark once.
    """
    schema = _piece_schema(id_col)
    cut = _cut(tokenizer_dir(folder), length, end_id, schema.names)
    return _pack(_texts(docs, id_col, text_col), schema, length, cut)
