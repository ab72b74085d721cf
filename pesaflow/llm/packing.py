"""Best-fit packing of documents into training sequences by bin completion.

Pieces that fill a sequence stay where they are. The shorter ones, at most one a document, are
dealt by a hash over blocks of about BLOCK pieces, so that every block sees the lengths of the
whole table, however they are spread over files and sources. A task holds one block of ids and
leaves about one sequence partly filled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from pesaflow.llm.text import pieces
from pesaflow.llm.tokens import default_path, encode
from pesaflow.session import new_location

BLOCK = 32_768


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each item goes where it leaves the least room."""
    bins, by_room, rooms = [], defaultdict(list), 0
    for length in sorted(lengths, reverse=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(length)
        left = room - length
        by_room[left].append(chosen)
        rooms |= 1 << left
    return bins


def fillings(room: int, counts: list[int], present: int, mirror: int, width: int = 4) -> list[tuple[int, ...]]:
    """Undominated fillings of a room, the fullest first.

    A filling is dominated if another has an item at least as large for each of its items. A
    single item as large as the room dominates all others. ``width`` bounds the alternatives
    tried for each item; the fullest 4 * ``width`` fillings are compared. Bit n of ``present``
    tells whether there is an item of length n, and ``mirror`` has the same bits from the other
    end, so that a shift shows all pairs of items that fill a room exactly.
    """
    found: list[tuple[int, ...]] = []
    capacity = len(counts) - 1

    def extend(chosen: tuple[int, ...], left: int, last: int, times: int) -> bool:
        """Add items no larger than the last one, which is there so many times. True once the room is full."""
        most = min(left, last)
        mask = present & ((2 << most) - 1)
        # Behind the first item, so that a large one which nearly fills the room still comes first.
        if chosen and not mask >> left:
            half = left + 1 >> 1
            pairs = (mask & (mirror >> (capacity - left))) >> half
            larger = half + (pairs & -pairs).bit_length() - 1
            other = left - larger
            if pairs and counts[larger] > (times if larger == last else 0) + (larger == other):
                found.append((*chosen, larger, other))
                return True
        tried = 0
        while mask and tried < width:
            item = mask.bit_length() - 1
            mask ^= 1 << item
            again = times if item == last else 0
            if counts[item] > again:
                tried += 1
                if extend((*chosen, item), left - item, item, again + 1):
                    return True
        if not tried:
            found.append(chosen)
        return left == 0

    extend((), room, room, 0)
    found.sort(key=lambda items: (-sum(items), len(items)))
    kept: list[tuple[int, ...]] = []
    for items in found[:4 * width]:
        if not any(len(other) >= len(items) and all(a >= b for a, b in zip(other, items)) for other in kept):
            kept.append(items)
    return kept


def complete_bins(lengths: list[int], capacity: int, steps: int = 4) -> list[list[int]]:
    """As few bins as the search finds for these lengths.

    The best-fit solution is the first incumbent. Branch and bound then fills one bin after
    the other around the largest item left and gives up a branch once its waste shows that it
    can't save a bin. It ends with a solution that meets the lower bound, or after ``steps``
    times as many trials as there are items.
    """
    best = best_fit(lengths, capacity)
    total = sum(lengths)
    fewest = -(-total // capacity)
    counts, present, mirror = [0] * (capacity + 1), 0, 0

    def change(items: Iterable[int], by: int) -> None:
        nonlocal present, mirror
        for item in items:
            before = counts[item]
            counts[item] += by
            if not before or not counts[item]:
                present ^= 1 << item
                mirror ^= 1 << (capacity - item)

    change(lengths, 1)

    def undo() -> None:
        nonlocal waste
        items = bins.pop()
        change(items, 1)
        waste -= capacity - sum(items)

    def around_largest() -> Iterator[tuple[int, ...]]:
        largest = present.bit_length() - 1
        change((largest,), -1)
        options = fillings(capacity - largest, counts, present, mirror)
        change((largest,), 1)
        return iter([(largest, *items) for items in options])

    bins: list[tuple[int, ...]] = []
    choices = [around_largest()] if lengths else []
    waste, left = 0, steps * len(lengths) + 100
    while choices and len(best) > fewest and left:
        left -= 1
        items = next(choices[-1], None)
        if items is None:
            choices.pop()
            if bins:
                undo()
        elif waste + capacity - sum(items) <= (len(best) - 1) * capacity - total:
            bins.append(items)
            change(items, -1)
            waste += capacity - sum(items)
            if present:
                choices.append(around_largest())
            else:
                best = [list(items) for items in bins]
                undo()
    return best


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize documents and place them in sequences of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``. One that is longer than a sequence is cut
    into full pieces, of which the first may be shorter. One row per piece: doc_id, piece,
    start (tokens of the document before it), length, ids (little-endian unsigned 32-bit),
    sequence_id and offset in that sequence. A null text is empty and makes a piece of one
    token. Repeated documents are packed as often as they occur, those without a doc_id like any
    other; other columns are not read. Which pieces share a sequence depends on the documents
    alone, not on how they are partitioned.
    """
    path = tokenizer_path or default_path()
    schema = StructType([docs.schema["doc_id"], StructField("piece", IntegerType()), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids", BinaryType()),
                         StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def rows(placed: list[tuple], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        types = [id_type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        for at in range(0, len(placed), 2048):
            columns = zip(*placed[at:at + 2048])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All pieces; only full ones have a sequence."""
        next_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in pieces(batch, "text"):
                found = []
                texts = part.column("text").fill_null("").to_pylist()
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(path, texts, added=True)):
                    ids = np.append(ids, np.uint32(end_id))
                    n = len(ids)
                    start, stop = 0, (n - 1) % capacity + 1
                    for piece in range(-(-n // capacity)):
                        full = stop - start == capacity
                        found.append((doc_id, piece, start, stop - start, ids[start:stop].tobytes(), *((next_id, 0) if full else (None, None))))
                        next_id += full
                        start, stop = stop, stop + capacity
                yield from rows(found, batch.column("doc_id").type)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The block's pieces, which come in a fixed order, in sequences numbered apart from the full ones."""
        next_id = 1 << 62 | TaskContext.get().partitionId() << 40
        by_length, id_type = defaultdict(list), None
        for batch in batches:
            id_type = batch.column("doc_id").type
            for row in zip(*[column.to_pylist() for column in batch.columns[:5]]):
                by_length[row[3]].append(row)
        placed = []
        for items in complete_bins([length for length, group in by_length.items() for _ in group], capacity):
            offset = 0
            for length in items:
                placed.append((*by_length[length].pop(), next_id, offset))
                offset += length
            next_id += 1
        yield from rows(placed, id_type)

    # Written once, so that no text is tokenized twice and the number of short pieces is known.
    spark, at = docs.sparkSession, new_location(docs.sparkSession, "packing")
    docs.select("doc_id", "text").mapInArrow(cut, schema).write.parquet(at)
    made = spark.read.schema(schema).parquet(at)
    short = made.where("sequence_id is null")
    blocks = max(1, -(-short.count() // BLOCK))
    # Sorted, so that a block which is packed again after a lost executor comes out the same.
    dealt = short.repartition(blocks, F.xxhash64("doc_id", "ids")).sortWithinPartitions("length", "doc_id", "piece", "ids")
    return made.where("sequence_id is not null").unionAll(dealt.mapInArrow(pack, schema))
