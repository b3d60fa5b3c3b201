"""Pack tokenized documents into fixed-length training sequences.

Documents are placed best-fit as they come. A local search then takes the emptiest
sequence apart: it moves its documents elsewhere, exchanges one of them for a
shorter one, or two of them for one, always so that a fuller sequence gets fuller.
The sum of squared fills only rises, and sequences disappear when they run empty.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Code points below this one lower-case and compose without regard to context.
_LATIN_END = "ɐ"


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes each byte as one visible character: printable ones as they are, the rest from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {**{b: chr(b) for b in visible}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}


class WordEncoder(dict):
    """Token ids (little-endian uint32 bytes) of each word of text, remembered per word.

    For vocabularies that lower-case and never join tokens over white space, so
    that a text's ids are those of its words. Latin words go straight to the BPE
    model; everything else takes the tokenizer's full path, with the same ids.
    A word before a full stop or comma is remembered once, without it.
    """

    def __init__(self, tokenizer_file: str, remembered: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model, self.letters, self.remembered = self.tokenizer.model, _byte_letters(), remembered

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        head = text.rstrip(".,")
        lower = text.lower()
        if head != text and head.lower()[-1:].isalnum():
            return self[head.encode()] + self[text[len(head) :].encode()]
        if text.isalpha() and lower.isalpha() and max(text) < _LATIN_END and len(text) < 100:
            letters = lower.encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.model.tokenize(letters)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > self.remembered:
            self.clear()
        return b"".join(map(self.__getitem__, text.encode().split()))


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder, kept between tasks."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def best_fit(lengths: list[int], capacity: int) -> np.ndarray:
    """Bin of each length: the fullest one with room for it, else a new one."""
    chosen, by_room, rooms, count = [], [[] for _ in range(capacity + 1)], 0, 0
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_id = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_id, count = capacity, count, count + 1
        by_room[room - length].append(bin_id)
        rooms |= 1 << room - length
        chosen.append(bin_id)
    return np.array(chosen, np.int64)


def _exchange(source: int, lengths: np.ndarray, bins: np.ndarray, fills: np.ndarray, capacity: int) -> bool:
    """One step that takes tokens out of source and makes a fuller bin fuller still; False if there is none."""
    room = capacity - fills
    room[source] = 0
    room[fills < max(fills[source], 1)] = 0
    own = np.flatnonzero(bins == source)
    kinds = {int(lengths[i]): i for i in own}
    for length, item in sorted(kinds.items(), reverse=True):
        roomy = np.flatnonzero(room >= length)
        if len(roomy):
            target = roomy[room[roomy].argmin()]
            bins[item], fills[target], fills[source] = target, fills[target] + length, fills[source] - length
            return True
    others = np.flatnonzero(room[bins] > 0)
    low, high = lengths[others], lengths[others] + room[bins[others]]
    twice = {int(lengths[i]): i for i in own if i != kinds[int(lengths[i])]}
    groups = [((a,), n) for n, a in kinds.items()]
    groups += [((a, b), n + m) for (n, a), (m, b) in combinations(kinds.items(), 2)]
    groups += [((kinds[n], b), 2 * n) for n, b in twice.items()]
    best, gain = None, 0
    for items, length in groups:
        gains = np.where(length <= high, length - low, 0)
        if len(gains) and gains.max() > gain:
            best, gain = (items, others[gains.argmax()]), gains.max()
    if best is None:
        return False
    items, other = best
    target = bins[other]
    bins[list(items)], bins[other] = target, source
    fills[target] += gain
    fills[source] -= gain
    return True


def pack(lengths: list[int], capacity: int, patience: int = 64) -> np.ndarray:
    """Bin of each length, none above capacity.

    The search ends when the bins are as few as the total allows, or when
    patience bins in a row could be thinned out but not emptied.
    """
    bins, sizes = best_fit(lengths, capacity), np.array(lengths, np.int64)
    fills = np.bincount(bins, sizes).astype(np.int64)
    fewest, stuck = -(-int(sizes.sum()) // capacity), np.zeros(len(fills), bool)
    while np.count_nonzero(fills) > fewest and stuck.sum() < patience:
        left = np.flatnonzero((fills > 0) & ~stuck)
        if not len(left):
            break
        source = left[fills[left].argmin()]
        while fills[source] and _exchange(source, sizes, bins, fills, capacity):
            pass
        stuck[source] = fills[source] > 0
    return bins


PIECES = pa.schema(
    [
        ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
        ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ]
)


def _packed(pieces: list[tuple], capacity: int, first_sequence: int) -> Iterator[pa.RecordBatch]:
    """Rows of one batch of pieces (doc_id, piece, start, length, ids), packed together.

    They leave a few at a time, as Spark and the worker both hold copies of what is handed over.
    """
    lengths = [p[3] for p in pieces]
    bins = pack(lengths, capacity)
    filled, offsets = np.zeros(bins.max() + 1, np.int64), []
    for bin_id, length in zip(bins.tolist(), lengths):
        offsets.append(filled[bin_id])
        filled[bin_id] += length
    for at in range(0, len(pieces), 250):
        columns = [*zip(*pieces[at : at + 250]), first_sequence + bins[at : at + 250], offsets[at : at + 250]]
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, packed_together: int = 1024,
    docs_per_task: int = 4000,
) -> DataFrame:
    """Token pieces of all docs, placed into sequences of at most capacity tokens.

    A document's ids are those of its text and then end_id; NULL text counts as
    empty. Only documents longer than capacity are cut, into full pieces and a
    rest. Returns doc_id, piece (from 0), start (ids of the document before the
    piece), length, ids (little-endian uint32), sequence_id and offset (place in
    the sequence, gapless from 0). Repeated rows are packed as often as they
    occur; an empty table gives an empty result; other columns are not carried.

    Documents are packed where they are read, in batches worth packed_together
    sequences, so nothing is shuffled and a batch wastes about half a sequence.
    Small input partitions are read together, so that a task has docs_per_task
    documents to choose from.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        sequence, pieces, tokens = TaskContext.get().partitionId() << 33, [], 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = words.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    pieces.append((doc_id, piece, at // 4, len(part) // 4, part))
                tokens += len(ids) // 4
                if tokens >= packed_together * capacity:
                    yield from _packed(pieces, capacity, sequence)
                    sequence, pieces, tokens = sequence + len(pieces), [], 0
        if pieces:
            yield from _packed(pieces, capacity, sequence)

    schema = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
    tasks = max(1, docs.count() // docs_per_task)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").coalesce(tasks).mapInArrow(run, schema)
