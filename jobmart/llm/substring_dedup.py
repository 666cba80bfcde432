"""Removes byte strings that an earlier document has, exactly and at any offset.

Documents are compared by strings of ``LENGTH`` bytes.  Each such string belongs
to the k-gram in it with the smallest hash.  Neighbouring strings mostly belong
to the same k-gram and travel together as one segment, so equal strings meet in
one place wherever they stand, and k-grams of a single text drop out at once.

The strings of the segments that meet go into a suffix array, except for those whose
hash no other has.  Equal strings are neighbours in it, which gives the strings that
occur more than once, with the smallest id among their documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import BATCH_BYTES, map_rows, seek_cycles_rarely

#: Bytes that documents must share in a row.
LENGTH = 50
#: Bytes of the k-grams by which equal strings meet.
GRAM = 16
#: Bits of a k-gram's hash that are dropped.  K-grams that then look alike only meet needlessly.
SPARE_BITS = 24
#: Segments are compared in batches of about this many bytes.
INDEX_BYTES = 4 << 20
#: Stands for documents without id, which come after all others.
NO_ID = (1 << 63) - 1


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number."""
    return np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


def segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same smallest k-gram hash: hashes, starts and ends in bytes."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = _words(data)
    grams = _mixed(_mixed(words[: 8 - GRAM]) + words[GRAM - 8 :]) * np.uint64(0xD6E8FEB86659FD93)
    least = _least(grams >> np.uint64(SPARE_BITS), LENGTH - GRAM + 1)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return least[first].view(np.int64), first, np.concatenate((first[1:], [len(least)])) - 1 + LENGTH


def repeated_strings(data: np.ndarray, left: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """Groups of positions whose next ``length`` bytes are equal, as (positions, group starts).

    ``left`` has the bytes from each position to the end of its segment; strings
    don't cross that end.
    """
    places = np.flatnonzero(left >= length)
    places = places[_may_repeat(data, places, length)]
    if not len(places):
        return [places, places]
    suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[places].view(f"S{length}").ravel()
    order = np.argsort(suffixes)
    suffixes = suffixes[order]
    same = suffixes[1:] == suffixes[:-1]
    after, before = np.append(False, same), np.append(same, False)
    repeated = after | before
    return [places[order][repeated], np.flatnonzero(~after[repeated])]


def _may_repeat(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """False only for places whose next ``length`` bytes no other place has."""
    hashes = np.zeros(len(places), np.uint64)
    if len(places):
        words = _words(data)
        for offset in (*range(0, length - 8, 8), length - 8):
            hashes = _mixed(hashes + words[places + offset])
    slots = (hashes >> np.uint64(64 - len(places).bit_length() - 3)).astype(np.int64)
    return np.bincount(slots)[slots] > 1


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many as its count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _compare(pieces: pa.RecordBatch, n_known: int) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Bytes of ``pieces`` that a document with a smaller id has too, and one piece for each different segment.

    Pieces come by k-gram and owner.  The first ``n_known`` only stand for
    segments of earlier ones.
    """
    gram, owner, key, at = (pieces[name].to_numpy() for name in ("gram", "owner", "key", "at"))
    encoded = pieces["segment"].dictionary_encode()
    number, n = encoded.indices.to_numpy(), len(encoded.dictionary)
    _, ends, data = encoded.dictionary.buffers()
    ends = np.frombuffer(ends, np.int32)[: n + 1].astype(np.int64)
    data, starts, sizes = np.frombuffer(data, np.uint8)[: ends[-1]], ends[:-1], np.diff(ends)
    # Equal segments have the same k-gram, so the first has the smallest owner.
    first = np.full(n, len(gram))
    np.minimum.at(first, number, np.arange(len(gram)))

    # Every segment's strings are numbered one after the other.
    counts = sizes - LENGTH + 1
    string = np.cumsum(counts) - counts
    earliest = np.repeat(owner[first], counts)
    same_gram = gram[first][1:] == gram[first][:-1]
    chosen = np.flatnonzero(np.append(same_gram, False) | np.append(False, same_gram))
    if len(chosen):
        places = _ranges(starts[chosen], sizes[chosen])
        left = np.repeat(ends[1:][chosen], sizes[chosen]) - places
        found, groups = repeated_strings(data[places], left)
        if len(found):
            found = (places + np.repeat(string[chosen] - starts[chosen], sizes[chosen]))[found]
            least = np.minimum.reduceat(earliest[found], groups)
            earliest[found] = np.repeat(least, np.diff(np.append(groups, len(found))))

    member = np.flatnonzero(np.minimum.reduceat(earliest, string)[number] < owner)
    member = member[member >= n_known]
    count = counts[number[member]]
    offset, member = _ranges(np.zeros(len(member), np.int64), count), np.repeat(member, count)
    gone = np.flatnonzero(earliest[string[number[member]] + offset] < owner[member])
    member, offset = member[gone], offset[gone]
    new = (np.diff(gone) > 1) | (np.diff(member) > 0)
    begins, stops = np.flatnonzero(np.append(len(gone) > 0, new)[: len(gone)]), np.flatnonzero(np.append(new, len(gone) > 0)[: len(gone)])
    of = member[begins]
    spans = [key[of], at[of] + offset[begins], at[of] + offset[stops] + LENGTH]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in spans], schema=_SPANS), pieces.take(pa.array(first))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts without what earlier documents have: ``doc_id, n_bytes, n_removed, n_spans, kept binary``.

    A byte goes if some string of ``LENGTH`` bytes over it also starts in a
    document with a smaller id; all texts are judged as they came in.  ``kept``
    has the remaining UTF-8 bytes, ``n_spans`` counts the removed runs.  Missing
    texts count as empty, and texts shorter than ``LENGTH`` stay whole.  Rows
    with the same id don't affect each other, and rows without an id come last.
    One row comes back per input row; columns besides ``doc_id`` and ``text``
    are ignored.  Equal texts are compared once, known by a 64-bit hash.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("owner"), F.xxhash64("text").alias("key"), "text")
    owners = keyed.groupBy("key").agg(F.min("owner").alias("first_owner"))
    shared = _shared_grams(_grams(keyed)).groupBy("key").agg(F.collect_set("gram").alias("grams"))
    # The texts are shuffled by key once; both joins read the same exchange.
    pieces = _pieces(keyed.join(shared.join(owners, "key"), "key"))
    spans = _covered(pieces).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    return _cut(keyed.join(owners.join(spans, "key", "left"), "key", "left"))


def _grams(keyed: DataFrame) -> DataFrame:
    """``gram, key`` for every segment; a task reads equal texts once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _joined(texts(batches))

    def texts(batches):
        seen: set[int] = set()
        for batch in batches:
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(key)
                grams = np.unique(segments(np.frombuffer((text or "").encode(), np.uint8))[0])
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(np.full(len(grams), key))], schema=_GRAMS)

    return keyed.select("key", "text").mapInArrow(run, "gram long, key long")


def _joined(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of many small batches in batches of bounded size."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += part.nbytes
        if size >= BATCH_BYTES:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


_SPANS = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
_PIECES = pa.schema([("gram", pa.int64()), ("segment", pa.binary()), ("owner", pa.int64()), ("key", pa.int64()), ("at", pa.int64())])
_GRAMS = pa.schema([("gram", pa.int64()), ("key", pa.int64())])


def _shared_grams(grams: DataFrame) -> DataFrame:
    """Rows whose k-gram also occurs in another text; only neighbours are compared, none are held."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_gram, last_key, last_out = np.zeros(0, np.int64), np.zeros(0, np.int64), False
        for batch in batches:
            gram = np.concatenate((last_gram, batch.column(0).to_numpy()))
            key = np.concatenate((last_key, batch.column(1).to_numpy()))
            meets = (gram[1:] == gram[:-1]) & (key[1:] != key[:-1])
            out = np.concatenate((meets, [False])) | np.concatenate(([False], meets))
            # The batch's last row may still meet the next one's first.
            skip = len(last_gram) and last_out
            chosen = out.copy()
            chosen[0] &= not skip
            last_gram, last_key, last_out = gram[-1:], key[-1:], bool(out[-1])
            yield pa.RecordBatch.from_arrays([pa.array(gram[chosen]), pa.array(key[chosen])], schema=_GRAMS)

    return grams.repartition("gram").sortWithinPartitions("gram", "key").mapInArrow(run, "gram long, key long")


def _pieces(texts: DataFrame) -> DataFrame:
    """``gram, segment, owner, key, at``: the segments of every text that others may share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _joined(pieces(batches))

    def pieces(batches):
        seen: set[int] = set()
        for batch in batches:
            shared = batch["grams"]
            for i, (key, text, owner) in enumerate(zip(*(batch[name].to_pylist() for name in ("key", "text", "first_owner")))):
                if key in seen:
                    continue
                seen.add(key)
                raw = (text or "").encode()
                gram, starts, ends = segments(np.frombuffer(raw, np.uint8))
                chosen = np.isin(gram, shared[i].values.to_numpy())
                gram, starts, ends = gram[chosen], starts[chosen], ends[chosen]
                texts = pa.array([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
                same = (pa.array(np.full(len(gram), value)) for value in (owner, key))
                yield pa.RecordBatch.from_arrays([pa.array(gram), texts, *same, pa.array(starts)], schema=_PIECES)

    # The owner isn't needed here, but without it Spark would shuffle the texts once more for this step.
    return texts.select("owner", "key", "text", "grams", "first_owner").mapInArrow(run, "gram long, segment binary, owner long, key long, at long")


def _covered(pieces: DataFrame) -> DataFrame:
    """``key, start, end`` of all bytes that smaller ids have.

    A k-gram's segments stream through one task, smallest ids first.  If there
    are too many for one batch, later ones are compared with the distinct
    segments of earlier ones, so memory grows with their variety only.
    """

    ordered = pieces.repartition("gram").sortWithinPartitions("gram", "owner")
    return ordered.mapInArrow(_covered_spans, "key long, start long, end long")


def _covered_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seek_cycles_rarely()
    held, size, n_known = [], 0, 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < INDEX_BYTES:
            continue
        pieces = _one_batch(held)
        gram = pieces["gram"].to_numpy()
        last = int(np.searchsorted(gram, gram[-1]))
        if last:  # the last k-gram may go on
            yield _compare(pieces.slice(0, last), n_known)[0]
            held, size, n_known = [pieces.slice(last)], pieces.slice(last).nbytes, 0
        else:
            spans, known = _compare(pieces, n_known)
            yield spans
            held, size, n_known = [known], 0, len(known)
    if held:
        yield _compare(_one_batch(held), n_known)[0]


def _one_batch(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _cut(texts: DataFrame) -> DataFrame:
    def start():
        def row(owner, key, text, first_owner, spans):
            raw = (text or "").encode()
            if owner > first_owner:  # an equal text came earlier
                spans = [{"start": 0, "end": len(raw)}] if len(raw) >= LENGTH else []
            kept, at, n_spans = [], 0, 0
            for span in spans or ():
                if span["start"] > at or not n_spans:
                    kept.append(raw[at : span["start"]])
                    n_spans += 1
                at = max(at, span["end"])
            kept = b"".join(kept) + raw[at:]
            return [(None if owner == NO_ID else owner, len(raw), len(raw) - len(kept), n_spans, kept)]

        return row

    long = pa.int64()
    schema = pa.schema([("doc_id", long), ("n_bytes", long), ("n_removed", long), ("n_spans", long), ("kept", pa.binary())])
    return map_rows(texts, ["owner", "key", "text", "first_owner", "spans"],
                    "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", schema, start)
