"""Removing passages that repeat earlier text, through recompression.

Recompression rewrites a sequence of words in rounds. Each round first names runs of one symbol,
then names pairs of a left and a right symbol, where a coin that depends on the symbol alone
makes it left or right. Names are hashes of what they stand for, so every task gives equal text
equal names, and only symbols at the edges of a repeat can differ.

A passage is found by its windows. Each window is keyed by the longest symbol whose name depends
on nothing outside the window. Equal windows have equal keys, so one round of shuffling by key
brings them together, where 64-bit hashes of the windows confirm them. Neighbouring windows
mostly share their key and travel as one packed run. Windows that repeat within a task are
settled there, so a passage that very many documents hold is sent once per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelml.llm.staging import read_documents
from panelml.llm.words import mix, powers, split_words, text_slices

WINDOW_WORDS = 20
ROUNDS = 3
BUCKET_BYTES = 8 << 20

_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LENGTH_BITS = 24
_NONE = np.uint64(2**64 - 1)


class Symbols:
    """A rewritten sequence: names, lengths in words, and the words that each name depends on."""

    def __init__(self, words: np.ndarray):
        self.names, self.lengths = words, np.ones(len(words), dtype=np.int64)
        self.low = np.arange(len(words))
        self.high = self.low + 1

    def _around(self, outside: int) -> tuple[np.ndarray, np.ndarray]:
        """What the symbols before and after each one depend on; at an end, on words outside."""
        return np.concatenate([[-1], self.low[:-1]]), np.concatenate([self.high[1:], [outside]])

    def name_runs(self, outside: int) -> None:
        starts = np.flatnonzero(np.concatenate([[True], self.names[1:] != self.names[:-1]]))
        ends = np.concatenate([starts[1:], [len(self.names)]])
        before, after = self._around(outside)
        n = (ends - starts).astype(np.uint64)
        name = self.names[starts]
        self.names = np.where(n > 1, mix(name + n * np.uint64(_BASE)), name)
        self.lengths = np.add.reduceat(self.lengths, starts)
        self.low, self.high = before[starts], after[ends - 1]

    def name_pairs(self, salt: int, outside: int) -> None:
        right = (mix(self.names + np.uint64(salt)) & np.uint64(1)).astype(bool)
        joined = np.zeros(len(right), dtype=bool)
        joined[:-1] = ~right[:-1] & right[1:]
        second = np.concatenate([[False], joined[:-1]])
        before, after = self._around(outside)
        low = np.where(right & ~second, before, self.low)
        high = np.where(~right | joined, after, self.high)
        nexts = np.concatenate([self.names[1:], [0]]).astype(np.uint64)
        names = np.where(joined, mix(self.names * np.uint64(3) + mix(nexts)), self.names)
        lengths = self.lengths + np.where(joined, np.concatenate([self.lengths[1:], [0]]), 0)
        first = ~second
        self.names, self.lengths, self.low, self.high = names[first], lengths[first], low[first], high[first]


def window_keys(words: np.ndarray, size: int, rounds: int = ROUNDS) -> np.ndarray:
    """For each window of ``size`` words, the longest symbol that the window alone determines."""
    n = len(words) - size + 1
    levels = [Symbols(words)]
    for k in range(rounds):
        level = Symbols(words)
        level.__dict__.update(levels[-1].__dict__)
        level.name_runs(len(words) + 1)
        level.name_pairs(k + 1, len(words) + 1)
        levels.append(level)
    keys = np.full(n, _NONE)
    open_windows = np.arange(n)
    for level in reversed(levels):
        rank = np.uint64(63) - np.minimum(level.lengths, 63).astype(np.uint64)
        ranked = np.append((rank << np.uint64(58)) | (level.names >> np.uint64(6)), _NONE)
        begun = np.cumsum(np.bincount(level.low + 1, minlength=len(words) + 2))  # with low < i
        ended = np.cumsum(np.bincount(level.high, minlength=len(words) + 2))  # with high <= i
        first, last = begun[open_windows], ended[open_windows + size]
        best = np.full(len(open_windows), _NONE)
        for k in range(int((last - first).max(initial=0))):
            at = first + k
            best = np.minimum(best, np.where(at < last, ranked[np.minimum(at, len(ranked) - 1)], _NONE))
        keys[open_windows] = best
        open_windows = open_windows[best == _NONE]
        if not len(open_windows):
            break
    return keys


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers(_BASE, len(words)), out=sums[1:])
    n = len(words) - size + 1
    return mix((sums[size:] - sums[:n]) * powers(_BASE_INVERSE, n))


def _ranges(ids: np.ndarray, starts: np.ndarray, cut: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins neighbouring window starts of a text: where each run begins, and its id and length."""
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1)
    if cut is not None:
        new[1:] |= cut[1:] != cut[:-1]
    at = np.flatnonzero(new)
    return at, ids[at], np.diff(np.append(at, len(ids)))


def _packed_ranges(ids: np.ndarray, starts: np.ndarray) -> bytes:
    at, own, n = _ranges(ids, starts)
    return np.stack([own, (starts[at] << _LENGTH_BITS) | n]).tobytes()


def _pack_windows(size: int, buckets: int):
    """(id, text) to runs of windows by bucket, and the repeats that are already known."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, batch in enumerate(text_slices(batches, "text", 4 << 20)):
            ids = np.asarray(batch.column("id"))
            if (ids[1:] < ids[:-1]).any():
                order = np.argsort(ids, kind="stable")
                batch, ids = batch.take(pa.array(order)), ids[order]
            words = split_words(batch.column("text"))
            if len(words.hashes) < size:
                continue
            counts = words.counts()
            place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], counts)
            whole = np.flatnonzero(place + size <= np.repeat(counts, counts))
            if not len(whole):
                continue
            owner, start = np.repeat(ids, counts)[whole], place[whole]
            hashes = window_hashes(words.hashes, size)[whole]
            _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            earliest = first[which]
            later = (owner != owner[earliest]) | (start != start[earliest])
            known = _packed_ranges(owner[later], start[later])
            keys = window_keys(words.hashes, size)[whole]
            first = np.sort(first)
            bucket = (mix(keys[first]) % np.uint64(buckets)).astype(np.int32)
            at, own, n = _ranges(owner[first], start[first], keys[first])
            order = np.argsort(bucket[at], kind="stable")
            run_bucket = bucket[at][order]
            packed = first[np.argsort(bucket, kind="stable")]
            sent, cuts = np.unique(run_bucket, return_index=True)
            window_cuts = np.concatenate([[0], np.cumsum(n[order])])[np.append(cuts, len(order))]
            cuts = np.append(cuts, len(order))
            head = [own[order], start[first][at][order].astype(np.int32), n[order].astype(np.int32)]
            rows = [
                (int(b), *(x[p:q].tobytes() for x in head), hashes[packed[u:v]].tobytes(), b"")
                for b, p, q, u, v in zip(sent, cuts[:-1], cuts[1:], window_cuts[:-1], window_cuts[1:], strict=True)
            ]
            rows.append((turn % buckets, b"", b"", b"", b"", known))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], _PACKED)

    return run


_PACKED = ["bucket", "ids", "starts", "counts", "hashes", "known"]


def _find_repeats(table: pa.Table) -> pa.Table:
    """The windows of one bucket that also start earlier, as ranges by id."""
    ids, starts, counts, hashes, known = _unpack(table)
    order = np.lexsort((starts, ids))
    at = (np.cumsum(counts) - counts)[order]
    counts = counts[order]
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    owner, start = np.repeat(ids[order], counts), np.repeat(starts[order], counts) + inside
    hashes = hashes[np.repeat(at, counts) + inside]
    by_hash = np.argsort(hashes, kind="stable")
    same = hashes[by_hash[1:]] == hashes[by_hash[:-1]]
    group = np.concatenate([[0], np.cumsum(~same)]) if len(hashes) else np.zeros(0, dtype=np.int64)
    earliest = by_hash[np.searchsorted(group, group)]
    later = np.sort(by_hash[(owner[by_hash] != owner[earliest]) | (start[by_hash] != start[earliest])])
    found = np.frombuffer(_packed_ranges(owner[later], start[later].astype(np.int64)), dtype=np.int64)
    ranges = np.concatenate([found.reshape(2, -1), *known], axis=1)
    return pa.table({"id": ranges[0], "range": ranges[1]})


def _unpack(table: pa.Table):
    kinds = {"ids": np.int64, "starts": np.int32, "counts": np.int32, "hashes": np.uint64}
    parts = [np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=t) for c, t in kinds.items()]
    known = [np.frombuffer(x, dtype=np.int64).reshape(2, -1) for x in table.column("known").to_pylist() if x]
    return *parts, known


def _remove(size: int):
    """(id, text, ranges) to the words that are left."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            counts, removed, texts = [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                words = (text or "").encode().split()
                counts.append(len(words))
                if ranges:
                    found = np.sort(np.array(ranges, dtype=np.int64))
                    starts = found >> _LENGTH_BITS
                    ends = starts + (found & ((1 << _LENGTH_BITS) - 1)) + size - 1
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edges, np.minimum(starts, len(words)), 1)
                    np.subtract.at(edges, np.minimum(ends, len(words)), 1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_text"],
            )

    return run


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Removes every word covered by a run of ``window_words`` words that also starts earlier.

    Earlier means in a row with a smaller id, or before in the same text. Runs are judged on the
    texts as given. Returns the id, ``n_words``, ``n_removed`` and ``kept_text`` (the words that
    are left, joined by one space) of each row of ``docs`` with an id.

    A text that is null, blank or shorter than the window loses nothing. Rows that repeat an id and
    a text are one text: they lose the same words. Ids should name one text; rows with the same id and
    different texts lose the words at all places found in any of them. Other columns are ignored. An empty table gives
    an empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(size / BUCKET_BYTES))
    packed = docs.mapInArrow(
        _pack_windows(window_words, buckets),
        "bucket long, ids binary, starts binary, counts binary, hashes binary, known binary",
    )
    repeats = packed.groupBy("bucket").applyInArrow(_find_repeats, "id long, range long")
    ranges = repeats.groupBy("id").agg(F.collect_list("range").alias("ranges"))
    return (
        docs.join(ranges, "id", "left")
        .mapInArrow(_remove(window_words), "id long, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("id", id_column)
    )


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document: doc_id, n_words, n_removed and the SHA-256 of the kept text."""
    kept = remove_repeated_passages(read_documents(spark, data_dir, "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
