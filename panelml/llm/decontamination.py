"""Finding benchmark items in documents, whole or slightly changed.

Each item is compared with windows of its own length. Windows that hold at least one shingle of
an item get a SimHash fingerprint. Fingerprints are split into one block more than the search
radius, so any fingerprint within the radius agrees with the item's in a whole block. Windows
that pass are compared with the item by exact weighted Jaccard similarity of their shingles.

Benchmark items are read in slices of a bounded size, each compared with all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelml.llm.staging import read_documents
from panelml.llm.words import Words, shingles, split_words, text_slices

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
SLICE_BYTES = 16 << 20

MATCHES = "doc_id long, item_id long, similarity double, first_word long, n_words long"


def search_radius(threshold: float, recall: float) -> int:
    """The Hamming distance that 64-bit fingerprints of similar texts keep within."""
    p = math.acos(2 * threshold / (1 + threshold)) / math.pi
    radius, reached = 0, (1 - p) ** 64
    while reached < recall:
        radius += 1
        reached += math.comb(64, radius) * p**radius * (1 - p) ** (64 - radius)
    return radius


def _weighted_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles, each text's first one, and weights: how many different words each has."""
    found, first = shingles(words, size)
    counts = np.diff(first)
    at = np.arange(len(found)) - np.repeat(first[:-1] - words.first[:-1], counts)
    length = np.repeat(np.minimum(words.counts(), size), counts)
    weights = np.zeros(len(found), dtype=np.int32)
    for k in range(size):
        here = length > k
        new = here.copy()
        word = words.hashes[np.where(here, at + k, 0)]
        for j in range(k):
            new &= word != words.hashes[at + j]
        weights += new
    return found, first, weights


def fingerprints(found: np.ndarray, weights: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of ``length`` shingles from each start."""
    bits = ((found[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(np.int32) * 2 - 1
    sums = np.zeros((len(found) + 1, 64), dtype=np.int32)
    np.cumsum(bits * weights[:, None], axis=0, out=sums[1:])
    over = sums[np.minimum(starts + length, len(found))] - sums[starts] > 0
    return np.packbits(over, axis=1, bitorder="little").view(np.uint64)[:, 0]


def within_radius(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints that differ in ``radius`` bits at most."""
    edges = np.linspace(0, 64, radius + 2).astype(int)
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges[:-1], edges[1:], strict=True)]
    apart = left[:, None] ^ right[None, :]
    agree = np.zeros(apart.shape, dtype=bool)
    for block in blocks:
        agree |= (apart & np.uint64(block)) == 0
    rows, columns = np.nonzero(agree)
    near = np.bitwise_count(apart[rows, columns]) <= radius
    return rows[near], columns[near]


class ItemIndex:
    """Benchmark items by shingle and by fingerprint."""

    def __init__(self, ids: list[int], texts: list[str], size: int, threshold: float, recall: float):
        words = split_words(pa.array(texts, pa.string()))
        found, first, weights = _weighted_shingles(words, size)
        self.size, self.threshold, self.radius = size, threshold, search_radius(threshold, recall)
        self.ids, self.lengths, self.words = np.array(ids), np.diff(first), words.counts()
        self.sets, self.weights, marks = [], [], []
        for a, b in zip(first[:-1], first[1:], strict=True):
            values, at = np.unique(found[a:b], return_index=True)
            self.sets.append(values)
            self.weights.append(weights[a:b][at])
            marks.append(fingerprints(found[a:b], weights[a:b], np.zeros(1, dtype=np.int64), b - a)[0])
        self.marks = np.array(marks, dtype=np.uint64)
        item = np.repeat(np.arange(len(ids)), self.lengths)
        order = np.argsort(found, kind="stable")
        self.keys, self.item_of_key = found[order], item[order]
        bits = max(16, min(26, int(len(found) * 64).bit_length()))
        self.gate = np.zeros(1 << bits, dtype=bool)
        self.gate[found & np.uint64((1 << bits) - 1)] = True

    def find(self, texts: pa.Array) -> list[tuple[int, int, float, int, int]]:
        """(text, item, similarity, first word, words) of the best window of each pair."""
        if not len(self.keys):
            return []
        words = split_words(texts)
        found, first = shingles(words, self.size)
        hits = np.flatnonzero(self.gate[found & np.uint64(len(self.gate) - 1)])
        at = np.searchsorted(self.keys, found[hits])
        hits = hits[self.keys[np.minimum(at, len(self.keys) - 1)] == found[hits]]
        if not len(hits):
            return []
        text = np.searchsorted(first, hits, side="right") - 1
        cuts = np.flatnonzero((np.diff(text) > 0) | (np.diff(hits) > self.lengths.max())) + 1
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for near in np.split(np.arange(len(hits)), cuts):
            k = int(text[near[0]])
            for item, similarity, start, length in self._windows(found, first[k], first[k + 1], hits[near], words, k):
                if similarity > best.get((k, item), (0.0, 0, 0))[0]:
                    best[k, item] = (similarity, start, length)
        return [(k, item, *window) for (k, item), window in sorted(best.items())]

    def _windows(self, found, low, high, hits, words, k):
        """Matches whose windows touch ``hits``, in the text with shingles ``low`` to ``high``."""
        longest = int(self.lengths.max())
        a, b = max(low, hits[0] - longest + 1), min(high, hits[-1] + longest)
        first_word = words.first[k] + a - low
        last_word = words.first[k + 1] if b == high else first_word + b - a + self.size - 1
        part = Words(words.hashes[first_word:last_word], None, None, np.array([0, last_word - first_word]), None)
        shingle, _, weights = _weighted_shingles(part, self.size)
        left, right = (np.searchsorted(self.keys, shingle[hits - a], side=side) for side in ("left", "right"))
        items = np.unique(np.concatenate([self.item_of_key[x:y] for x, y in zip(left, right, strict=True)]))
        for length in np.unique(self.lengths[items]):
            same = items[self.lengths[items] == length]
            last = max(0, b - a - length)
            near = np.zeros(last + 1, dtype=np.int32)
            np.add.at(near, np.clip(hits - a - length + 1, 0, last), 1)
            starts = np.clip(hits - a, 0, last) + 1
            np.subtract.at(near, starts[starts <= last], 1)
            starts = np.flatnonzero(np.cumsum(near) > 0)
            marks = fingerprints(shingle, weights, starts, int(length))
            for row, column in zip(*within_radius(marks, self.marks[same], self.radius), strict=True):
                item, start = int(same[column]), int(starts[row])
                similarity = self._similarity(shingle[start : start + length], weights[start : start + length], item)
                if similarity >= self.threshold:
                    n = min(int(self.words[item]), int(words.counts()[k]))
                    yield item, similarity, int(a - low) + start, n

    def _similarity(self, shingle: np.ndarray, weights: np.ndarray, item: int) -> float:
        values, at = np.unique(shingle, return_index=True)
        own = weights[at]
        shared = int(own[np.isin(values, self.sets[item], assume_unique=True)].sum())
        return shared / (int(own.sum()) + int(self.weights[item].sum()) - shared)


def _indexes(items: DataFrame, id_column: str, text_column: str, options: dict) -> list[ItemIndex]:
    """One index per slice of items; a slice holds about ``SLICE_BYTES`` of text."""
    items = items.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = math.ceil(size / SLICE_BYTES)
    out = []
    for k in range(slices):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(slices)) == k).orderBy("id", "text").collect()
        if rows:
            out.append(ItemIndex([r.id if r.id is not None else -1 for r in rows], [r.text for r in rows], **options))
    return out


def _reporter(index: ItemIndex):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            if found := index.find(batch.column("text")):
                text, item, similarity, first, n = map(np.array, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text)), *map(pa.array, (index.ids[item], similarity, first, n))],
                    ["doc_id", "item_id", "similarity", "first_word", "n_words"],
                )

    return run


def _cleaner(index: ItemIndex, text_column: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            keep = np.ones(len(batch), dtype=bool)
            keep[[k for k, *_ in index.find(batch.column(text_column))]] = False
            yield batch.filter(pa.array(keep))

    return run


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """Each document and benchmark item (columns ``item_id``, ``text``) that it contains.

    Returns doc_id, item_id, similarity, first_word and n_words (the window, counted in words from
    0) of the best window; the first one where several are equal. Null, empty and blank texts on
    either side match nothing. An item of fewer than ``shingle_words`` words matches only a text
    that has just these words. A repeated row is reported as often as it occurs. Other columns are
    ignored. Without documents or items the result is empty.
    """
    options = {"size": shingle_words, "threshold": threshold, "recall": recall}
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    found = [docs.mapInArrow(_reporter(index), MATCHES) for index in _indexes(items, "item_id", "text", options)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], MATCHES)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    options = {"size": SHINGLE_WORDS, "threshold": THRESHOLD, "recall": RECALL}
    for index in _indexes(items, "item_id", "text", options):
        docs = docs.mapInArrow(_cleaner(index, text_column), docs.schema)
    return docs


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that contain an item of the benchmark table, with the items."""
    return find_benchmark_items(read_documents(spark, data_dir, "doc_id", "text"), read_benchmark(spark, data_dir))
