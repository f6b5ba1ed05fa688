"""Similarity self-join of texts on word shingles, through banded MinHash signatures.

1. Texts with the same shingles become one class, stood for by its smallest id.
2. Each class gets MinHash values, dealt out to bands (``trees``) of equal depth. The depth is the
   largest at which pairs at the threshold agree in all values of some band with the wanted recall;
   it follows from the threshold alone. The hash of a band's values is a branch.
3. Texts that share a branch, directly or through others, form a candidate set.
4. In each candidate set, cut into blocks when it is large, all pairs of texts are compared by
   their exact shingle sets. Links are counted where they are found and never listed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelml.llm.components import connected_components
from panelml.llm.staging import read_documents, staged
from panelml.llm.words import mix, powers, shingles, split_words, text_slices

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 40
FULL_DEPTH = 12
RECALL = 0.9999
BLOCK_TEXTS = 256

_SIGNED = ["id", "mark", "mark2", "branches"]


def prefix_depth(trees: int, full_depth: int, threshold: float, recall: float) -> int:
    """The longest prefix at which a pair at ``threshold`` meets in some tree with ``recall``."""
    depth = full_depth
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def _signer(shingle_words: int, trees: int, depth: int):
    """Texts to (id, two fingerprints of the shingles, one branch per tree)."""
    flips = np.random.PCG64(7).random_raw(trees * depth).astype(np.uint32)
    factors = np.random.PCG64(8).random_raw(trees * depth).astype(np.uint32) | np.uint32(1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found, first = shingles(split_words(batch.column("text")), shingle_words)
            full = np.flatnonzero(np.diff(first))
            blank = batch.column("id").filter(pa.array(np.diff(first) == 0))
            if len(blank):
                none = pa.ListArray.from_arrays(np.zeros(len(blank) + 1, dtype=np.int32), pa.array([], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [blank, blank, pa.array(np.zeros(len(blank), dtype=np.int64)), none], _SIGNED
                )
            if not len(full):
                continue
            at = first[full]
            marks = [np.add.reduceat(mix(found + np.uint64(k)), at).view(np.int64) for k in (1, 2)]
            low = found.astype(np.uint32)
            branches = np.empty((len(full), trees), dtype=np.uint64)
            place = powers(0xA24BAED4963EE407, depth + 1)[1:]
            for tree in range(trees):
                branch = np.full(len(full), tree, dtype=np.uint64)
                for k in range(depth):
                    p = tree * depth + k
                    branch += np.minimum.reduceat((low ^ flips[p]) * factors[p], at).astype(np.uint64) * place[k]
                branches[:, tree] = mix(branch)
            lists = pa.ListArray.from_arrays(
                np.arange(0, branches.size + 1, trees, dtype=np.int32), branches.reshape(-1).view(np.int64)
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(full)), *map(pa.array, marks), lists], _SIGNED
            )

    return run


def _shingle_sets(shingle_words: int):
    """(id, text, ...) to the same rows with the distinct shingles of the text as bytes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found, first = shingles(split_words(batch.column("text")), shingle_words)
            sets = [np.unique(found[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            kept = [batch.column(c) for c in ("id", "copies", "candidates", "blocks")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sets, pa.binary())], ["id", "copies", "candidates", "blocks", "shingles"]
            )

    return run


def shared_counts(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each set on the left shares with each set on the right."""
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    a, b = np.concatenate(left), np.concatenate(right)
    row_a = np.repeat(np.arange(len(left)), [len(x) for x in left])
    row_b = np.repeat(np.arange(len(right)), [len(x) for x in right])
    both = np.intersect1d(a, b)
    if not len(both):
        return out
    col_a, col_b = np.searchsorted(both, a), np.searchsorted(both, b)
    held_a, held_b = both[np.minimum(col_a, len(both) - 1)] == a, both[np.minimum(col_b, len(both) - 1)] == b
    row_a, col_a, row_b, col_b = row_a[held_a], col_a[held_a], row_b[held_b], col_b[held_b]
    order_a, order_b = np.argsort(col_a, kind="stable"), np.argsort(col_b, kind="stable")
    row_a, col_a, row_b, col_b = row_a[order_a], col_a[order_a], row_b[order_b], col_b[order_b]
    for low in range(0, len(both), columns):
        width = min(columns, len(both) - low)
        x, y = np.zeros((len(left), width), dtype=np.float32), np.zeros((len(right), width), dtype=np.float32)
        p, q = np.searchsorted(col_a, [low, low + width]), np.searchsorted(col_b, [low, low + width])
        x[row_a[p[0] : p[1]], col_a[p[0] : p[1]] - low] = 1
        y[row_b[q[0] : q[1]], col_b[q[0] : q[1]] - low] = 1
        out += x @ y.T
    return out


def _linker(threshold: float):
    """Links between two blocks of one candidate set, or within one block."""

    def run(table: pa.Table) -> pa.Table:
        ids = np.asarray(table.column("id")).astype(np.int64)
        order = np.argsort(ids)
        ids, copies = ids[order], np.asarray(table.column("copies")).astype(np.int64)[order]
        block = np.asarray(table.column("block")).astype(np.int64)[order]
        packed = table.column("shingles").to_pylist()
        sets = [np.frombuffer(packed[i], dtype=np.uint64) for i in order]
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        counts, roots = np.zeros(len(ids), dtype=np.int64), ids.copy()
        if len(left) and len(right):
            sizes = np.array([len(s) for s in sets], dtype=np.float64)
            shared = shared_counts([sets[i] for i in left], [sets[i] for i in right]).astype(np.float64)
            linked = shared >= threshold * (sizes[left][:, None] + sizes[right][None, :] - shared) - 1e-9
            if low == high:
                np.fill_diagonal(linked, False)
            counts[left] += linked @ copies[right]
            if low != high:
                counts[right] += linked.T @ copies[left]
            changed = True
            while changed:  # the smallest id that links reach
                before = roots.copy()
                reach = np.where(linked, roots[right][None, :], np.iinfo(np.int64).max).min(axis=1)
                roots[left] = np.minimum(roots[left], reach)
                reach = np.where(linked, roots[left][:, None], np.iinfo(np.int64).max).min(axis=0)
                roots[right] = np.minimum(roots[right], reach)
                changed = bool((before != roots).any())
        return pa.table({"id": ids, "root": roots, "links": counts})

    return run


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    trees: int = TREES,
    recall: float = RECALL,
) -> DataFrame:
    """Classes of texts that are linked by a Jaccard similarity of at least ``threshold``.

    Returns one row per row of ``docs``: the id, ``class_id`` (the smallest id that it is linked
    to, directly or through others; its own without links), ``n_links`` (other rows that it is
    directly linked to, copies included) and ``n_copies`` (rows with the same shingles, itself
    included). Ids are whole numbers; rows with a null id are left out.

    A text of fewer than ``shingle_words`` words is one shingle, so it links to equal texts only.
    Texts that are null, empty or blank have no shingles and no links. Rows that repeat an id and
    a text count as copies. Other columns are ignored. An empty table gives an empty result.
    """
    depth = prefix_depth(trees, FULL_DEPTH, threshold, recall)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    signed = staged(
        docs.mapInArrow(_signer(shingle_words, trees, depth), "id long, mark long, mark2 long, branches array<long>"),
        "signatures",
    )
    classes = staged(
        signed.groupBy("mark", "mark2").agg(
            F.min("id").alias("copy_of"), F.count("*").alias("copies"), F.first("branches").alias("branches")
        ),
        "classes",
    )

    placed = classes.select("copy_of", F.explode("branches").alias("branch"))
    shared = placed.groupBy("branch").agg(F.min("copy_of").alias("b"), F.max("copy_of").alias("last")).where("b < last")
    candidates = connected_components(placed.join(shared, "branch").select(F.col("copy_of").alias("a"), "b"))
    candidates = staged(candidates, "candidates")
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    members = (
        candidates.join(sizes, "component")
        .join(classes.select(F.col("copy_of").alias("node"), "copies"), "node")
        .select(F.col("node").alias("id"), "copies", F.col("component").alias("candidates"), "blocks")
    )
    sets = docs.join(members, "id").dropDuplicates(["id"]).mapInArrow(
        _shingle_sets(shingle_words), "id long, copies long, candidates long, blocks int, shingles binary"
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = (
        sets.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select("id", "copies", "shingles", "candidates", "block", "low", "high")
    )
    found = staged(
        pairs.groupBy("candidates", "low", "high").applyInArrow(_linker(threshold), "id long, root long, links long"),
        "found",
    )
    grouped = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = links.join(grouped.withColumnRenamed("node", "id"), "id", "left")

    copies = F.when(F.size("branches") > 0, F.col("copies")).otherwise(1)
    by_class = classes.join(linked, classes.copy_of == linked.id, "left").select(
        "mark",
        "mark2",
        F.coalesce("component", "copy_of").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + copies - 1).alias("n_links"),
        copies.alias("n_copies"),
    )
    return signed.select(F.col("id").alias(id_column), "mark", "mark2").join(by_class, ["mark", "mark2"]).drop("mark", "mark2")


def keep_one_of_each_class(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each class of near duplicates, all columns kept.

    Repeated rows leave one row. Rows with a null id can't be named in a class, so all stay.
    """
    found = near_duplicates(docs, id_column, text_column)
    first = found.where(F.col("class_id") == F.col(id_column)).select(F.col("class_id").alias(id_column))
    kept = docs.join(first, docs[id_column] == first[id_column], "left_semi").dropDuplicates([id_column])
    return kept.unionByName(docs.where(F.col(id_column).isNull()))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classes and link counts of all documents: doc_id, class_id, n_links, n_copies."""
    return near_duplicates(read_documents(spark, data_dir, "doc_id", "text"))
