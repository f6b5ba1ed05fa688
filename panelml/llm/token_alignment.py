"""Alignment of two tokenizers over the texts of a corpus.

Equal texts are tokenised and aligned once. They meet in a shuffle by their whole text, their pair
counts are weighted by how often the text occurs, and the measures are joined back to the ids. Inside
a task, texts are cut where a word is followed by a space. Neither tokenizer has tokens that span
such a place, so a word that occurs many times in a batch is aligned once, too.

Tokens of the two sides are linked if their byte ranges overlap. Byte offsets at which tokens of both
sides end cut a text into groups.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelml.llm.staging import read_documents, staged
from panelml.llm.words import text_slices

#: Pairs whose counts every task may hold at once (about 32 bytes each). More are joined by a shuffle.
BROADCAST_PAIRS = 4_000_000
BATCH_BYTES = 4 << 20

#: How byte-level BPE vocabularies of this kind split a text before merging.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A lone space at the end stays with its word, since piece models encode it as nothing.
_WORD_ENDS = re.compile(r"(?<=\S)(?= (?!\Z))")
_SCHEMA = (
    "key string, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
)


def byte_level_alphabet() -> dict[str, int]:
    """Character to byte, as byte-level BPE vocabularies write them: visible Latin-1 characters stand
    for themselves, and the other bytes follow from code point 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(rest)}


class Aligned(NamedTuple):
    """Alignments of several strings. ``links`` holds A id * 2**32 + B id, in order."""

    whole: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    first_link: np.ndarray  # one more than there are strings
    links: np.ndarray


def read_byte_level(text: str) -> dict[bytes, int]:
    """Token bytes to ids of a byte-level BPE vocabulary in JSON, without its special tokens.

    Merges have to be listed in the order of their ids, as is usual: then a lower id merges first.
    """
    stored = json.loads(text)
    vocabulary, alphabet = stored["model"]["vocab"], byte_level_alphabet()
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in stored["model"]["merges"]]
    if [vocabulary[m] for m in merged] != sorted(vocabulary[m] for m in merged):
        raise ValueError("the vocabulary's merges aren't in the order of their ids")
    special = {t["content"] for t in stored.get("added_tokens", [])}
    return {bytes(alphabet[c] for c in token): k for token, k in vocabulary.items() if token not in special}


class Aligner:
    """A byte-level BPE tokenizer (A, as JSON) and a SentencePiece model (B)."""

    def __init__(self, json_a: str, model_b: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        ranks = read_byte_level(json_a)
        self.a = Encoding("byte-level", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model_b)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.bytes_a[k] = token
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.length_a, self.length_b = (np.array([len(x) for x in side], dtype=np.int64) for side in (self.bytes_a, self.bytes_b))
        self.size = max(len(self.bytes_a), len(self.bytes_b))
        self.written = [f"{k}{mark}" for mark in ",|;" for k in range(self.size)]

    def align(self, strings: list[str]) -> Aligned:
        """Aligns strings that begin with a space; those that B changes get no tokens."""
        ids_a = [self.a.encode_ordinary(s) for s in strings]  # loses no byte
        ids_b = self.b.encode([s[1:] for s in strings], num_threads=1)
        whole = np.ones(len(strings), dtype=bool)
        for k, s in enumerate(strings):
            if b"".join([self.bytes_b[i] for i in ids_b[k]]) != s.encode():
                whole[k], ids_a[k], ids_b[k] = False, [], []
        n_a, n_b = np.array([len(x) for x in ids_a], dtype=np.int64), np.array([len(x) for x in ids_b], dtype=np.int64)
        a, b = np.fromiter(chain(*ids_a), np.int64, n_a.sum()), np.fromiter(chain(*ids_b), np.int64, n_b.sum())
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        # Each stretch between two neighbouring ends lies in one token of either side.
        ends = np.union1d(end_a, end_b)
        links = a[np.searchsorted(end_a, ends)] << 32 | b[np.searchsorted(end_b, ends)]
        both = np.intersect1d(end_a, end_b, assume_unique=True)
        edges = np.concatenate([[0], np.append(0, end_a)[np.cumsum(n_a)]])
        n_groups = np.diff(np.searchsorted(both, edges, side="right"))
        texts = self._write(a, b, np.searchsorted(both, end_a), np.searchsorted(both, end_b))
        cuts = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        groups = ["".join(texts[low:high])[:-1] for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
        return Aligned(whole, n_a, n_b, n_groups, groups, np.searchsorted(ends, edges, side="right"), links)

    def _write(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
        """The ids of all groups in order, each with the mark that follows it."""
        codes = np.empty(len(a) + len(b), dtype=np.int64)
        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        codes[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + last_a * self.size
        codes[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = b + last_b * 2 * self.size
        return [self.written[k] for k in codes.tolist()]


def _ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions first[k], first[k] + 1, ... of each k, one after the other."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def _align_texts(files, keep_groups: bool):
    """(key, copies, text) to the measures of each text, its distinct links and how often each occurs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        aligner = None
        for batch in text_slices(batches, "text", BATCH_BYTES):
            aligner = aligner or Aligner(*files.value)
            numbers: dict[str, int] = {}
            words = [[numbers.setdefault(w, len(numbers)) for w in _WORD_ENDS.split(f" {t}")] for t in batch.column("text").to_pylist()]
            found = aligner.align(list(numbers))
            counts = np.array([len(w) for w in words])
            word, text = np.fromiter(chain(*words), np.int64, counts.sum()), np.repeat(np.arange(len(words)), counts)
            whole = np.bincount(text, ~found.whole[word], len(words)) == 0
            sums = [(np.bincount(text, n[word], len(words)) * whole).astype(np.int64) for n in (found.n_a, found.n_b, found.n_groups)]
            word, text = word[whole[text]], text[whole[text]]
            n_links = np.diff(found.first_link)[word]
            kinds, kind = np.unique(found.links, return_inverse=True)
            held, times = np.unique(
                np.repeat(text, n_links) * max(1, len(kinds)) + kind[_ranges(found.first_link[word], n_links)], return_counts=True
            )
            owner = held // max(1, len(kinds))
            offsets = np.searchsorted(owner, np.arange(len(words) + 1)).astype(np.int32)
            groups = [";".join([found.groups[k] for k in w]) if ok else "" for w, ok in zip(words, whole, strict=True)]
            if not keep_groups:
                groups = [sha256(g.encode()).hexdigest() if g else "" for g in groups]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"), batch.column("copies"), *map(pa.array, sums),
                    pa.array(np.bincount(text, n_links, len(words)).astype(np.int64)), pa.array(groups, pa.string()),
                    pa.ListArray.from_arrays(offsets, kinds[held % max(1, len(kinds))]),
                    pa.ListArray.from_arrays(offsets, times.astype(np.int32)),
                ],
                ["key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
            )

    return run


def count_pairs(aligned: DataFrame) -> DataFrame:
    """(pair, count, best): in how many rows of the corpus A id and B id are linked, and whether no
    other B id has a higher count with that A id."""
    counts = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("count"))
    counts = staged(counts, "pair-counts")
    id_a = F.shiftright("pair", 32)
    highest = counts.groupBy(id_a.alias("a")).agg(F.max("count").alias("highest"))
    return counts.join(highest, id_a == F.col("a")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def align_tokenizers(
    docs: DataFrame, json_a: str, model_b: str, id_column: str = "doc_id", text_column: str = "text", keep_groups: bool = True
) -> DataFrame:
    """Aligns a byte-level BPE tokenizer (``json_a``) with a SentencePiece model (``model_b``).

    The arguments are paths that the Spark driver can read; both encode a space and the text.
    Returns for each row of ``docs``:

    * the id, ``n_a``, ``n_b``, ``n_groups`` and ``n_links``: tokens of both sides, groups and links;
    * ``n_best``: links whose pair of ids is the most frequent of its A id in the corpus, ties included;
    * ``count_sum``: the sum over links of how many rows of the corpus hold their pair;
    * ``groups``: ids by group, as in ``a1,a2|b1;a3|b2,b3``; its SHA-256 if not ``keep_groups``.

    Null and empty texts, and those that a tokenizer changes, have no tokens: 0 and an empty string.
    Rows that repeat an id stay as they are. Other columns are ignored.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((Path(json_a).read_text(encoding="utf-8"), Path(model_b).read_bytes()))
    texts = docs.select(F.col(text_column).alias("text")).where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    keyed = texts.select(F.sha2("text", 256).alias("key"), "copies", "text")
    aligned = staged(keyed.mapInArrow(_align_texts(files, keep_groups), _SCHEMA), "aligned-texts")
    counts = staged(count_pairs(aligned), "pairs")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("key", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    sums = links.join(counts, "pair").groupBy("key").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    measures = aligned.drop("copies", "pairs", "times").join(sums, "key", "left")
    ids = docs.select(F.col(id_column).alias("id"), F.sha2(text_column, 256).alias("key"))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return ids.join(measures, "key", "left").select(
        F.col("id").alias(id_column), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
        F.coalesce("groups", F.lit("")).alias("groups"),
    )


def align_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the 50k byte-level and the 32k piece vocabulary cut every document.

    ``tokenizer_dir`` holds the vocabulary files; by default the environment variable TOKENIZER_DIR
    names it.
    """
    import os

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_documents(spark, data_dir, "doc_id", "text")
    aligned = align_tokenizers(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", keep_groups=False)
    return aligned.withColumnRenamed("groups", "groups_sha256")
