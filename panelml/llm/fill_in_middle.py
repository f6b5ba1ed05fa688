"""Texts rearranged for fill-in-the-middle training.

A text is cut at two token boundaries into prefix, middle and suffix, and the middle moves to the end.
Tokens are runs of ASCII letters and single other characters.

To find the n-th token without counting every text anew, a rolling hash cuts texts into chunks. As the
cuts depend on nearby bytes alone, passages that texts share give the same chunks. A cache keeps a
summary of each chunk: its tokens and characters, and whether it begins or ends inside a run of
letters, which is what counts need where two chunks meet. Summaries are looked up by the chunk's whole
content. Only the chunk that holds a cut is read again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelml.llm.staging import read_documents
from panelml.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

CHUNK_BITS = 9
LEAST_CHUNK = 64
CACHE_BYTES = 32 << 20

_WINDOW = 16
_BLOCK = 1 << 20
_GEAR = (np.random.PCG64(31).random_raw(256) >> np.uint64(32)).astype(np.uint32)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _goes_on(data: np.ndarray) -> np.ndarray:
    """Bytes that continue a UTF-8 character."""
    return data & 0xC0 == 0x80


def chunk_ends(data: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Where chunks end: at the ends of texts, and where the hash of the last bytes has only zeros on top."""
    marks = []
    for low in range(0, len(data), _BLOCK):
        back = min(low, _WINDOW - 1)
        hashes = _GEAR[data[low - back : low + _BLOCK]]
        for step in (1, 2, 4, 8):
            hashes[step:] = hashes[step:] + (hashes[:-step] << np.uint32(step))
        marks.append(np.flatnonzero(hashes[back:] >> np.uint32(32 - CHUNK_BITS) == 0) + low + 1)
    found = np.concatenate(marks) if marks else np.zeros(0, dtype=np.int64)
    found = found[found < len(data)]
    found = found[~_goes_on(data[found])]
    kept, last, at = [], 0, 0
    found = found.tolist()
    for end in text_ends.tolist():
        while at < len(found) and found[at] < end:
            if found[at] - last >= LEAST_CHUNK:
                last = found[at]
                kept.append(last)
            at += 1
        if end > last:
            kept.append(end)
            last = end
    return np.array(kept, dtype=np.int64)


class Summary(NamedTuple):
    tokens: int
    characters: int
    begins_in_letters: bool
    ends_in_letters: bool


class ChunkCache:
    """Summaries by chunk content. It is emptied when full, which costs time but changes no result."""

    def __init__(self, most_bytes: int = CACHE_BYTES):
        self.most_bytes, self.held_bytes = most_bytes, 0
        self.known: dict[bytes, Summary] = {}

    def summaries(self, chunks: list[bytes]) -> list[Summary]:
        new = list(dict.fromkeys(c for c in chunks if c not in self.known))
        if self.held_bytes + sum(map(len, new)) > self.most_bytes:
            self.known, self.held_bytes, new = {}, 0, list(dict.fromkeys(chunks))
        if new:
            self.known.update(zip(new, summarise(new), strict=True))
            self.held_bytes += sum(map(len, new))
        return [self.known[c] for c in chunks]


def summarise(chunks: list[bytes]) -> list[Summary]:
    data = np.frombuffer(b"".join(chunks), dtype=np.uint8)
    ends = np.cumsum([len(c) for c in chunks])
    first = np.concatenate([[0], ends[:-1]])
    starts = token_starts(data, first)
    letters = _LETTER[data]
    columns = (
        np.add.reduceat(starts, first, dtype=np.int64), np.add.reduceat(~_goes_on(data), first, dtype=np.int64),
        letters[first], letters[ends - 1],
    )
    return [Summary(*row) for row in zip(*(c.tolist() for c in columns), strict=True)]


def token_starts(data: np.ndarray, first: np.ndarray | int = 0) -> np.ndarray:
    """Which bytes begin a token, for texts that begin at ``first``."""
    letters = _LETTER[data]
    inside = np.zeros(len(data), dtype=bool)
    inside[1:] = letters[1:] & letters[:-1]
    inside[first] = False
    return ~inside & ~_goes_on(data)


class CountedText:
    """A text as chunks, with the tokens and characters before each of them."""

    def __init__(self, chunks: list[bytes], summaries: list[Summary]):
        self.chunks = chunks
        before = np.array([False, *[s.ends_in_letters for s in summaries[:-1]]])
        self.joined = before & np.array([s.begins_in_letters for s in summaries])
        starts = np.array([s.tokens for s in summaries]) - self.joined
        self.tokens = np.concatenate([[0], np.cumsum(starts)])
        self.characters = np.concatenate([[0], np.cumsum([s.characters for s in summaries])])
        self.bytes = np.concatenate([[0], np.cumsum([len(c) for c in chunks])])

    def place(self, tokens: int) -> tuple[int, int]:
        """Bytes and characters before the token with this number, counted from 0."""
        if tokens >= self.tokens[-1]:
            return int(self.bytes[-1]), int(self.characters[-1])
        k = int(np.searchsorted(self.tokens, tokens, side="right")) - 1
        data = np.frombuffer(self.chunks[k], dtype=np.uint8)
        at = int(np.flatnonzero(token_starts(data))[tokens - self.tokens[k] + self.joined[k]])
        return int(self.bytes[k]) + at, int(self.characters[k] + np.count_nonzero(~_goes_on(data[:at])))


def _rearrange(text: bytes, counted: CountedText | None, draws: tuple[int, int, int, int]):
    """(tokens, form, characters of prefix and middle, new text)."""
    n = int(counted.tokens[-1]) if counted else 0
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not counted or any(m in text for m in marks) or draws[2] % 100 >= 100 - PLAIN_PERCENT:
        return n, "plain", None, None, text
    (a, chars_a), (b, chars_b) = (counted.place(k) for k in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix, middle, suffix = marks[0] + text[:a], marks[2] + text[a:b], marks[1] + text[b:]
    if draws[3] % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", chars_a, chars_b - chars_a, suffix + prefix + middle
    return n, "psm", chars_a, chars_b - chars_a, prefix + suffix + middle


def _rearrange_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = ChunkCache()
    for batch in text_slices(batches, "text"):
        texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
        data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
        cuts = chunk_ends(np.frombuffer(data, dtype=np.uint8), ends)
        chunks = [data[low:high] for low, high in zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True)] if len(cuts) else []
        summaries = cache.summaries(chunks)
        last = np.searchsorted(cuts, ends, side="right").tolist()
        rows = []
        for k, (text, draws) in enumerate(zip(texts, batch.column("draws").to_pylist(), strict=True)):
            part = slice(last[k - 1] if k else 0, last[k])
            rows.append(_rearrange(text, CountedText(chunks[part], summaries[part]) if text else None, draws))
        n, form, prefix, middle, out = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                pa.array(out, pa.binary()).cast(pa.string()),
            ],
            ["id", "n", "form", "prefix_chars", "middle_chars", "text"],
        )


def restore(text: Column, form: Column) -> Column:
    """The original of a rearranged text."""
    parts = F.split(text, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text)
    )


def rearrange_for_infilling(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1) -> DataFrame:
    """Moves a random middle part of most texts to their end.

    Returns for each row the id, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``text``. Form ``psm`` is ``<P>``prefix``<S>``suffix``<M>``middle, and ``spm`` is
    ``<S>``suffix``<P>``prefix``<M>``middle. A tenth of the texts, empty ones and those that hold one of the
    marks stay ``plain``: as they are, with null lengths. A null text counts as empty.

    All draws come from the SHA-256 of ``seed`` and the id, so reruns agree, and rows that repeat an id
    are cut by the same draws. A null id draws like an empty one. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), draws.alias("draws"))
    out = rows.mapInArrow(_rearrange_texts, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, text string")
    return out.withColumnRenamed("id", id_column)


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged: lengths of its parts, and digests of the new and of the restored text."""
    out = rearrange_for_infilling(read_documents(spark, data_dir, "doc_id", "text"))
    return out.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )
