"""Token alignment, infilling and neighbour search against plain versions, on made-up texts and vectors."""

import hashlib
import math
import os
import random
import re
import sys
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
import corpus

from panelml.llm.fill_in_middle import ChunkCache, chunk_ends, rearrange_for_infilling, restore, summarise
from panelml.llm.nearest_neighbours import nearest_neighbours
from panelml.llm.token_alignment import align_tokenizers, byte_level_alphabet

ODD_TEXTS = [
    "  two  spaces\n\n\ttabs \r\n end  ", "naïve café 中文字 \U0001f600 ﬁ é́", "a ▁ piece mark", "<s> <|endoftext|> </s> <0x41>", "\0null\0", " no break \x1c x",
    "don't we'll " * 3, "<P> inside", "<", "<S", "x", " ", "\n",
]


def odd_rows():
    rows = corpus.rows()
    return rows + [(1000 + k, t, None, None, None, None, None, None) for k, t in enumerate(ODD_TEXTS)] + [(None, "no id", *[None] * 6)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), corpus.SCHEMA)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_alignment_matches_loops_over_whole_texts(docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    alphabet = byte_level_alphabet()

    def spans(pieces):
        out, at = [], 0
        for k, raw in pieces:
            out.append((k, at, at + len(raw)))
            at += len(raw)
        return out, b"".join(raw for _, raw in pieces)

    def plain(text):
        if not text:
            return [], [], []
        ids = a.encode(f" {text}", add_special_tokens=False).ids
        left, bytes_a = spans([(k, bytes(alphabet[c] for c in a.id_to_token(k))) for k in ids])
        right, bytes_b = spans([(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text)])
        if not bytes_a == bytes_b == f" {text}".encode():
            return [], [], []
        links = [(i, j) for i, s, e in left for j, t, f in right if s < f and t < e]
        groups, low = [], 0
        for end in sorted({e for *_, e in left} & {e for *_, e in right}):
            groups.append("|".join(",".join(str(k) for k, s, e in side if low <= s and e <= end) for side in (left, right)))
            low = end
        return left, right, (links, groups)

    rows = [r for r in odd_rows() if len(r[1] or "") < 20_000]
    known = {t: plain(t) for t in {r[1] for r in rows}}
    counts = Counter(pair for r in rows if known[r[1]][0] for pair in set(known[r[1]][2][0]))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    found = defaultdict(list)
    for r in align_tokenizers(docs.where("text is null or length(text) < 20000"), *paths).collect():
        found[r.doc_id].append(r)
    assert sum(map(len, found.values())) == len(rows)
    for own, text, *_ in rows:
        left, right, rest = known[text]
        links, groups = rest or ([], [])
        wanted = (len(left), len(right), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        for r in found[own]:
            assert tuple(r)[1:-1] == wanted[:-1], own
            assert r.groups == wanted[-1], own


def test_alignment_of_no_rows(docs):
    if folder := os.environ.get("TOKENIZER_DIR"):
        assert align_tokenizers(docs.where("false"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0


def test_infilling_matches_a_scan_and_can_be_undone(docs):
    rows = odd_rows()
    out = rearrange_for_infilling(docs).withColumn("back", restore(F.col("text"), F.col("form"))).collect()
    found = defaultdict(list)
    for r in out:
        found[r.doc_id].append(r)
    assert len(out) == len(rows)
    forms = Counter()
    for own, text, *_ in rows:
        text = text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if own is None else own}".encode()).hexdigest()
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            wanted = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            wanted = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            wanted = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        forms[wanted[0]] += 1
        assert any(tuple(r)[1:] == (len(units), *wanted, text) for r in found[own]), own
    assert len(forms) == 3
    assert rearrange_for_infilling(docs.where("false")).count() == 0


def test_shared_passages_give_shared_chunks():
    import numpy as np

    passage = corpus.words(1, 2000)
    texts = [f"{corpus.words(k, 50)} {passage}".encode() for k in (2, 3)]
    chunks = []
    for text in texts:
        cuts = [0, *chunk_ends(np.frombuffer(text, dtype=np.uint8), np.array([len(text)])).tolist()]
        chunks.append([text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        assert b"".join(chunks[-1]) == text
    shared = sum(len(c) for c in set(chunks[0]) & set(chunks[1]))
    assert shared > 0.8 * len(passage)
    small = ChunkCache(most_bytes=1000)
    for part in (*chunks, *chunks):
        assert small.summaries(part) == summarise(part)


def cosine(a, b):
    return sum(x * y for x, y in zip(a, b, strict=True)) / math.sqrt(sum(x * x for x in a)) / math.sqrt(sum(x * x for x in b))


def clusters(n, spread, size=12, seed=5):
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(20)]
    return [(k, [c + draw.gauss(0, spread) for c in centres[k % 20]]) for k in range(n)]


def nearest(rows, count):
    out = {}
    for q, a in rows:
        if q % 10 == 0:
            out[q] = sorted((-round(cosine(a, b), 12), i) for i, b in rows if i != q)[:count]
    return out


def test_factor_one_finds_the_exact_neighbours_and_others_most(spark):
    rows = clusters(900, 0.3)
    rows += [(900 + k, rows[10][1]) for k in range(40)]  # many equal vectors: ties go to the smaller id
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, id string")
    wanted = nearest(rows, 5)
    for factor, shard, least in ((1.0, 400, 1.0), (1.0, 5000, 1.0), (2.0, 5000, 0.9)):
        found = defaultdict(list)
        for r in nearest_neighbours(df, F.col("vec_id") % 10 == 0, relaxation=factor, shard_vectors=shard, block_queries=50).orderBy("query_id", "rank").collect():
            found[r.query_id].append((-round(r.score, 12), r.id))
            assert r.rank == len(found[r.query_id])
        assert found.keys() == wanted.keys()
        share = sum(len(set(found[q]) & set(wanted[q])) for q in wanted) / (5 * len(wanted))
        assert share >= least, (factor, shard, share)


def test_vectors_without_direction_take_no_part(spark):
    bad = [(10, None), (20, []), (30, [0.0, 0.0]), (40, [1.0, None]), (50, [float("nan"), 1.0]), (60, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    good = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1e-200, 1e-200]), (70, [1.0, 1.0, 1.0])]
    df = spark.createDataFrame(bad + good, "vec_id long, embedding array<double>")
    found = [tuple(r) for r in nearest_neighbours(df, F.col("vec_id") % 10 == 0).orderBy("rank").collect()]
    assert [r[:3] for r in found] == [(0, 1, 1), (0, 2, 2)]
    assert found[0][3] == 1 and abs(found[1][3] - math.sqrt(0.5)) < 1e-12
    assert nearest_neighbours(df.where("false"), F.col("vec_id") % 10 == 0).count() == 0
