"""Finding personal data: fixed patterns, and a semi-Markov conditional random field for the rest.

The patterns find e-mail addresses, IPv4 addresses, card numbers and phone numbers of standard form.
The random field scores whole candidate spans, so a feature can look at all of a span, and chooses
boundaries and kinds together by dynamic programming over spans of bounded length. It reads the
text around digits and at signs that no pattern explains, and adds what it finds: secrets, and
numbers and addresses of other forms. It is trained on made-up sentences and lists of numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelml.llm.staging import read_documents
from panelml.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone", "secret")
LONGEST = 12  # tokens in a span

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]*[0-9]")
_DIGIT = re.compile(r"[0-9]")
_CUE = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"\w+|[^\w\s]")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Goes from each at sign back to the start of its name, so long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield "email", start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then kind."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


CUES = {
    "secret": {"token", "key", "secret", "password", "passwd", "apikey", "credential"},
    "phone": {"phone", "tel", "call", "mobile", "fax"},
    "card": {"card", "visa", "account", "iban"},
    "email": {"mail", "email", "contact", "write"},
}
_DIGIT_STEPS = (1, 4, 7, 10, 13, 20)
FEATURES = [
    "always", *(f"digits:{k}" for k in range(7)), "number only", "mixed word", "long hex", "long word", "at sign", "domain",
    "three dots", "plus first", "open edge", "cut word", "one token", "many tokens", "assigned", "half bracket", *(f"cue:{k}" for k in CUES),
]
_AT = {name: k for k, name in enumerate(FEATURES)}


def span_features(text: str, tokens: list[tuple[int, int]], i: int, j: int) -> list[int]:
    """Numbers of the features that hold for the span of tokens ``i`` to ``j``, both included."""
    start, end = tokens[i][0], tokens[j][1]
    span = text[start:end]
    digits = sum("0" <= c <= "9" for c in span)
    letters = sum(c.isalpha() for c in span)
    before = text[max(0, start - 24) : start]
    words = set(re.findall(r"[a-z]+", before.lower()))
    glued = lambda a, b: a.isalnum() and (b.isalnum() or b in "@.-_")
    held = {
        "always": True,
        f"digits:{int(np.searchsorted(_DIGIT_STEPS, digits, side='right'))}": True,
        "number only": digits > 0 and not letters and not re.search(r"[^0-9 ().+-]", span),
        "mixed word": digits > 0 and letters > 0 and i == j,
        "long hex": len(span) >= 16 and bool(re.fullmatch(r"[0-9a-fA-F]+", span)) and letters > 0,
        "long word": len(span) >= 16 and span.isalnum() and digits > 0 and letters > 0,
        "at sign": 0 < span.find("@") < len(span) - 1,
        "domain": bool(re.search(r"[A-Za-z]\.[A-Za-z]{2,}$", span)),
        "three dots": span.count(".") == 3 and digits > 3 and not letters,
        "plus first": span[0] == "+",
        "open edge": not (span[0].isalnum() or span[0] in "+(") or not span[-1].isalnum(),
        "cut word": start > 0 and glued(span[0], text[start - 1]) or end + 1 < len(text) and glued(span[-1], text[end]) and text[end + 1].isalnum(),
        "one token": i == j,
        "many tokens": j - i >= 4,
        "half bracket": span.count("(") != span.count(")"),
        "assigned": before.rstrip(" \"'").endswith(("=", ":")),
    } | {f"cue:{k}": bool(v & words) for k, v in CUES.items()}
    return [_AT[k] for k, v in held.items() if v]


class SpanField:
    """Semi-Markov random field; label 0 is text outside spans and covers one token at a time."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(KINDS), len(FEATURES)))
        self.steps = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def _scores(self, text: str, tokens: list[tuple[int, int]]) -> tuple[dict, dict]:
        held = {
            (i, j): span_features(text, tokens, i, j)
            for i in range(len(tokens))
            for j in range(i, min(len(tokens), i + LONGEST))
            if _CUE.search(text, tokens[i][0], tokens[j][1])
        }
        return held, {at: self.weights[:, ids].sum(axis=1) for at, ids in held.items()}

    def _forward(self, n: int, scores: dict, join) -> np.ndarray:
        """``join`` of the scores of all labellings up to each token, by last label."""
        out = np.full((n + 1, len(KINDS) + 1), -np.inf)
        out[0, 0] = 0
        for end in range(1, n + 1):
            out[end, 0] = join(out[end - 1] + self.steps[:, 0])
            ways = [join(out[i][:, None] + self.steps[:, 1:], 0) + scores[i, end - 1] for i in range(max(0, end - LONGEST), end) if (i, end - 1) in scores]
            if ways:
                out[end, 1:] = join(np.array(ways), 0)
        return out

    def learn(self, text: str, spans: list[Span], rate: float) -> None:
        """One step up the gradient of the labelling's log probability."""
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        held, scores = self._scores(text, tokens)
        n, total = len(tokens), np.logaddexp.reduce
        forward = self._forward(n, scores, total)
        back = np.zeros((n + 1, len(KINDS) + 1))
        for start in range(n - 1, -1, -1):
            ways = [self.steps[:, 0] + back[start + 1, 0]]
            for end in range(start + 1, min(n, start + LONGEST) + 1):
                if (start, end - 1) in scores:
                    ways.append(total(self.steps[:, 1:] + (scores[start, end - 1] + back[end, 1:])[None, :], 1))
            back[start] = total(np.array(ways), 0)
        everything = total(forward[n])
        up, steps = np.zeros_like(self.weights), np.zeros_like(self.steps)
        for (i, j), ids in held.items():
            pairs = np.exp(forward[i][:, None] + self.steps[:, 1:] + (scores[i, j] + back[j + 1, 1:])[None, :] - everything)
            steps[:, 1:] -= pairs
            up[:, ids] -= pairs.sum(axis=0)[:, None]
        for k in range(n):
            steps[:, 0] -= np.exp(forward[k] + self.steps[:, 0] + back[k + 1, 0] - everything)
        begins = {tokens_at: (kind, end) for kind, tokens_at, end in spans}
        k, last = 0, 0
        while k < n:
            kind, end = begins.get(tokens[k][0], ("", 0))
            if kind:
                j = next(j for j in range(k, n) if tokens[j][1] == end)
                label = KINDS.index(kind) + 1
                up[label - 1, held[k, j]] += 1
            else:
                j, label = k, 0
            steps[last, label] += 1
            k, last = j + 1, label
        self.weights += rate * (up - 0.002 * self.weights)
        self.steps += rate * (steps - 0.002 * self.steps)

    def find(self, text: str, low: int, high: int) -> list[Span]:
        """The most probable spans between two places of the text.

        Only the best start of each span is kept, so long lists of numbers need no cuts.
        """
        tokens = [m.span() for m in _TOKEN.finditer(text, low, high)]
        best = np.full((len(tokens) + 1, len(KINDS) + 1), -np.inf)
        best[0, 0] = 0
        starts = np.zeros((len(tokens) + 1, len(KINDS)), dtype=np.int64)
        for end in range(1, len(tokens) + 1):
            best[end, 0] = (best[end - 1] + self.steps[:, 0]).max()
            begins = [i for i in range(max(0, end - LONGEST), end) if _CUE.search(text, tokens[i][0], tokens[end - 1][1])]
            if begins:
                scores = np.array([self.weights[:, span_features(text, tokens, i, end - 1)].sum(axis=1) for i in begins])
                ways = (best[begins][:, :, None] + self.steps[:, 1:]).max(axis=1) + scores
                best[end, 1:] = ways.max(axis=0)
                starts[end] = np.array(begins)[ways.argmax(axis=0)]
        out, end = [], len(tokens)
        label = int(best[end].argmax())
        while end > 0:
            start = int(starts[end, label - 1]) if label else end - 1
            if label:
                out.append((KINDS[label - 1], tokens[start][0], tokens[end - 1][1]))
            label = int((best[start] + self.steps[:, label]).argmax())
            end = start
        return out[::-1]


def training_sentences(n: int, seed: int = 3) -> Iterator[tuple[str, list[Span]]]:
    """Made-up sentences with made-up personal data, and with harmless numbers."""
    draw = np.random.Generator(np.random.PCG64(seed))
    pick = lambda *options: options[int(draw.integers(len(options)))]
    digits = lambda k: "".join(map(str, draw.integers(0, 10, k)))
    word = lambda: "".join(pick(*"aeioulnrst") for _ in range(int(draw.integers(2, 8))))
    hexes = lambda k: "a1" + "".join(pick(*"0123456789abcdef") for _ in range(k - 2))
    for _ in range(n):
        kind = pick(*KINDS, "secret", "card", "", "", "")
        value, cue = {
            "email": lambda: (f"{word()}{pick('', '.', '_')}{digits(2)}@{word()}{pick('.com', '.org', '.example.net')}", pick("mail", "write to", "")),
            "ip": lambda: (".".join(str(int(draw.integers(1, 255))) for _ in range(4)), pick("from", "host", "")),
            "card": lambda: (pick(digits(16), " ".join(digits(4) for _ in range(4)), "-".join(digits(4) for _ in range(4))), pick("card", "account", "", "")),
            "phone": lambda: (pick(f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"+1 ({digits(3)}) {digits(3)}-{digits(4)}"), pick("call", "phone", "tel:", "")),
            "secret": lambda: (pick(hexes(40), hexes(32), hexes(24).upper()), pick("token =", "key:", "password =", "secret =", "")),
            "": lambda: (pick(digits(4), f"version {digits(1)}.{digits(1)}", f"{digits(1)}.{digits(1)}", digits(2), f"20{digits(2)}-{digits(2)}-{digits(2)}", f"{digits(2)}%", f"{digits(3)},{digits(3)}", f"{word()}{digits(1)}", f"{word()} @ {word()}"), pick("", "in", "about")),
        }[kind]()
        left = " ".join([*(word() for _ in range(int(draw.integers(0, 4)))), *([cue] if cue else [])])
        quote = pick("", '"') if kind == "secret" else ""
        text = f"{left} {quote}".lstrip() + value
        spans = [(kind, len(text) - len(value), len(text))] if kind else []
        yield text + quote + pick("", ".", ",", "!!", "###") + " " + " ".join(word() for _ in range(int(draw.integers(0, 3)))), spans


def training_lists(n: int, seed: int = 5) -> Iterator[tuple[str, list[Span]]]:
    """Made-up lists of phone numbers, card numbers or harmless numbers, some after names."""
    draw = np.random.Generator(np.random.PCG64(seed))
    pick = lambda *options: options[int(draw.integers(len(options)))]
    digits = lambda k: "".join(map(str, draw.integers(0, 10, k)))
    word = lambda: "".join(pick(*"aeioulnrst") for _ in range(int(draw.integers(2, 8))))
    forms = (
        ("phone", lambda: f"({digits(3)}) {digits(3)}-{digits(4)}"), ("phone", lambda: f"{digits(3)}-{digits(3)}-{digits(4)}"),
        ("card", lambda: " ".join(digits(4) for _ in range(4))),
        ("", lambda: digits(4)), ("", lambda: digits(2)), ("", lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}"),
    )
    for _ in range(n):
        (kind, value), between, named = pick(*forms), pick(", ", "\n", " ", "; "), pick(True, False)
        text, spans = "", []
        for _ in range(int(draw.integers(1, 5))):
            text += (between if text else "") + (f"{word()} " if named else "")
            start, text = len(text), text + value()
            spans += [(kind, start, len(text))] if kind else []
        yield text, spans


@cache
def trained_field(sentences: int = 300, lists: int = 150, rounds: int = 4) -> SpanField:
    field = SpanField()
    examples = [*training_sentences(sentences), *training_lists(lists)]
    examples = [examples[k] for k in np.random.Generator(np.random.PCG64(7)).permutation(len(examples))]
    for k in range(rounds):
        for text, spans in examples:
            field.learn(text, spans, 0.3 / (1 + k))
    return field


def all_spans(text: str, base: list[Span], field: SpanField) -> list[Span]:
    """The base spans, and what the field finds around digits and at signs outside them."""
    cues = [m.start() for m in _CUE.finditer(text)] if _CUE.search(text) else []
    taken = sorted((a, b) for _, a, b in base)
    k, open_cues = 0, []
    for at in cues:
        while k < len(taken) and taken[k][1] <= at:
            k += 1
        if k == len(taken) or at < taken[k][0]:
            open_cues.append(at)
    found, at = [], 0
    while at < len(open_cues):
        last = at
        while last + 1 < len(open_cues) and open_cues[last + 1] - open_cues[last] <= 24:
            last += 1
        low, high = open_cues[at], open_cues[last] + 1
        while low > 0 and text[low - 1].isalnum():
            low -= 1
        while high < len(text) and (text[high].isalnum() or text[high] in ".@-" and text[high + 1 : high + 2].isalnum()):
            high += 1
        found += field.find(text, max(0, low - 4) if low and not text[low - 1].isspace() else low, high)
        at = last + 1
        while at < len(open_cues) and open_cues[at] < high:
            at += 1
    free = [s for s in found if not any(s[1] < b and a < s[2] for a, b in taken)]
    return sorted({*base, *free}, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _scan(field: SpanField):
    listing = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            base = [base_spans(t or "") for t in batch.column("text").to_pylist()]
            spans = [all_spans(t or "", b, field) for t, b in zip(batch.column("text").to_pylist(), base, strict=True)]
            lists = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in rows], listing) for rows in (base, spans)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *lists], ["id", "base", "spans"])

    return run


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``base`` (spans of the patterns) and ``spans`` (these and the field's) of each row.

    A span has a kind, and a start and an end in characters, end excluded. Spans are in the order of
    start and kind. The field's spans never overlap those of the patterns. Null and empty texts have
    none. Repeated rows give equal results. Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_scan(trained_field()), f"id {kind}, base {spans}, spans {spans}").withColumnRenamed("id", id_column)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the pattern spans, and all spans."""
    found = find_personal_data(read_documents(spark, data_dir, "doc_id", "text"))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
