"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over letters within words. All models share
sorted arrays of n-gram hashes, with one row of log probabilities (one column per language) for
each n-gram. A text goes to the language with the lowest cross-entropy per character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelml.llm.staging import read_documents
from panelml.llm.words import mix, text_slices

ORDER = 5
TEXTS_PER_LANGUAGE = 2000
FEWEST_TEXTS = 20
SHARE_USUAL = 0.99
TIMES_USUAL = 4
UNKNOWN = "und"

_BITS = 12
_BLOCK = 1 << 19


@cache
def _letters() -> np.ndarray:
    """Code point to letter number: 0 for all but letters, the same for both cases.

    Letters from 4096 on share the numbers 1 to 4095.
    """
    out = np.zeros(0x110000, dtype=np.uint16)
    for code in range(0x30000):
        if (letter := chr(code)).isalpha():
            low = ord(letter.lower()[0])
            out[code] = low if low < 1 << _BITS else 1 + low * 40503 % ((1 << _BITS) - 1)
    return out


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts, a single 0 after each word, and the number of symbols per text."""
    strings = [t or "" for t in texts.to_pylist()]
    codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), dtype=np.uint32)
    letters = _letters()[codes]
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    ends = np.cumsum([len(s) + 1 for s in strings])
    return letters[keep], np.diff(np.concatenate([[0], np.cumsum(keep)[ends - 1]]))


def _grams(symbols: np.ndarray, low: int, high: int) -> np.ndarray:
    """For each symbol from ``low`` to ``high``: itself and the letters before it in its word."""
    x = np.zeros(high - low + ORDER - 1, dtype=np.uint64)
    back = min(low, ORDER - 1)
    x[ORDER - 1 - back :] = symbols[low - back : high]
    out = x[ORDER - 1 :].copy()
    inside = np.ones(high - low, dtype=np.uint64)
    for k in range(1, ORDER):
        before = x[ORDER - 1 - k : len(x) - k]
        inside &= (before > 0).astype(np.uint64)
        out |= (before * inside) << np.uint64(_BITS * k)
    return out


def _suffix(grams: np.ndarray, n: int) -> np.ndarray:
    return grams & np.uint64((1 << _BITS * n) - 1)


class HashTable:
    """Rows of floats by n-gram: hashes in sorted order, found through an index of their top bits."""

    def __init__(self, grams: np.ndarray, rows: np.ndarray):
        hashes = mix(grams)
        order = np.argsort(hashes)
        bits = max(4, int(len(grams)).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.first = np.searchsorted(hashes[order], np.arange(1 << bits, dtype=np.uint64) << self.shift)
        self.longest = int(np.diff(np.append(self.first, len(grams))).max()) if len(grams) else 0
        self.rows = np.concatenate([rows[order], np.zeros((1, rows.shape[1]), dtype=rows.dtype)])

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``rows``, and whether each n-gram is there."""
        hashes = mix(grams)
        at = self.first[hashes >> self.shift]
        for _ in range(self.longest):
            at = at + (self.hashes[at] < hashes)
        return at, (self.hashes[at] == hashes) & (at < len(self.hashes) - 1)


class LanguageModels:
    """Kneser-Ney models of several languages, from counts of their longest n-grams."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.usual = np.zeros(len(self.languages))
        self.heat, self.slack = 1.0, np.full(len(self.languages), np.inf)
        n_symbols = len(np.unique(np.concatenate([_suffix(g, 1) for g, _ in counts.values()]))) + 1
        self.floor = np.log(1 / n_symbols)
        self.tables: list[HashTable] = []
        self.backoffs: list[HashTable] = []
        for n in range(1, ORDER + 1):
            self._add_order(n, [self._counts(*counts[k], n) for k in self.languages])

    @staticmethod
    def _counts(grams: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """How often each n-gram occurs at full order or at a word's start; else after how many letters."""
        own, at = np.unique(_suffix(grams, n), return_inverse=True)
        seen = np.bincount(at, counts)
        if n == ORDER:
            return own, seen
        longer = np.unique(_suffix(grams, n + 1))
        kinds = np.bincount(np.searchsorted(own, _suffix(longer, n)), minlength=len(own))
        starts = (own >> np.uint64(_BITS * (n - 1)) == 0) & (n > 1)
        return own, np.where(starts, seen, kinds)

    def _add_order(self, n: int, counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        grams = np.unique(np.concatenate([g for g, _ in counts]))
        contexts = np.unique(grams >> np.uint64(_BITS))
        shares, backoff = np.zeros((len(grams), len(counts))), np.ones((len(contexts), len(counts)))
        for k, (own, seen) in enumerate(counts):
            once, twice = (seen == 1).sum(), (seen == 2).sum()
            discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
            context = np.searchsorted(contexts, own >> np.uint64(_BITS))
            total, kinds = np.bincount(context, seen, len(contexts)), np.bincount(context, minlength=len(contexts))
            shares[np.searchsorted(grams, own), k] = (seen - discount) / total[context]
            backoff[kinds > 0, k] = discount * kinds[kinds > 0] / total[kinds > 0]
        lower = np.exp(self._log_odds(grams, n - 1)) if n > 1 else np.exp(self.floor)
        chances = shares + backoff[np.searchsorted(contexts, grams >> np.uint64(_BITS))] * lower
        self.tables.append(HashTable(grams, np.log(chances).astype(np.float32)))
        self.backoffs.append(HashTable(contexts, np.log(backoff).astype(np.float32)))

    def _log_odds(self, grams: np.ndarray, n: int = ORDER) -> np.ndarray:
        """Log probability of the last symbol of each n-gram after the others, per language."""
        grams = _suffix(grams, n)
        at, found = self.tables[n - 1].find(grams)
        out = self.tables[n - 1].rows[at]
        if not found.all():
            rest = grams[~found]
            lower = self._log_odds(rest, n - 1) if n > 1 else np.full((len(rest), out.shape[1]), self.floor)
            at, known = self.backoffs[n - 1].find(rest >> np.uint64(_BITS))
            out[~found] = lower + np.where(known[:, None], self.backoffs[n - 1].rows[at], 0)
        return out

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats per symbol (text by language), and symbols per text."""
        symbols, counts = _symbols(texts)
        ends = np.cumsum(counts)
        out = np.zeros((len(counts), len(self.languages)))
        for low in range(0, len(symbols), _BLOCK):
            high = min(low + _BLOCK, len(symbols))
            text = np.searchsorted(ends, np.arange(low, high), side="right")
            cuts = np.flatnonzero(np.diff(text, prepend=-1))
            out[text[cuts]] -= np.add.reduceat(self._log_odds(_grams(symbols, low, high)), cuts, axis=0, dtype=np.float64)
        return out / np.maximum(counts, 1)[:, None], counts

    def calibrate(self, entropies: np.ndarray, counts: np.ndarray, language: np.ndarray) -> None:
        """Learns from labelled texts how sure a margin is, and how high a usual entropy may be.

        Each language's limit is four times the excess that 99% of its texts stay below. Single texts
        with a wrong label don't lift it, and texts that mix languages or repeat themselves stay within. Languages with few texts take the limit of all texts.
        """
        some = counts > 0
        entropies, counts, language = entropies[some], counts[some], language[some]
        if not len(counts):
            return
        own = entropies[np.arange(len(language)), language]
        for k in range(len(self.languages)):
            self.usual[k] = np.median(own[language == k]) if (language == k).any() else np.median(own)
        heats = 2.0 ** np.arange(0, 12)
        losses = [-np.log(np.maximum(self._shares(entropies, counts, h)[np.arange(len(own)), language], 1e-9)).mean() for h in heats]
        self.heat = float(heats[int(np.argmin(losses))])
        excess = self._excess(entropies, counts, language)
        for k in range(len(self.languages)):
            own = excess[language == k] if (language == k).sum() >= FEWEST_TEXTS else excess
            self.slack[k] = max(0.25, TIMES_USUAL * float(np.quantile(own, SHARE_USUAL, method="lower")))

    def _shares(self, entropies: np.ndarray, counts: np.ndarray, heat: float) -> np.ndarray:
        odds = np.exp((entropies.min(axis=1, keepdims=True) - entropies) * counts[:, None] / heat)
        return odds / odds.sum(axis=1, keepdims=True)

    def _excess(self, entropies: np.ndarray, counts: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Nats per symbol above the usual; short texts vary more, so theirs count less."""
        over = entropies[np.arange(len(best)), best] - self.usual[best]
        return over * np.sqrt(np.minimum(counts, 200) / 200)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number (-1: no letter), score, and whether the text is accepted."""
        entropies, counts = self.entropies(texts)
        best = entropies.argmin(axis=1)
        score = self._shares(entropies, counts, self.heat).max(axis=1)
        none = counts == 0
        accepted = ~none & (self._excess(entropies, counts, best) <= self.slack[best])
        return np.where(none, -1, best), np.where(none, 0.0, score), accepted


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", 1 << 20):
        languages = np.array(batch.column("lang").to_pylist(), dtype=object)
        symbols, counts = _symbols(batch.column("text"))
        language = np.repeat(languages, counts)
        grams = _grams(symbols, 0, len(symbols))
        for name in set(languages):
            own, n = np.unique(grams[language == name], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(own), pa.string()), pa.array(own.view(np.int64)), pa.array(n)], ["lang", "gram", "n"]
            )


def _rate(models: LanguageModels):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            entropies, counts = models.entropies(batch.column("text"))
            lists = pa.array(entropies.tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(counts), lists], ["lang", "n", "entropies"])

    return run


def fit_language_models(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels | None:
    """Learns one model per value of ``lang`` from rows (id, text, lang).

    About ``texts_per_language`` texts are drawn for each language, by a hash of their ids; four
    fifths train the models and the others calibrate them. This bounds what reaches the driver.
    Rows with a null text or language are left out. Without any letter there is no model.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    steps = 1_000_000
    limits = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(steps, steps * texts_per_language // n + 1))])
    draw = F.pmod(F.xxhash64(F.col("id"), F.lit("language")), F.lit(steps))
    drawn = labelled.withColumn("draw", draw).where(F.col("draw") < limits[F.col("lang")])
    check = F.pmod(F.xxhash64(F.col("id"), F.lit("calibration")), F.lit(5)) == 0
    grams = drawn.where(~check).select("text", "lang").mapInArrow(_count_grams, "lang string, gram long, n long")
    table = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names, codes = np.unique(np.array(table.column("lang").to_pylist(), dtype=object), return_inverse=True)
    if not len(names):
        return None
    gram, n = np.asarray(table.column("gram")).view(np.uint64), np.asarray(table.column("n"))
    models = LanguageModels({name: (gram[codes == k], n[codes == k]) for k, name in enumerate(names)})
    rated = drawn.where(check & F.col("lang").isin(list(names))).select("text", "lang")
    rows = rated.mapInArrow(_rate(models), "lang string, n long, entropies array<double>").collect()
    if rows:
        language = np.array([models.languages.index(r.lang) for r in rows])
        models.calibrate(np.array([r.entropies for r in rows]), np.array([r.n for r in rows]), language)
    return models


def _predict(models: LanguageModels | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            if models:
                best, score, accepted = models.predict(batch.column("text"))
            else:
                best, score, accepted = np.full(len(batch), -1), np.zeros(len(batch)), np.zeros(len(batch), dtype=bool)
            names = [*(models.languages if models else []), UNKNOWN]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([names[k] for k in best]), pa.array(score), pa.array(accepted)],
                ["id", "lang_pred", "score", "accepted"],
            )

    return run


def _keep_accepted(models: LanguageModels, text_column: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column, 1 << 20):
            yield batch.filter(pa.array(models.predict(batch.column(text_column))[2]))

    return run


def identify_languages(docs: DataFrame, models: LanguageModels | None, id_column: str = "doc_id") -> DataFrame:
    """(id, lang_pred, score, accepted) of every row of ``docs`` (id, text).

    ``score`` is the share of the best language, from 0 to 1. A null text and a text without a
    letter get ``und``, score 0, and aren't accepted; so do all texts without a model. Texts that
    are equal get equal results. Ties go to the first language by name.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), "text").mapInArrow(
        _predict(models), f"id {kind}, lang_pred string, score double, accepted boolean"
    ).withColumnRenamed("id", id_column)


def drop_unknown_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``docs`` without the rows whose language is rejected; the labels of ``docs`` train the models.

    Texts that are null or have no letter go. Without any label to learn from, all rows stay.
    """
    models = fit_language_models(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")))
    return docs.mapInArrow(_keep_accepted(models, text_column), docs.schema) if models else docs


def held_out(id_column: str = "doc_id") -> Column:
    """A repeatable quarter of the rows."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(4)) == 2, F.lit(False))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones.

    Returns doc_id, held_out (the quarter that isn't learnt from), lang_pred, score and accepted.
    """
    docs = read_documents(spark, data_dir, "doc_id", "text", "lang")
    models = fit_language_models(docs.where(~held_out()).withColumnRenamed("doc_id", "id"))
    found = identify_languages(docs.select("doc_id", "text"), models)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
