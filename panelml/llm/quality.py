"""Line-first cleaning: lines are judged and removed, then texts that lose too much are rejected.

Everything is a column expression, so texts stay in the JVM. Repeated runs of words are found
inside each text, by hashes that are built up from words to pairs, to fours, to eights.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelml.llm.staging import read_documents

SPACE = r"[\x20\x09-\x0D]+"
FEWEST_WORDS = 20
MOST_REPEATED = 30
LEAST_KEPT = 50

SYMBOLS = r"[#*$%&<>]{2,}|!!"
BARS = r" [|»›·>] "

#: A menu entry: up to four words from a capital letter (or one without case), or up to two others; no digits, marks or bullets.
ENTRY = r"(?:[\p{Lu}\p{Lt}\p{Lo}][\p{L}\p{M}&'’-]*(?: [\p{L}\p{M}&'’-]+){0,3}|\p{Ll}[\p{L}\p{M}'’-]*(?: [\p{L}\p{M}'’-]+)?)"
CAPITAL = r"(?:\p{Lu}[\p{L}\p{M}&'’-]*|&)"
MENU_LINE = rf"^\s*+(?:{ENTRY}|{CAPITAL}(?:\s+{CAPITAL})*+)\s*+$"
#: Entries between wide gaps, or so many capitalised words that they are no heading.
MENU_ROW = rf"^\s*+(?:{ENTRY}(?:(?: {{2,}}|\t+){ENTRY}){{3,}}|{CAPITAL}(?:\s+{CAPITAL}){{11,}}+)\s*+$"
MENU_LINES = 5

#: Phrases of cookie notices, footers and web forms, in lower case.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "accept cookies", "privacy policy", "terms of use", "terms of service",
    "subscribe to our newsletter", "sign up for our newsletter", "enable javascript", "javascript is disabled",
    "click here", "read more", "share this", "skip to content", "lorem ipsum",
)


def _split_words(text: str) -> Column:
    bare = F.btrim(F.col(text), F.lit(" \t\n\r\x0b\x0c"))
    return F.when(bare != "", F.split(bare, SPACE)).otherwise(F.array().cast("array<string>"))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, characters, ""))


def line_fails(line: Column, suspect: Column) -> Column:
    """Whether a line breaks a punctuation, navigation or boilerplate rule.

    - Punctuation: a third of its words or more carry symbols such as ``#`` or ``$``, or double
      exclamation marks; or it has 40 words or more without any sentence punctuation.
    - Navigation: bars or angle quotes stand between most of its words, or it is a row of menu entries
      between wide gaps, or of 12 or more capitalised words without any punctuation.
    - Boilerplate: it has fewer than 30 words and holds a phrase of ``BOILERPLATE``.
    """
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    symbols = F.regexp_count(line, F.lit(SYMBOLS))
    bars = F.regexp_count(line, F.lit(BARS))
    may = lambda k: suspect.bitwiseAND(F.lit(1 << k)) != 0
    return (
        may(0) & (symbols > 0) & (symbols * 3 >= words)
        | may(1) & (bars * 3 >= F.greatest(words, F.lit(6)))
        | may(2) & (words < 30) & F.lower(line).rlike("|".join(BOILERPLATE))
        | ~line.rlike(r"[.,;:!?。]") & ((words >= 40) | line.rlike(MENU_ROW))
    )


def menu_marks(lines: str) -> Column:
    """For each line ``x`` if it is in a run of menu entries, each on a line of its own.

    Five such lines or more make a menu. Headings stand between other lines, list items have bullets,
    numbers or a line with a colon before them, and lines of verse are longer or end with a mark.
    """
    kind = F.transform(lines, lambda x: F.when(x.rlike(MENU_LINE), "m").when(x.rlike(r"[:：]\s*$"), "c").otherwise("t"))
    # A run starts where no entry and no colon stands before; \G goes on from one entry to the next.
    run = rf"(?:(?!^)\G|(?<![cm])(?=m{{{MENU_LINES}}}))m"
    return F.split(F.regexp_replace(F.array_join(kind, ""), run, "x"), "")


def suspects(text: str) -> Column:
    """Which rules a line of the text can break, as bits, so that most texts skip most of the work."""
    phrases = reduce(or_, [F.col("_low").contains(p) for p in BOILERPLATE])
    bits = [F.col(text).rlike(SYMBOLS), F.col(text).rlike(BARS), phrases]
    return reduce(add, [F.when(bit, 1 << k).otherwise(0) for k, bit in enumerate(bits)])


def _repeated_words(window: str, words: str) -> list[tuple[str, Column]]:
    """Steps to the number of words in 8-word windows that occur twice or more."""
    after = lambda name, gap: F.zip_with(name, F.slice(name, gap + 1, F.greatest(F.size(name), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    ordered = F.sort_array(F.transform(F.col(window), lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
    at = lambda name, k: F.get(F.col(name), k)
    twin = lambda x, k: (F.coalesce(at("_sorted", k - 1)["h"] == x["h"], F.lit(False))) | F.coalesce(at("_sorted", k + 1)["h"] == x["h"], F.lit(False))
    covered = F.transform(F.col("_places"), lambda p, k: F.least(F.coalesce(at("_places", k + 1) - p, F.lit(8)), F.lit(8)))
    return [
        ("_hashes", F.transform(words, lambda w: F.xxhash64(w))),
        ("_pairs", after("_hashes", 1)),
        ("_fours", after("_pairs", 2)),
        (window, F.slice(after("_fours", 4), 1, F.greatest(F.size(words) - 7, F.lit(0)))),
        ("_sorted", F.when(F.size(F.array_distinct(window)) < F.size(window), ordered)),
        ("_places", F.sort_array(F.transform(F.filter("_sorted", twin), lambda x: x["k"]))),
        ("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0)).cast("long")),
    ]


def clean_lines(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with measures of each text, the text without failed lines, and a verdict.

    Adds n_words, word_chars (characters in words), n_symbols (characters of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words (words in 8-word
    windows that occur twice or more), base_failed (fewer than 20 words, or over 30% repeated),
    clean_text, n_clean_words and kept. A text is kept if it passes the base rules and at least half
    of its words are in lines that pass. Columns of these names are replaced. A null or blank text
    has no words and isn't kept.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "n_clean_words", "kept"]
    own = [c for c in docs.columns if c not in added]
    text = F.coalesce(F.col("_text"), F.lit(""))
    out = docs.withColumn("_text", F.col(text_column)).select(*own, text.alias("_text"))
    out = out.withColumns({"_words": _split_words("_text"), "_lines": F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))})
    out = out.withColumn("_low", F.lower("_text")).withColumn("_suspect", suspects("_text")).withColumn("_menu", menu_marks("_lines"))
    for name, column in _repeated_words("_eights", "_words"):
        out = out.withColumn(name, column)
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": _count(F.col("_text"), r"[#*$%&|<>]+").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "clean_text": F.array_join(F.zip_with("_lines", "_menu", lambda x, m: F.when((m != "x") & ~line_fails(x, F.col("_suspect")), x)), "\n"),
    })
    out = out.withColumn("n_clean_words", F.regexp_count("clean_text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long"))
    out = out.withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    out = out.withColumn("kept", ~F.col("base_failed") & (100 * F.col("n_clean_words") >= LEAST_KEPT * F.col("n_words")))
    return out.select(*own, *added)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, without the texts."""
    return clean_lines(read_documents(spark, data_dir, "doc_id", "text")).drop("text", "clean_text")
