"""Operators on word sequences against plain brute-force versions."""

import re
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))
import corpus

from panelml.llm.decontamination import drop_contaminated, find_benchmark_items
from panelml.llm.near_duplicates import keep_one_of_each_class, near_duplicates
from panelml.llm.quality import clean_lines
from panelml.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus.rows(), corpus.SCHEMA)


def shingle_set(text):
    w = WORD.findall(text or "")
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_all_pairs(docs):
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    rows = [(r[0], shingle_set(r[1])) for r in corpus.rows()]
    for k, (own, a) in enumerate(rows):
        linked = [i for j, (i, b) in enumerate(rows) if j != k and a and b and len(a & b) >= 0.8 * len(a | b)]
        assert found[own].n_links == len(linked), own
        assert found[own].class_id == min([own, *linked])
    kept = keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.class_id for r in found.values()})


def test_repeated_passages_match_a_scan_in_order(docs):
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    seen = set()
    for own, text in sorted({(r[0], r[1] or "") for r in corpus.rows()}):
        w, gone = WORD.findall(text), set()
        for k in range(len(w) - 19):
            if (window := tuple(w[k : k + 20])) in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        assert (found[own].n_words, found[own].n_removed) == (len(w), len(gone)), own
        assert found[own].kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_rows_that_share_an_id_but_no_text(spark):
    passage = corpus.words(2, 30)
    rows = [(1, passage), (2, f"{corpus.words(3, 90)} {passage}"), (2, "short text"), (2, None)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_words, r.n_removed) for r in found) == [(0, 0), (2, 0), (30, 0), (120, 30)]


def test_benchmark_items_are_found_whole_and_changed(spark, docs):
    changed = corpus.words(2, 30).split()
    changed[15] = "other"
    items = spark.createDataFrame([(1, corpus.words(2, 30)), (2, " ".join(changed)), (3, corpus.words(99, 30)), (4, None), (5, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_items(docs, items, threshold=0.6).collect()}
    assert set(found) == {(d, i) for d in (8, 9, 10) for i in (1, 2)}
    assert found[9, 1].similarity == 1 and found[9, 1].first_word == 25 and found[9, 1].n_words == 30
    left = drop_contaminated(docs, items)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {r[0] for r in corpus.rows()} - {8, 9, 10}
    assert find_benchmark_items(docs, items.limit(0)).count() == 0


def test_quality_measures_and_verdict(spark, docs):
    for r in clean_lines(docs).collect():
        w = WORD.findall(r.text or "")
        windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        twice = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(8)} if len(w) < 200 else set()
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(twice)), r.doc_id
    line = "A plain sentence of several words stands here, and it ends well."
    junk = "Home | News | Sport | Weather | Contact | About"
    texts = [" ".join([line] * 1 + [corpus.words(7, 20)]) + ".", "\n".join([junk + str(k) for k in range(9)] + [line])]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.kept for r in clean_lines(made).orderBy("doc_id").collect()] == [True, False]


def test_menus_go_and_headings_lists_and_verse_stay(spark):
    entries = "Home News Sport Weather Business Culture Travel Opinion Podcasts Newsletters Jobs Dating Crosswords Recipes Shop Archive About Contact Login Help Imprint".split()
    prose = "A plain sentence of several words stands here, and it ends well."
    menus = ["\n".join(entries), " ".join(entries), "  ".join(entries), " > ".join(entries), "\n\n".join(f"{a} and {b}" for a, b in zip(entries, entries[1:]))]
    texts = [
        "\n".join(f"{head}\n{prose}" for head in entries[:6]),
        "\n".join(["You need:", *entries]),
        "\n".join(f"- {e}" for e in entries),
        "The rain came down on the empty square\nand nobody was there to see it fall\nwhile all the lamps went out across the town\nand left the river talking to the wall\nuntil the morning found it in the square",
        "so much of it\nrests on a red cart\nwet with the rain\nbeside the white hens\nso much of it all\nrests on the old cart",
    ]
    rows = clean_lines(spark.createDataFrame(list(enumerate([*menus, *texts])), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_clean_words for r in rows[: len(menus)]] == [0] * len(menus) and not any(r.kept for r in rows[: len(menus)])
    assert [r.clean_text for r in rows[len(menus) :]] == texts


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates(none).count() == remove_repeated_passages(none).count() == clean_lines(none).count() == 0
