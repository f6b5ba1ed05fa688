"""Trained operators on held-out examples, and operators that deal rows out."""

import random
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
import corpus

from panelml.llm.language import drop_unknown_languages, fit_language_models, identify_languages
from panelml.llm.licenses import find_licenses
from panelml.llm.main_text import main_texts
from panelml.llm.mixing import mix_sources, source_targets, take_mix
from panelml.llm.personal_data import all_spans, base_spans, trained_field, training_sentences
from panelml.llm.sharding import add_shards, place_cells, shard_listing


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus.rows(), corpus.SCHEMA)


def test_languages_on_held_out_texts(spark):
    letters = {"aa": "aeioubcd", "bb": "xyzwäöük"}
    made = [(100 * j + k, corpus.words(100 * j + k, 60, v), name) for j, (name, v) in enumerate(letters.items()) for k in range(80)]
    models = fit_language_models(spark.createDataFrame([r for r in made if r[0] % 4], "id long, text string, lang string"))
    test = [r for r in made if not r[0] % 4]
    odd = [(1000, None, "und"), (1001, "", "und"), (1002, "12 !?", "und")]
    rows = spark.createDataFrame([*test, *odd], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(rows, models).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in [*test, *odd])
    assert all(found[k].accepted == (lang != "und") and 0 <= found[k].score <= 1 for k, _, lang in [*test, *odd])
    assert drop_unknown_languages(rows.where("doc_id < 1000")).count() == len(test)


def test_one_wrong_label_lets_no_unknown_language_pass(spark):
    letters = {"aa": "aeioubcd", "bb": "xyzwäöük"}
    made = [(1000 * j + k, corpus.words(1000 * j + k, 60, v), name) for j, (name, v) in enumerate(letters.items()) for k in range(200)]
    # The wrong label is made up for the test; its id is one of those that calibrate the limits.
    wrong = spark.range(5000, 5100).where(F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(5)) == 0).first().id
    models = fit_language_models(spark.createDataFrame([*made, (wrong, corpus.words(1, 60, "абвгдежз"), "aa")], "id long, text string, lang string"))
    clean = [(k, corpus.words(9000 + k, 60, v)) for k in range(40) for v in letters.values()]
    strange = [(100 + k, corpus.words(k, 60, v)) for k in range(20) for v in ("абвгдежз", "αβγδεζηθ", "abcdefghijklmnopqrstuvwxyz")]
    found = identify_languages(spark.createDataFrame([*clean, *strange], "doc_id long, text string"), models).collect()
    assert all(r.accepted == (r.doc_id < 100) for r in found)


def test_personal_data():
    # All addresses, numbers and secrets here are made up for the test.
    text = "x@ a.b@c.example, 10.0.0.256 10.0.0.255 4111 1111 1111 1111 +1 (212) 555-0100 " + "a" * 30_000
    assert [(k, text[a:b]) for k, a, b in base_spans(text)] == [
        ("email", "a.b@c.example"), ("ip", "10.0.0.255"), ("phone", "+1 (212) 555-0100")]
    assert [k for k, *_ in base_spans("4111-1111-1111-1111")] == ["card"]
    field = trained_field()
    examples = list(training_sentences(150, seed=77))
    assert sum(field.find(t, 0, len(t)) == s for t, s in examples) >= 0.9 * len(examples)
    secret = 'the key = "0f3a9c77b1d24e5f8a6b0c1d2e3f4a5b" stays, version 2.0 too'
    assert [(k, secret[a:b]) for k, a, b in all_spans(secret, [], field)] == [("secret", "0f3a9c77b1d24e5f8a6b0c1d2e3f4a5b")]
    assert base_spans("") == all_spans("", [], field) == []


def test_long_lists_of_numbers_lose_none():
    # All numbers are made up for the test; the card numbers fail their check digit.
    field = trained_field()
    for kind, number in (("phone", "(212) 555-0142"), ("card", "4111 1111 1111 1112")):
        text = ", ".join([number] * 80)
        assert [(k, text[a:b]) for k, a, b in all_spans(text, base_spans(text), field)] == [(kind, number)] * 80


def test_license_notices(spark):
    plain = [(k, corpus.words(k, 12)) for k in range(60)]
    named = [(100, "text\nReleased under the MIT License."), (101, "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0"), (102, "a driving license is needed here"), (103, None), (104, "")]
    found = find_licenses(spark.createDataFrame([*plain, *named], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line_no, r.family) for r in found} == {(100, 2, "MIT"), (101, 1, "Apache-2.0"), (102, 1, "unknown")}


def test_license_notices_without_the_word(spark):
    named = [(1, "Text available under CC BY-SA 4.0"), (2, "Distributed under the GNU GPL v3"), (3, "She was under the free bridge by 4.0")]
    plain = [(10 + k, f"{corpus.words(k, 5)} needs a driving license {corpus.words(k + 100, 5)}") for k in range(60)]
    found = find_licenses(spark.createDataFrame([*named, *plain], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.family) for r in found if r.doc_id < 10} == {(1, "CC-BY-SA"), (2, "GPL")}
    assert {r.family for r in found if r.doc_id >= 10} == {"unknown"}


def test_license_families_and_reruns(spark):
    named = {
        "Creative Commons Attribution-ShareAlike 4.0": "CC-BY-SA", "CC BY-NC-SA 4.0": "CC-BY-NC-SA", "Licensed under CC BY-ND 4.0": "CC-BY-ND", "Licensed under CC BY 4.0": "CC-BY",
        "SPDX-License-Identifier: MIT": "MIT", "License: MIT": "MIT", "License: GPL-2.0-or-later": "GPL", "License: ISC": "ISC", "Released under the Eclipse Public License 2.0": "EPL",
        "of this software and associated documentation files (the \"Software\"), to deal": "MIT", "Licensed under the Zork Public License": "unknown",
        "She studied at MIT and lost her driving license": "unknown",
    }
    plain = [f"{corpus.words(k, 5)} needs a driving license {corpus.words(k + 100, 5)}" for k in range(60)]
    docs = spark.createDataFrame([*enumerate([*named, *plain])], "doc_id long, text string")
    found = find_licenses(docs).collect()
    assert {r.paragraph: r.family for r in found if r.paragraph in named} == named
    assert sorted(found) == sorted(find_licenses(docs.repartition(5)).collect())


def test_main_text_of_pages():
    page = "<title>t</title><nav><a>menu</a></nav><article><h1>Head &amp; line</h1><p>One<b>two</b><br>three<p>four</article><footer>f"
    assert main_texts([page, "", "<p>no article"]) == ["Head & line\n\nOnetwo three\n\nfour", "", "no article"]
    host = [f"<body><div>Same on all pages</div><div><p>Story {k}</p></div><div class='comments'>hi</div>" for k in range(8)]
    assert main_texts(host) == [f"Story {k}" for k in range(8)]


def test_text_that_all_articles_repeat_is_template():
    made = [[f"Story {k} part {j}" for j in range(1 + k % 4)] for k in range(8)]
    host = [f"<article><div>Try our app</div>{''.join(f'<p>{t}</p>' for t in texts)}<p>Written by our team</p></article>" for texts in made]
    assert main_texts(host) == ["\n\n".join(texts) for texts in made]
    assert main_texts(host[:1] * 9) == [f"Try our app\n\n{made[0][0]}\n\nWritten by our team"] * 9


def test_near_copies_keep_their_text():
    story = [corpus.words(k, 30) for k in range(5)]
    page = "<article data-id='{}'>" + "".join(f"<p>{t}</p>" for t in story) + "<p>{}</p></article>"
    same = main_texts([page.format(k, "end") for k in range(6)])
    assert same == ["\n\n".join([*story, "end"])] * 6
    assert main_texts([page.format(1, f"end {k}") for k in range(6)]) == ["\n\n".join([*story, f"end {k}"]) for k in range(6)]
    others = [f"<article><div>Try our app</div><p>{corpus.words(50 + k, 30)}</p></article>" for k in range(12)]
    found = main_texts([page.format(k, "end") for k in range(6)] + others)
    assert found[:6] == same and found[6:] == [corpus.words(50 + k, 30) for k in range(12)]


def test_names_of_wrappers_hide_no_article():
    text = corpus.words(1, 40)
    for wrapper in ("<div id='content' class='with-sidebar'>", "<my-app class='menu-open'>"):
        assert main_texts([f"{wrapper}<p>{text}</p><div class='sidebar'>more</div></div>"]) == [text]
    assert main_texts([f"<div class='has-comments'><article>{text[:9]}</article><div class='comments'><p>{text}</p></div></div>"]) == [text[:9]]
    assert main_texts([f"<p>{text[:9]}</p><div class='comments'><p>{text}</p></div>"]) == [text[:9]]


def test_odd_pages_are_read():
    deep = "<div>" * 3000 + "<p>deep text" + "</div>" * 3000
    mixed = "<b><div class='a'>" * 2000 + "deep text" + "</b><i>" * 500
    assert main_texts([deep] + [deep.replace("text", f"text {k}") for k in range(6)])[:2] == ["deep text", "deep text 0"]
    assert main_texts([mixed, mixed + "."])[0] == "deep text"
    for odd in ("<![foo[ bar]]>", "<![CDATA[ x ]]>", "<![", "<!x", "<!-- ", "</>", "<", "<a b='", "&#xFFFFFFFF;", "&#0;", "<?x"):
        assert main_texts([f"<p>before</p>{odd}"])[0].startswith("before"), odd
        assert isinstance(main_texts([f"{odd}<p>after</p>"])[0], str)
    draw = random.Random(3)
    tokens = ["<div>", "</div>", "<p>", "<li>", "</ul>", "<tr>", "<td>", "</table>", "<hr>", "<br/>", "<script>", "</script>", "<b>", "</b>", "x ", "<!", "<![", "]>", "&amp", "'", "\0"]
    for _ in range(300):
        main_texts(["".join(draw.choices(tokens, k=40)) for _ in range(6)])


def test_targets_and_mix(spark, docs):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in source_targets(sizes).collect()}
    assert targets["a"] == 30 and targets[None] == 0
    assert targets["b"] + targets["c"] == pytest.approx(970) and targets["b"] == pytest.approx(2 * targets["c"])
    made = spark.createDataFrame([(k, f"s{k % 4}" if k % 4 else None, 5 + k % 37) for k in range(2000)], "id long, source string, size long")
    rows = mix_sources(made).collect()
    taken = Counter()
    for r in rows:
        taken[r.source, r.target] += r.size * r.copies
        assert 0 <= r.copies <= 3
    assert len(rows) == 2000 and all(abs(n - target) <= 20 for (_, target), n in taken.items())
    assert sorted(rows) == sorted(mix_sources(made.repartition(5)).collect())
    clashing = docs.withColumns({c: F.lit(c) for c in ("_id", "_copies", "copies", "row", "col")})
    assert take_mix(clashing).columns == clashing.columns and take_mix(clashing).where("row = 'row'").count() > 0


def test_shards_are_even_and_move_little(spark, docs):
    sizes = {k * 13: 50 + k % 91 for k in range(4000)}
    old, new = place_cells(sizes, 24), place_cells(sizes, 25)
    loads = Counter()
    for cell, shard in old.items():
        loads[shard] += sizes[cell]
    assert max(loads.values()) <= 1.01 * min(loads.values())
    assert sum(old[c] != new[c] for c in sizes) < 0.35 * len(sizes)
    listing = shard_listing(docs, 3).collect()
    assert len(listing) == len(corpus.rows())
    for shard in range(3):
        slots = sorted(r.slot for r in listing if r.shard == shard)
        assert slots == list(range(len(slots)))
    added = add_shards(docs, 3)
    assert set(added.columns) == set(docs.columns) and {(r.doc_id, int(r.shard)) for r in added.collect()} == {(r.doc_id, r.shard) for r in listing}
    assert add_shards(docs.limit(0)).count() == 0


def test_documents_are_drawn_with_their_planned_probabilities(spark):
    sizes = [100, 400, 1600]
    rows = [(k, "ab"[k % 2], sizes[k // 2 % 3]) for k in range(12000)]
    mixed = mix_sources(spark.createDataFrame(rows, "id long, source string, size long"), weights=(3, 1)).collect()
    for source in "ab":
        mine = [r for r in mixed if r.source == source]
        target, total = mine[0].target, mine[0].source_size
        whole = int(target // total)
        low, high = 0.0, 100.0
        for _ in range(60):  # the level at which the planned words meet the target
            level = (low + high) / 2
            planned = sum(r.size * (level * r.size**0.5 / (1 + level * r.size**0.5)) for r in mine)
            low, high = (level, high) if planned < target - whole * total else (low, level)
        for size in sizes:
            drawn = [r.copies - whole for r in mine if r.size == size]
            odds = level * size**0.5
            assert abs(sum(drawn) / len(drawn) - odds / (1 + odds)) < 0.04
