"""Operators that look at each document by itself."""

from __future__ import annotations

import random
import textwrap

import pyarrow as pa
from pyspark.sql import functions as F

from encore.llm import contamination, digests, language, licences, lines, mixing
from encore.llm.labelled_pages import PAGES
from encore.llm.licence_texts import TEXTS
from encore.llm.pages import MainText, extract_main_text
from encore.llm.simhash import line_keys
from encore.llm.texts import flat
from tests.llm.rows import frame, prose


def test_licences_match_whatever_their_typography(spark):
    mit = TEXTS[0][1]
    rows = [(1, "Copyright (c) 2020 Someone\n\n" + mit.upper().replace(",", " ,"), *"abc"), (2, mit + " And more.", *"abc"),
            (3, "A text.\n  released under the MIT Licence\nMore.", *"abc"), (4, None, *"abc"), (5, "", *"abc"), (None, "x", *"abc")]
    got = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(frame(spark, rows), licences.known_licences(spark)).collect()}
    assert got == {1: ("MIT", []), 2: (None, []), 3: (None, ["MIT"]), 4: (None, []), 5: (None, []), None: (None, [])}


def test_licences_match_at_every_line_width(spark):
    notice = "Copyright (c) 2020 Jane Doe. All rights reserved."  # made up for this test
    rows, wanted = [], {}
    for licence, text in TEXTS:
        for width in (30, 47, 72, 79, 100, 10**6):
            for head in ("", notice + "\n\n", notice + " "):
                wanted[len(rows)] = licence
                rows.append((len(rows), head + textwrap.fill(text, width), *"abc"))
    for text in ("Copyright 2020 X. Released under the MIT License.", "Copyright Jane Doe\nReleased under the MIT License."):
        wanted[len(rows)] = "MIT"
        rows.append((len(rows), text, *"abc"))
    got = {r.doc_id: r.licence for r in licences.scan_licences(frame(spark, rows), licences.known_licences(spark)).collect()}
    assert got == wanted


def edits(item: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_leaks_are_found_within_the_edit_budget(spark):
    rng, items, rows, want = random.Random(5), [], [], set()
    for i in range(40):
        item = prose(100 + i, 20)
        leak = list(item)
        for _ in range(rng.randrange(14)):
            leak[rng.randrange(len(leak))] = rng.choice("xyz ")
        text = prose(300 + i, 30) + " " + "".join(leak) + " " + prose(500 + i, 30)
        items.append((i, item))
        rows.append((i, text, *"abc"))
        if edits(item.encode(), text.encode()) <= int(len(item) * contamination.EDIT_RATE):
            want.add((i, i))
    benchmark = spark.createDataFrame([*items, (98, None), (99, "short")], "item_id long, text string")
    docs = frame(spark, [*rows, (77, None, *"abc"), (78, "", *"abc"), (None, "É " + items[0][1].upper(), *"abc")])
    got = contamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want | {(None, 0)} and 0 < len(want) < 40
    odd = next(r for r in got if r.doc_id is None)
    assert (odd.start, odd.stop, odd.edits) == (2, 2 + len(items[0][1]), 0)
    left = {r.doc_id for r in contamination.without_leaks(docs, benchmark).collect()}
    assert left == {r[0] for r in rows} - {i for i, _ in want} | {77, 78}


def test_digests(spark):
    out = digests.with_digests(frame(spark), {"text": "key"})
    pair = out.select("text", "key").join(out.select(F.col("text").alias("t"), F.col("key").alias("k")))
    rows = pair.select("text", "t", digests.likeness("key", "k").alias("near"), (F.col("key") == F.col("k")).alias("same")).collect()
    assert all(0 <= r.near <= 1 for r in rows) and all(r.same and r.near == 1 for r in rows if r.text == r.t)
    long = [r.near for r in rows if r.text and r.t and r.text != r.t and r.text.split()[:60] == r.t.split()[:60] and len(r.text) > 500]
    assert min(long) > 0.8


def test_languages_of_new_texts(spark):
    words = {"aa": "lorun mavi sotek", "bb": "grutz pfahm knerst", "cc": "élouais çaubre pêth"}
    text = lambda lang, k: " ".join(random.Random(f"{lang}{k}").choices(words[lang].split(), k=12))
    rows = [(i, text(lang, i), lang, "k", "f") for i in range(60) for lang in words]
    model = language.train(frame(spark, [*rows, (1, None, "aa", "", ""), (2, "x", None, "", "")]))
    new = [(i, text(lang, i + 1000), lang, "k", "f") for i in range(20) for lang in words]
    got = language.identify(frame(spark, new), model).collect()
    assert all(r.lang_pred == r.lang and 0.99 < r.score <= 1 for r in got)
    odd = language.identify(frame(spark, [(1, None, *"abc"), (2, "", *"abc"), (3, "12 !", *"abc"), (4, "l", *"abc")]), model).collect()
    assert {r.doc_id: r.lang_pred for r in odd if r.doc_id < 4} == dict.fromkeys((1, 2, 3), "und")
    assert {r.lang_pred for r in language.identify(frame(spark), language.train(frame(spark, []))).collect()} == {"und"}


def test_code_lengths_are_exact(spark):
    model = language.train(frame(spark, [(1, "abab", "aa", "", ""), (2, "abac", "bb", "", "")]))
    # P(a) = 2/6 at the start; after a, b follows twice, with one escape in three
    assert abs(float(model.bits(1, language._grams(language.np.frombuffer(b"ab", "u1"), 1))[1, 0]) - 0.58496) < 1e-4


def test_main_text_of_other_templates(spark):
    pages = [
        (1, "<html><body><nav><ul><li><a href=/>Menu</a></ul></nav><article><h1>A &amp; B</h1><p>One <b>t</b>wo\n three<p>Four<script>no()</script></article><footer>End</footer>"),
        (2, "<body><div class='cookie notice'><p>Cookies</p></div><div class=content><h1>T</h1><p>a</p><p>b</p><div class=comments><p>no</p><p>no</p></div></div><aside>c</aside>"),
        (3, None), (4, ""), (5, "<![if x]><p"),
        (6, "<html><head><meta charset=utf-8><title>no</title><script>no()</script><body><article><h1>T</h1><p>No end of head.</article>"),
    ]
    out = extract_main_text(spark.createDataFrame(pages, "page_id long, html string"), MainText().learn(PAGES))
    assert [r.text for r in out.orderBy("page_id").collect()] == ["A & B One two three Four", "T a b", "", "", "", "T No end of head."]


def test_one_of_each_group_of_similar_lines(spark):
    long = prose(9, 60)
    words = long.split()
    near = " ".join([*words[:30], "altogether", *words[31:]])
    rows = [(1, long + "\nshort\nown line of the first document", *"abc"), (2, "short\n" + long.upper(), *"abc"), (3, near + "\nother words are in this line", *"abc"),
            (4, None, *"abc"), (5, "", *"abc"), (None, long, *"abc"), (6, long + "\n" + long, *"abc")]
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(frame(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "", 3: "other words are in this line", 4: None, 5: "", None: long, 6: ""}
    assert lines.without_repeated_lines(frame(spark, [])).count() == 0


def test_lines_that_differ_in_one_word_meet_at_every_length(spark):
    rows, sizes = [], [8, 12, 13, 20, 30, 39, 60]
    for i in range(70):
        words = prose(1000 + i, sizes[i % 7]).split()
        at = i * 5 % len(words)
        rows += [(i, " ".join(words), *"abc"), (100 + i, ", ".join([*words[:at], words[at][:-2] + "zz", *words[at + 1:]]) + "!", *"abc")]
    gone = {r.doc_id for r in lines.repeated_lines(frame(spark, rows)).collect()}
    assert gone == {100 + i for i in range(70)}


def test_all_lines_that_begin_alike_are_compared(spark):
    start = "the same five words begin"
    rows = [(i, f"{start} {prose(2000 + i % 40, 5)}{'' if i < 40 else 's'}", *"abc") for i in range(80)]
    gone = {r.doc_id for r in lines.repeated_lines(frame(spark, rows)).collect()}
    assert gone == set(range(40, 80))


def test_scattered_typos_and_texts_without_line_breaks(spark):
    rows, r = [], random.Random(4)
    for i in range(40):
        text = list(prose(3000 + i, 20))
        rows.append((i, "".join(text), *"abc"))
        for at in r.sample(range(len(text)), 4):
            text[at] = "q"
        rows.append((100 + i, "".join(text), *"abc"))
    long, other = ([f"word{r.randrange(5000)}" for _ in range(9000)] for _ in range(2))
    near = [*long[:4000], "altogether", *long[4003:8000], *long[8010:]]
    rows += [(200, " ".join(long), *"abc"), (201, " ".join(near), *"abc"), (202, " ".join(other), *"abc"), (203, "x" * 60_000, *"abc")]
    gone = {r.doc_id for r in lines.repeated_lines(frame(spark, rows)).collect()}
    assert gone <= {*range(100, 140), 201} and 201 in gone
    assert len(gone) >= 37


def test_lines_of_all_lengths_are_similar_by_the_same_measure(spark):
    rows = []
    for i, size in enumerate((300, 1200)):  # words; the second line has over 4,096 characters
        words = prose(5000 + i, size).split()
        typos = [w[:-1] + "q" if k % 4 == 0 else w for k, w in enumerate(words)]  # made up: few runs of three words are left
        rows += [(i, " ".join(words), *"abc"), (100 + i, " ".join(typos), *"abc")]
    texts = spark.createDataFrame([(r[0], r[1]) for r in rows], "id long, normal string")
    pairs = spark.createDataFrame([(100, 0), (101, 1), (101, 0)], "a long, b long")
    assert {(r.a, r.b) for r in lines._similar(pairs, texts).collect()} == {(100, 0), (101, 1)}


def test_edits_are_counted_exactly():
    r = random.Random(5)
    for _ in range(300):
        left, right = ("".join(r.choice("abé") for _ in range(r.randrange(12))) for _ in range(2))
        row = list(range(len(right) + 1))
        for i, x in enumerate(left, 1):
            before, row = row, [i]
            for j, y in enumerate(right, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        assert lines.edits_within(left, right, row[-1]) and not lines.edits_within(left, right, row[-1] - 1)


def test_lines_that_only_share_frequent_runs_do_not_meet():
    r = random.Random(6)
    parts = ["the", "ing", "and", "er", "on", "re", "th", "in", "ha", "es", "ed", "of"]
    made = ["".join(r.choice(parts) + " " * (r.random() < 0.4) for _ in range(32)).strip() for _ in range(8000)]
    _, keys = line_keys(*flat(pa.array(made)))
    assert len(keys) - len(set(keys.tolist())) < len(made) / 10


def test_documents_with_little_of_their_own(spark):
    shared = "\n".join(prose(4000 + i, 12) for i in range(9))
    rows = [(1, shared, *"abc"), (2, shared + "\n" + prose(1, 12), *"abc"), (3, shared + "\n" + prose(2, 100), *"abc")]
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(frame(spark, rows), own=0.2).collect()}
    assert got == {1: shared, 2: "", 3: prose(2, 100)}


def test_short_lines_go_only_if_they_are_repeats(spark):
    rows = [(1, "Menu\n\nC++\n---", *"abc"), (2, "menu \n\nC\n---\nMenus", *"abc")]
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(frame(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "\nC\nMenus"}


def test_rates_meet_targets_and_leave_out_unwanted_texts(spark):
    kinds = {(1, 0): "", (0, 0): " ||| ###", (1, 1): " vile nasty", (0, 1): " ||| vile"}  # made up for this test
    rows, labels = [], []
    for i in range(800):
        quality, toxic = random.Random(i).choices(list(kinds), [6, 2, 1, 1])[0]
        rows.append((i, prose(i, 20) + kinds[quality, toxic], *"abc"))
        if i % 2:
            labels.append((i, quality, toxic))
    labels = spark.createDataFrame([*labels, (3, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    out = mixing.mixing_rates(frame(spark, [*rows, (900, None, *"abc"), (901, "", *"abc")]), labels).toPandas().set_index("doc_id")
    assert len(out) == 802 and (out.rate >= 0).all()
    used = {k: (out.rate * out.n_tokens * out[k]).sum() / out.n_tokens.sum() for k in mixing.TARGETS}
    assert abs(used["good"] - 0.95) < 0.02 and abs(used["poor"] - 0.05) < 0.02
    assert all((out.rate[i] == 0) == ("vile" in t) for i, t, *_ in rows)
    assert mixing.mixed_documents(frame(spark, []), labels).count() == 0


