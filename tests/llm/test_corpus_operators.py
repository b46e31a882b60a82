"""Each corpus operator against a plain version of itself, on small rows made up for the tests."""

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelson.llm import (exact_dedup, language, licenses, mixing, packing, preferences, quality,
                         shingle_join, warc, wrappers)

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omikron pi".split()
DOCS = "doc_id long, text string, source string, lang string, keep_id string, node string"


def docs_of(spark, texts, source=lambda i: f"s{i % 3}"):
    rows = [(i, t, source(i), "en", "clash", "clash") for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = [(0, None), (1, ""), (2, " \n\t"), (3, "alpha"), (4, "Alpha"), (5, "alpha")]
    for i in range(6, 150):
        words = rng.choices(WORDS, k=rng.choice([3, 8, 15, 40, 90]))
        out.append((i, " ".join(words)))
        if i % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
            out.append((1000 + i, " ".join(words)))
            out.append((2000 + i, " ".join(words)))
    return [*out, (9000, "long " * 60_000)]


def test_exact_duplicates(spark, texts):
    got = exact_dedup.mark_duplicates(docs_of(spark, texts), "doc_id", "text", bits=8).collect()
    groups = {}
    for i, t in texts:
        groups.setdefault(t or "", []).append(i)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == {
        (i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
        for t, g in groups.items() for i in g}
    kept = exact_dedup.drop_duplicates(docs_of(spark, texts))
    assert kept.columns == [c.split()[0] for c in DOCS.split(", ")] and kept.count() == len(groups)


def test_one_row_stays_for_each_text(spark):
    rows = [(1, "twice"), (1, "twice"), (None, "no id"), (None, "no id"), (2, "x"), (3, "x"), (3, "x"),
            (None, None), (4, ""), (5, "single")]
    kept = exact_dedup.drop_duplicates(
        spark.createDataFrame(rows * 2, "doc_id long, text string")).collect()
    assert sorted((r.text or "", r.doc_id) for r in kept if r.text != "no id") == [
        ("", 4), ("single", 5), ("twice", 1), ("x", 3)]
    assert [r.doc_id for r in kept if r.text == "no id"] == [None]


@pytest.mark.parametrize("width,percent,frequent", [(4, 85, 1 << 16), (2, 70, 1 << 16), (2, 70, 3), (1, 60, 10)])
def test_shingle_groups(spark, texts, width, percent, frequent):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()

    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for _ in range(4):
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = shingle_join.similar_groups(docs_of(spark, texts), width, percent, frequent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(sets[i]), group[i]) for i in sets}


def test_each_text_of_a_doc_id_is_judged_by_itself(spark):
    other, text = " ".join(WORDS), " ".join(WORDS[::-1])
    rows = [(1, text), (2, text + " end"), (2, other), (None, text), (3, None), (3, "")]
    kept = shingle_join.keep_one_of_each(spark.createDataFrame(
        [(i, t, "a", "b") for i, t in rows], "doc_id long, text string, dropped string, text_key string"))
    assert sorted((r.doc_id or 0, r.text or "", r.dropped, r.text_key) for r in kept.collect()) == sorted(
        (i or 0, t or "", "a", "b") for i, t in rows if t != text + " end")


def test_columns_of_any_name_keep_their_values(spark):
    names = ("keep_id", "kept", "group_size", "text_sha256", "group_digest", "copy", "copies", "mix_doc_id", "row", "quality")
    docs = spark.createDataFrame(
        [(i, f"text {i % 3}", "s", *[f"{n} {i}" for n in names]) for i in range(9)],
        "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    for result in (exact_dedup.drop_duplicates(docs), mixing.mix(docs), shingle_join.keep_one_of_each(docs)):
        assert result.columns == docs.columns and result.count() > 0
        assert all(r[n] == f"{n} {r.doc_id}" for r in result.collect() for n in names)
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    assert quality.learn(docs, labels)


def test_near_copies_are_looked_for_in_proportion(spark, monkeypatch):
    compared = []
    verified = shingle_join._verified
    monkeypatch.setattr(shingle_join, "_verified", lambda docs, nodes, pairs, *how: (
        compared.append(pairs.count()), verified(docs, nodes, pairs, *how))[1])
    rng = random.Random(4)
    passages = [[f"p{k}w{i}" for i in range(30)] for k in range(5)]
    texts = [(i, " ".join([f"d{i // 2}w{rng.randrange(10 ** 6) if k == i % 2 else k}" for k in range(170)]
                          + passages[i // 2 % 5])) for i in range(1000)]
    found = []
    for n in (200, 1000):
        groups = shingle_join.similar_groups(docs_of(spark, texts[:n])).select("component_id").distinct().count()
        assert groups == n // 2
        found.append(sum(compared))
        compared.clear()
    assert 0 < found[1] <= 6 * found[0]


def test_language(spark):
    samples = {"en": "the house stands by the river and the water is cold",
               "de": "das haus steht am fluss und das wasser ist sehr kalt"}
    rows = [(i, f"{samples[x]} {i}", "s", x, "", "") for i in range(40) for x in samples]
    model = language.learn(spark.createDataFrame(rows, DOCS))
    odd = [(1, "THE WATER, the river!"), (2, "und das haus am fluss ist sehr kalt"), (3, None), (4, "12 !!"), (5, "")]
    got = {r.doc_id: r for r in language.identify(docs_of(spark, odd), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert [got[i].rejected for i in range(1, 6)] == [False, False, True, True, True]
    assert language.keep_identified(docs_of(spark, odd), model).count() == 2


def test_lines_are_marked_by_the_likeliest_sequence():
    rng = np.random.default_rng(7)
    for n in range(1, 11):
        scores, steps = rng.normal(size=n), rng.normal(size=(2, 2))

        def total(marks):
            return sum(s * m for s, m in zip(scores, marks)) + sum(steps[a, b] for a, b in zip(marks, marks[1:]))
        assert tuple(quality.decode(scores, steps)) == max(itertools.product((0, 1), repeat=n), key=total)


def test_a_text_of_two_halves_is_content_by_half():
    prose, menu = "A calm line of plain words that says something.", "HOME | SHOP | CART | HELP | MORE | LOGIN | NEWS | FAQ | A"
    model = quality.fit([("\n".join([prose] * 12), 1), ("\n".join([menu] * 12), 0)] * 20)
    share = quality.assess("\n".join([prose] * 20 + [menu] * 20), model, 1, 1000, 0.5)
    assert dict(zip([c.split()[0] for c in quality.REPORT.split(", ")], share))["content_share"] == pytest.approx(
        9 / (9 + len(menu.split())), abs=0.05)


def test_quality(spark, texts):
    junk = ["### *** %%% x | y | z\nA | B | C | D"] * 30
    model = quality.fit([("A calm line of plain words.\nAnother one follows here.", 1)] * 30
                        + [(t, 0) for t in junk])
    good = "\n".join(f"Line {k} tells of {a} and {b} with calm." for k, (a, b) in
                     enumerate(zip(WORDS, WORDS[1:])))
    rows = [*texts, (1, good), (2, "\n".join(f"{a} | {b} | ### {k}" for k, (a, b) in
                                             enumerate(zip(WORDS * 3, WORDS[1:] * 3))))]
    rows = [(k, t) for k, (_, t) in enumerate(rows)]
    got = {r.doc_id: r for r in quality.apply_rules(docs_of(spark, rows), model).collect()}
    assert got[len(rows) - 2].kept and not got[len(rows) - 1].kept
    for i, text in rows[:-3]:
        words = (text or "").split()
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        twice = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(twice))
    assert got[0].base_failed and quality.duplicate_lines([b"a b", b" ", b" ", b"a b"]) == 1


@pytest.mark.parametrize("rows", [3_000, 30_000])
def test_share_of_unique_rows_shuffled_does_not_grow(spark, rows):
    docs = spark.range(rows).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    maybe, single = exact_dedup._marked(docs, "doc_id", "text", None)
    shuffled = maybe.count()
    assert shuffled + single.count() == rows and shuffled < 0.08 * rows
    assert exact_dedup.bitmap_bits(10**7) == 27 and exact_dedup.bitmap_bits(10**12) == 28


def test_packing_needs_no_more_sequences_than_best_fit():
    rng = random.Random(6)
    for _ in range(300):
        size = rng.choice([10, 50, 200])
        pieces = sorted((rng.randint(1, size) for _ in range(rng.randint(1, 80))), reverse=True)
        rooms = []
        for n in pieces:
            fits = [r for r in rooms if r >= n]
            if fits:
                rooms.remove(min(fits))
            rooms.append(min(fits, default=size) - n)
        counts = {n: pieces.count(n) for n in pieces}
        assert packing.best_fit(counts, size)[0] == len(rooms)
        for slots in (packing.solve(counts, size), packing.best_fit(counts, size)[1]):
            filled, placed = {}, {n: [] for n in counts}
            for n, first, last, copies, sequence, base in slots:
                placed[n] += range(first, last)
                for rank in range(last - first):
                    filled.setdefault(sequence + rank // copies, []).append((base + rank % copies * n, n))
            assert all(sorted(placed[n]) == list(range(c)) for n, c in counts.items())
            assert len(filled) <= len(rooms)
            for parts in filled.values():
                parts.sort()
                assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
                assert sum(n for _, n in parts) <= size


def test_packing(spark, texts):
    path = packing.tokenizer_file()
    got = packing.pack(docs_of(spark, texts), path, size=64).collect()
    places, pieces = {}, {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    total = 0
    for rows in places.values():
        at = 0
        for offset, length in sorted(rows):
            assert offset == at
            at += length
        assert at <= 64
        total += at
    assert len(places) <= 1.02 * total / 64 + 1
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(path)
    for i, text in texts:
        n = len(plain.encode(text or "", add_special_tokens=False).ids) + 1
        assert sorted(pieces[i]) == [(k, k * 64, min(64, n - k * 64)) for k in range(-(-n // 64))]


def test_words_have_the_ids_of_the_whole_text():
    odd = ["<|endoftext|> A", "<|ENDOFTEXT|>", "It's can't.'s", "İstanbul ΣΑΣ é", "\x1c a\x1fb", "K Å ß×"]
    table = packing.WordIds(packing.tokenizer_file())
    for text, ids in zip(odd, table.encode(odd)):
        want = table.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids == b"".join(i.to_bytes(4, "little") for i in want)


def test_mix(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randrange(40)), ("a", "b", None)[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs).collect()
    again = {r.doc_id: r.copies for r in mixing.plan_mix(docs).collect()}
    assert again == {r.doc_id: r.copies for r in plan}
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in ("a", "b", None)}
    taken = dict.fromkeys(sizes, 0)
    for r in plan:
        assert 0 <= r.copies <= 2 and r.source_size == sizes[r.source]
        taken[r.source] += r.copies * r.size
    targets = {r.source: r.target for r in plan}
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1
    assert targets["a"] == 2 * sizes["a"]
    for source, target in targets.items():
        assert abs(taken[source] - target) < 0.02 * target
    assert mixing.mix(docs).count() == sum(r.copies for r in plan)


def test_archives(spark, scratch):
    rows = [(1, "http://a/1", "same ä"), (2, None, "same ä"), (3, "http://a/\r\n3", None),
            (4, "http://a/4", "x" * 300_000), (5, "http://a/5", "other\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = os.path.join(scratch, "archive")
    warc.archive_pages(pages, path)
    full = {r.record_id: r for r in spark.read.format("warc").load(path).collect()}
    for i, _, html in rows:
        r = full[f"urn:page:{i}"]
        assert r.payload_bytes == len((html or "").encode())
        assert (r.record_type == "revisit") == (i == 1)
        assert r.payload is None if i == 1 else bytes(r.payload) == (html or "").encode()
    assert full["urn:page:1"].refers_to == "urn:page:2"
    only = spark.read.format("warc").load(path).where("record_type = 'revisit'")
    assert [r.record_id for r in only.collect()] == ["urn:page:1"]
    assert warc.page_records(spark, path).count() == 5


def test_archives_keep_earlier_batches(spark, scratch):
    path = os.path.join(scratch, "archive")
    page = lambda i: spark.createDataFrame([(i, "u", f"page {i}")], "page_id long, url string, html string")
    ids = lambda: sorted(r.page_id for r in warc.page_records(spark, path).collect())
    for i in (1, 2, 3):
        warc.archive_pages(page(i), path)
        assert ids() == list(range(1, i + 1))
    one = spark.read.format("warc").load(path).where("record_id = 'urn:page:2'").withColumn(
        "payload_digest", F.lit(None).cast("string"))
    one.write.format("warc").mode("overwrite").save(path)
    assert ids() == [2]
    warc.archive_pages(page(4), path)
    assert ids() == [2, 4]


def test_page_texts(spark):
    def page(i, paragraphs, extra=""):
        return (f"<html><head><title>t</title></head><body><nav><li>menu {i}<li>home</nav>{extra}"
                + "<article>" + "".join(f"<p>Text <b>{i}</b>.{k} &amp; more" for k in range(paragraphs))
                + f"</article><div class='user-comments'>no {i}</div><footer>foot</footer></body>")

    rows = [(i, "http://h.example/x", page(i, i % 4 + 1, "<div id=ad>buy</div>" * (i % 2)))
            for i in range(12)] + [(90, None, None), (91, "::", "<p>only  text</p> here")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in wrappers.extract(pages).collect()}
    for i in range(12):
        assert got[i] == " ".join(f"Text {i}.{k} & more" for k in range(i % 4 + 1))
    assert got[90] == "" and got[91] == "only text here"


def texts_of(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in wrappers.extract(pages).collect()}


def test_matched_slots_tell_content_from_repeated_text(spark):
    # The slogan and the texts stand in the same region; only their places in the wrapper differ.
    rows = [(i, "http://h.example/x", "<body><div>Our slogan</div>" + "<hr>" * (i % 2) + "<div>"
             + "".join(f"<p>Long text {i} of part {k}</p>" for k in range(i % 3 + 1)) + "</div></body>")
            for i in range(12)]
    assert texts_of(spark, rows) == {
        i: " ".join(f"Long text {i} of part {k}" for k in range(i % 3 + 1)) for i in range(12)}


def test_repeated_heading_and_text_beside_a_teaser_stay(spark):
    rows = [(i, "http://a.example/", f"<body><article><h2>Summary of results</h2><p>own text {i}</p></article></body>")
            for i in range(4)]
    rows += [(10 + i, "http://b.example/", f"<body><div>Fixed</div><article>Teaser {i}</article><div id=content><h2>Title</h2>"
              f"<p>The long main text of page {i}</p></div></body>") for i in range(4)]
    assert texts_of(spark, rows) == ({i: f"Summary of results own text {i}" for i in range(4)} | {
        10 + i: f"Teaser {i} Title The long main text of page {i}" for i in range(4)})


def test_long_pages_with_a_text_that_only_some_repeat(spark):
    # Made-up pages of 700 different parts; every other page also has the slogan.
    def parts(i):
        return [f"Part {k} of page {i}" for k in range(700)]

    rows = [(i, "http://h.example/x", "<body>" + "<div>Our slogan</div>" * (i % 2) + "<section>" + "".join(
        f"<x-{k}>{text}</x-{k}>" for k, text in enumerate(parts(i))) + f"</section><div>Note {i}</div></body>")
            for i in range(6)]
    assert texts_of(spark, rows) == {i: " ".join([*parts(i), f"Note {i}"]) for i in range(6)}


def test_no_page_loses_its_only_content(spark):
    mixed = [(i, url, f"<body><{tag}>Text {i}</{tag}></body>") for i, (url, tag) in enumerate(
        (url, tag) for url in ("http://a.example/", None) for tag in ("article", "div", "section") * 3)]
    copies = [(100 + i, "http://b.example/", "<body><div>One text</div></body>") for i in range(5)]
    near = [(200 + i, "http://c.example/", f"<body><h1>No {i}</h1><p>The same long body</p></body>")
            for i in range(5)]
    got = texts_of(spark, mixed + copies + near)
    assert got == ({i: f"Text {i}" for i in range(18)} | {100 + i: "One text" for i in range(5)}
                   | {200 + i: f"No {i} The same long body" for i in range(5)})


def test_license_notices(spark):
    filler = " ".join(WORDS * 20)
    rows = [(i, f"{filler} {text} {filler}") for i, (_, text) in enumerate(licenses.NOTICES)]
    found = {(r.doc_id, r.license) for r in
             licenses.scan_licenses(docs_of(spark, [*rows, (99, filler), (98, None)])).collect()}
    assert {(i, name) for i, (name, _) in enumerate(licenses.NOTICES)} <= found
    assert not {i for i, _ in found} & {98, 99}


def test_related_licenses_keep_their_names(spark):
    header = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU "
              "{} Public License as published by the Free Software Foundation; either version {} of the "
              "License, or (at your option) any later version.")
    cases = {"GPL-2.0": header.format("program", "General", "2"), "GPL-3.0": header.format("program", "General", "3"),
             "LGPL-2.1": header.format("library", "Lesser General", "2.1"),
             "LGPL-3.0": header.format("library", "Lesser General", "3"),
             "AGPL-3.0": header.format("program", "Affero General", "3"),
             **{name: text for name, text in licenses.NOTICES if name[:3] in ("BSD", "MPL", "ISC", "CC0", "EPL")}}
    rows = [(i, f"{' '.join(WORDS)} {text} {' '.join(WORDS)}") for i, text in enumerate(cases.values())]
    found = licenses.scan_licenses(docs_of(spark, rows)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(cases))


def test_bands_retrieve_altered_notices():
    # Notices with some words replaced, made up for the test, among other words.
    rng, texts, alike = random.Random(5), [], []
    for notice in licenses.NOTICES * 12:
        words = notice[1].split()
        for _ in range(len(words) // 30):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        t = licenses.prepare((notice,), 5, 0.8, 0.999)[0]
        here = licenses.shingled(licenses.word_hashes(" ".join(words)), t.width)
        alike.append(np.isin(t.shingles, here).mean() >= 0.8)
        before, after = (rng.choices(WORDS, k=rng.randrange(90)) for _ in range(2))
        texts.append(" ".join(before + words + after))
    templates = licenses.prepare(licenses.NOTICES, 5, 0.8, 0.999)
    found = list(licenses.find_notices(texts, templates, 0.8))
    missed = sum(enough and not names for enough, names in zip(alike, found, strict=True))
    assert sum(alike) > 500 and missed <= 1


def test_notices_do_not_run_over_the_end_of_a_text():
    notice = dict(licenses.NOTICES)["ISC"].split()
    texts = [" ".join(notice[:15]), " ".join(notice[15:]), None, "", " ".join(notice), "All rights", "reserved"]
    templates = licenses.prepare(licenses.NOTICES, 5, 0.8, 0.999)
    assert [list(x) for x in licenses.find_notices(texts, templates, 0.8)] == [[], [], [], [], ["ISC"], [], []]


def test_preferences(spark):
    # Made-up turns.
    kind = "conv_id long, turn long, role string, text string"
    yes = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Good day"), (1, 2, "user", None), (2, 0, "user", "x")]
    no = [(1, 0, "user", "Hi"), (1, 1, "assistant", "What?"), (1, 0, "user", "Hi"), (3, 0, "user", "y")]
    got = {r.conv_id: r for r in preferences.format_pairs(
        spark.createDataFrame(yes, kind), spark.createDataFrame(no, kind)).collect()}
    assert got[1].prompt == "<|im_start|>user\nHi<|im_end|>\n" and got[1].prompt_turns == 1
    learned = [got[1].chosen[s.start:s.end] for s in got[1].chosen_spans]
    assert learned == ["Good day<|im_end|>"]
    assert [got[1].rejected[s.start:s.end] for s in got[1].rejected_spans] == ["What?<|im_end|>"]
    assert got[2].prompt == "" and got[2].rejected == "" and got[3].chosen == ""


def test_turns_with_one_number_all_stay(spark):
    # Made-up turns.
    rows = [(1, 1, "user", "b"), (1, 0, "user", "long"), (1, 0, "user", ""), (1, 1, "user", "a"),
            (1, 1, "assistant", "c"), (1, 1, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = preferences.format_pairs(turns, turns.where("role = 'user'")).first()
    want = [("user", ""), ("user", "long"), ("assistant", "c"), ("user", "a"), ("user", "b")]
    assert got.prompt + got.chosen == "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in want)
    assert got.prompt_turns == 2


@pytest.mark.parametrize("operator", [lambda docs: language.identify(docs, {}), shingle_join.similar_groups])
def test_long_texts_reach_python_a_few_at_a_time(spark, operator):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(limit)
    docs = spark.range(40, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 200_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    operator(docs.limit(1))
    assert docs.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 10_000_000
    spark.conf.set(limit, "3m")
    operator(docs.limit(1))
    assert spark.conf.get(limit) == "3m"
    spark.conf.unset(limit)


def test_empty_tables(spark):
    none = docs_of(spark, [(0, "x")]).limit(0)
    assert exact_dedup.mark_duplicates(none, "doc_id", "text").count() == 0
    assert shingle_join.similar_groups(none).count() == 0
    assert language.identify(none, language.learn(none)).count() == 0
    assert packing.pack(none, packing.tokenizer_file()).count() == 0
    assert mixing.plan_mix(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    pages = none.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))
    assert wrappers.extract(pages).count() == 0
    assert warc.archive_round_trip(pages).count() == 0
