"""Text operators against plain versions on small made-up documents with NULLs, ties, repeats and long texts."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fathom.llm import decontaminate, language, licenses, lines, packing, quality, repeats, similarity, tokens
from fathom.llm.tables import stored, temporary
from fathom.session import checkpoint_root

SCHEMA = "doc_id long, text string, source string, kept string, anchor string, n long, start long"


def words_of(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def made():
    """Made-up documents: copies, near copies, shared passages, odd white space, and rows without text or id."""
    rng = random.Random(4)
    vocabulary = [f"{a}{b}" for a in ("ka", "Lo", "mé", "ti", "zß") for b in range(60)]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    bases, passage, texts = [draw(rng.randint(4, 150)) for _ in range(12)], draw(60), []
    for _ in range(150):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if rng.random() < 0.2:
            words += draw(20) + passage + draw(5)
        texts.append(rng.choice([" ", " ", "\n", "  "]).join(words))
    texts += [None, "", " \n\t", "one", "one", "a " * 200, "x" * 3000, " ".join(draw(9000)), "   nbsp  a", "<|endoftext|> b.,c. it's."]
    return {5 * k + 3: text for k, text in enumerate(texts)}


@pytest.fixture(scope="module")
def docs(spark, made):
    rows = [(k, t, "s", "x", "x", 1, 1) for k, t in made.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "s", None, None, None, None)], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_measures_and_cascade(docs, made, none):
    got = {r.doc_id: r for r in quality.apply_rules(docs).collect()}
    for k, text in made.items():
        words = words_of(text)
        grams = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        covered = {i + j for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for j in range(3)}
        full = [x for x in (text or "").split("\n") if x.encode().split()]
        assert (got[k].n_words, got[k].word_chars) == (len(words), sum(len(w.decode()) for w in words))
        assert (got[k].n_repeat_words, got[k].n_dup_lines) == (len(covered), len(full) - len(set(full)))
        assert got[k].base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    by_order = [{r.doc_id for r in quality.apply_rules(docs, rules).where("kept").collect()} for rules in (quality.RULES, quality.RULES[::-1])]
    assert by_order[0] == by_order[1] and quality.apply_rules(none).count() == 0


def check_repeated_words_are_gone(docs, made):
    """Compare with a plain count of runs of 35 words."""
    seen = Counter(tuple(w[i:i + 35]) for w in map(words_of, made.values()) for i in range(len(w) - 34))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, repeats.WORDS, keep_first=False).collect()}
    assert len(got) == len(made)
    for k, text in made.items():
        w = words_of(text)
        gone = {i + j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(35)}
        assert (got[k].n_symbols, got[k].n_removed) == (len(w), len(gone))
        assert got[k].kept == b" ".join(x for i, x in enumerate(w) if i not in gone)


def test_repeated_words(docs, made, none):
    check_repeated_words_are_gone(docs, made)
    assert repeats.remove_repeats(none, repeats.WORDS, keep_first=False).count() == 0


def test_words_twice_in_a_longer_passage(spark):
    """Made-up words: one document of each pair has the other's passage twice, each time in the same longer one."""
    rng, made = random.Random(7), {}
    draw = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    for k in range(0, 60, 2):
        passage, before, after = draw(42), draw(30), draw(30)
        longer = before + passage + after
        made[k + k % 4 // 2] = " ".join(draw(50) + passage + draw(50))
        made[k + 1 - k % 4 // 2] = " ".join(draw(40) + longer + draw(40) + longer + draw(40))
    check_repeated_words_are_gone(spark.createDataFrame(list(made.items()), "doc_id long, text string"), made)


def check_later_bytes_are_gone(docs, made):
    """Compare with a plain search for 50-byte strings that an earlier document has."""
    first, got = {}, {r.doc_id: r for r in repeats.remove_repeats(docs, repeats.BYTES, keep_first=True).collect()}
    for k, text in sorted(made.items()):
        data = (text or "").encode()
        gone = {i + j for i in range(len(data) - 49) if first.setdefault(data[i:i + 50], k) < k for j in range(50)}
        assert got[k].kept == bytes(x for i, x in enumerate(data) if i not in gone) and got[k].n_removed == len(gone)
        assert sum(s.end - s.start for s in got[k].spans) == len(gone)


def test_repeated_bytes(docs, made):
    check_later_bytes_are_gone(docs, made)


def test_later_document_has_a_passage_twice(spark):
    """Made-up letters: the later document of each pair has a passage of the earlier one twice, each time in the same longer one."""
    rng, made = random.Random(6), {}
    draw = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    for k in range(0, 80, 2):
        passage, before, after = draw(62), draw(40), draw(40)
        made[k] = draw(90) + passage + draw(90)
        made[k + 1] = draw(70) + before + passage + after + draw(70) + before + passage + after + draw(70)
    check_later_bytes_are_gone(spark.createDataFrame(list(made.items()), "doc_id long, text string"), made)


def check_groups(docs, made):
    """Compare with a search that looks at every pair."""
    lower = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
    sets = {k: [x.translate(lower) for x in words_of(t)] for k, t in made.items()}
    sets = {k: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in sets.items()}
    group = {k: k for k in sets}
    for _ in sets:
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and group[a] < group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[b] = group[a]
        if before == group:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.near_duplicates(docs).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize("slices", [1, 5])
def test_shingles_that_one_set_has_alone(spark, slices):
    sets = [(11, range(10)), (12, range(8, 20)), (12, range(8, 20)), (13, range(10)), (14, range(20, 25)), (15, [])]
    rows = spark.createDataFrame([(digest, [k << 57 for k in ks]) for digest, ks in sets], "digest long, shingles array<long>")
    got = similarity._alone(rows.repartition(3), 0.4, slices).collect()
    assert {r.digest: r.alone for r in got} == {12: 10, 14: 5}


def test_near_duplicates(docs, made, none):
    check_groups(docs, made)
    assert similarity.near_duplicates(none).count() == 0


def test_large_group_of_near_copies(spark):
    """Made-up words: one text in many versions, some with a passage of their own group, some just too far from the others."""
    rng = random.Random(8)
    base, passages = [f"w{k}" for k in range(120)], [[f"p{j}-{k}" for k in range(n)] for j, n in enumerate((6, 14, 24))]
    made = {}
    for k in range(260):
        words = list(base)
        for _ in range(rng.choice([0, 1, 2, 2, 3, 3])):
            words[rng.randrange(len(words))] = f"e{rng.randrange(400)}"
        for passage in rng.sample(passages, rng.choice([0, 1, 1, 2])):
            at = rng.choice([0, 40, len(words)])
            words[at:at] = passage
        made[k] = " ".join(words[rng.choice([0, 0, 7]):])
    check_groups(spark.createDataFrame(list(made.items()), "doc_id long, text string"), made)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(made, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    texts = [t or "" for t in made.values()]
    got = [np.frombuffer(x, "<u4").tolist() for x in tokens.Encoder(path)([t.encode() for t in texts])]
    assert got == [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]


def test_token_files_round_trip(spark, docs, made, none, tmp_path):
    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "files")
    tokens.write_token_files(docs, folder, path, segment_bytes=4000)
    got, start = {r.doc_id: r for r in tokens.read_token_files(spark, folder).collect()}, 0
    for (k, _), ids in zip(sorted(made.items()), tokens.Encoder(path)([(t or "").encode() for _, t in sorted(made.items())]), strict=True):
        assert bytes(got[k].ids) == ids + b"\2\0\0\0" and got[k].start == start
        start += got[k].n_tokens
    assert tokens.read_document(spark, folder, 8) == np.frombuffer(got[8].ids, "<u4").tolist() and tokens.read_document(spark, folder, 9) is None
    tokens.write_token_files(none, str(tmp_path / "none"), path)
    assert tokens.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing(docs, made, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    places, contents = packing.pack_documents(docs, path, capacity=256)
    rows = places.join(contents, ["doc_id", "piece"]).collect()
    whole, bins = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length and r.start == len(whole.get(r.doc_id, b"")) // 4
        whole[r.doc_id] = whole.get(r.doc_id, b"") + bytes(r.ids)
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert whole == {k: x + b"\2\0\0\0" for k, x in zip(made, tokens.Encoder(path)([(t or "").encode() for t in made.values()]), strict=True)}
    for held in bins.values():
        assert all(a[0] + a[1] == b[0] for a, b in zip(sorted(held), sorted(held)[1:])) and sum(n for _, n in held) <= 256
    assert len(bins) <= 1.03 * sum(r.length for r in rows) / 256 + 1
    assert packing.pack_documents(none, path)[0].count() == 0


def test_dominating_sets_do_not_cost_sequences():
    assert sum(n for n, _ in packing.fix_dominating({6: 2, 4: 2, 7: 1, 3: 1, 9: 1}, 10)) == 4
    assert sum(n for n, _ in packing.best_fit({5: 3, 3: 2, 2: 2}, 10)) == 3


def test_site_boilerplate(spark, none):
    pages = [(k, f"menu\nown line {k}\n\n", "a" if k % 2 else None) for k in range(40)] + [(90, "menu\nother", "b"), (91, None, "a")]
    got = {r.doc_id: r for r in lines.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert all(got[k].text == f"own line {k}\n\n" and got[k].n_dropped == 1 for k in range(40))
    assert got[90].text == "menu\nother" and got[91].text is None and lines.drop_boilerplate(none).count() == 0


def test_small_sites_lose_shared_lines(spark):
    pages = [(k, f"menu\nown line {k}", "abbccc"[k]) for k in range(6)]
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert got == {0: "menu\nown line 0"} | {k: f"own line {k}" for k in range(1, 6)}


def test_copies_are_one_page_of_their_site(spark):
    """Made-up pages: a third of the site are exact and near copies of one page, and five others share a note."""
    copied = [" ".join(f"word{10 * k + i}" for i in range(12)) for k in range(6)]
    pages = [(k, "\n".join(["menu", *copied, f"end{k % 7}"])) for k in range(35)]
    pages += [(k, f"menu\nown line {k}" + "\nshared note" * (k < 105)) for k in range(100, 170)]
    table = spark.createDataFrame([(k, text, "a") for k, text in pages], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(table).collect()}
    assert got == {k: text.replace("menu\n", "").replace("\nshared note", "") for k, text in pages}
    assert got == {r.doc_id: r.text for r in lines.clean_lines(table).collect()}


def test_benchmark_leaks_with_other_values(spark, docs, none):
    question = "If Anna has 12 apples and Anna gives 3 apples to Bob, how many of the 12 apples are left with Anna?"
    changed = question.replace("Anna", "Carla").replace("12", "40").replace("Bob", "Dan")
    mixed = "If Eva has 12 apples and Carla gives 3 apples to Bob, how many of the 11 apples are left with Dan?"
    items = spark.createDataFrame([(1, question), (2, None), (3, ""), (4, "two words")], "item_id long, text string")
    given = spark.createDataFrame([(1, f"some text. {question}"), (2, changed), (3, mixed), (4, None), (5, "just two words"), (6, "apples")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(given, items).collect()} == {(1, 1), (2, 1), (5, 4)}
    assert decontaminate.find_leaks(none, items).count() == 0 and decontaminate.find_leaks(docs, none.withColumn("item_id", F.col("n"))).count() == 0


def test_leaks_after_other_variants_and_beside_raised_digits(spark):
    """Made-up questions: an inconsistent variant comes first, and texts with raised or broken digits hold a value for each placeholder."""
    ask = lambda a, b, c: f"A farmer has {a} cows and buys {b} more cows, so how many cows does the farmer with {c} cows have now"
    items = spark.createDataFrame([(1, ask(5, 7, 5))], "item_id long, text string")
    texts = [f"{ask(2, 3, 4)}. Then again. {ask(8, 9, 8)}.", f"On m²5 and 1½5 of ª land: {ask(8, 9, 8)}.", ask(2, 3, 4), f"{ask(8, 9, 8)} {ask(2, 3, 4)}"]
    got = {r.doc_id: r.start for r in decontaminate.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()}
    assert set(got) == {0, 1, 3} and got[0] > 20 and got[3] == 0


def test_steps_are_deleted_and_results_stay(spark, docs):
    folder = lambda df: {f.rsplit("/", 1)[0].removeprefix("file://") for f in df.inputFiles()}
    tables = {t.name for t in spark.catalog.listTables()}
    with temporary(spark) as keep:
        step = stored(spark.range(5), "step")
        with temporary(spark) as keep_inner:
            inner = keep_inner(step, "inner")
        result = keep(inner, "result")
        gone = folder(step) | folder(inner)
        assert all(map(os.path.exists, gone))
    assert not any(map(os.path.exists, gone)) and result.count() == 5
    similarity.near_duplicates(docs.limit(20)).collect()
    assert {t.name for t in spark.catalog.listTables()} == tables


def test_language_on_held_out_texts(spark, none):
    rng = random.Random(2)
    parts = {"aa": ["tha", "ing", "ed ", "er "], "bb": ["ción", "os ", "ña", "llo "], "cc": ["sch", "ung ", "ß", "ein "]}
    rows = [(k, "".join(rng.choice(parts[name]) for _ in range(rng.randint(20, 400))), name) for k, name in enumerate(list(parts) * 120)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", "aa"), (902, "", None)], "doc_id long, text string, lang string")
    net = language.fit(table.where("doc_id % 3 <> 1 OR doc_id % 2 = 0"))
    got = {r.doc_id: r for r in language.predict(table, net).collect()}
    assert all(got[k].lang_pred == language.UNKNOWN for k in (900, 901, 902))
    held = [(name, got[k].lang_pred) for k, _, name in rows if k % 6 == 1]
    assert sum(a == b for a, b in held) >= 0.95 * len(held) and all(0 <= r.score <= 1 for r in got.values())
    assert language.fit(none.withColumn("lang", F.col("source"))) is None


def test_licence_inheritance(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code\nmore"), ("a/b/y.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
             ("c/z.py", "plain prose about a license and the public"), (None, None), ("a/b/c/LICENSE.txt", "Licensed under CC BY-NC 4.0."), ("a/b/c/d/q", "")]
    table = spark.createDataFrame([(k, p, t) for k, (p, t) in enumerate(files)], "doc_id long, path string, text string")
    got = {r.doc_id: (r.licence, r.inherited_from) for r in licenses.scan_licenses(table).collect()}
    assert got == {0: ("MIT", None), 1: ("MIT", "a"), 2: ("Apache-2.0", None), 3: (None, None), 4: (None, None), 5: ("CC-BY-NC-4.0", None), 6: ("CC-BY-NC-4.0", "a/b/c")}


def test_full_licence_texts(spark):
    """Full texts with a made-up holder and other line breaks, headings with the version on the next line, and plain prose."""
    files = {name: f"Copyright (c) 2020 Jo Doe\n\n{textwrap.fill(text, 60)}" for name, (text,) in licenses.TEXTS.items()}
    rows = [(name, f"{name}/LICENSE", text) for name, text in files.items()] + [(f"{name} below", f"{name}/src/a.py", "code") for name in files]
    rows += [(f"GPL-{v}.0 heading", f"h{v}/a.txt", f"GNU GENERAL PUBLIC LICENSE\n   Version {v}, {date}\n") for v, date in ((2, "June 1991"), (3, "29 June 2007"))]
    rows += [("prose", "p/LICENSE", "The copyright of this software and its source code is a matter for another day. " * 9)]
    got = {r.doc_id: r.licence for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, path string, text string")).collect()}
    assert {"BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MIT"} < set(files) and got == {k: None if k == "prose" else k.split()[0] for k, _, _ in rows}


def test_hashes_of_kept_text_are_stable(docs):
    cut = repeats.remove_repeats(docs, repeats.BYTES, keep_first=True).where("doc_id = 3").select("kept", F.sha2("kept", 256).alias("h")).first()
    assert cut.h == hashlib.sha256(cut.kept).hexdigest()


def _steps(spark, name):
    """Folders of the stored steps of this name."""
    folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), "fathom-runs", name)
    return {f for f in os.listdir(folder) if os.listdir(os.path.join(folder, f))} if os.path.isdir(folder) else set()


def test_pieces_of_passages_go_after_use(spark, docs):
    before = _steps(spark, "pieces")
    repeats.remove_repeats(docs, repeats.BYTES, keep_first=True).collect()
    assert _steps(spark, "pieces") == before


def test_single_windows_are_counted_without_a_second_shuffle(docs, monkeypatch):
    """In the last pass an anchor names one window, so neither other pieces with it nor their digests matter."""
    plans = []

    def watched(df, name):
        if name == "kinds":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(repeats, "stored", watched)
    for unit, keep_first in ((repeats.BYTES, True), (repeats.WORDS, False)):
        plans.clear()
        repeats.remove_repeats(docs, unit, keep_first)
        assert ["Window" in p for p in plans] == [True, True, False]
        assert "digest" in plans[0].splitlines()[0] and "digest" not in plans[-1].splitlines()[0]


def test_texts_and_first_shingles_go_before_sets_are_compared(spark, docs, monkeypatch):
    before, during, links = [_steps(spark, n) for n in ("similar", "shingles")], [], similarity._links

    def watched(sets, percent):
        during.extend(_steps(spark, n) for n in ("similar", "shingles"))
        return links(sets, percent)

    monkeypatch.setattr(similarity, "_links", watched)
    similarity.near_duplicates(docs).collect()
    assert during == before


def test_first_shingles_are_not_answered_set_by_set(spark, monkeypatch):
    """More slices must not give more rows: sets of one batch share the row that a slice sends back."""
    sent, grouped = [], type(spark.range(1).groupBy("id")).applyInArrow

    def watched(self, func, schema):
        out = grouped(self, func, schema)
        sent.append(out.count())
        return out

    monkeypatch.setattr(type(spark.range(1).groupBy("id")), "applyInArrow", watched)
    rng = random.Random(9)
    sets = [(k + 1, [rng.randrange(int(0.4 * 2**63)) for _ in range(40)]) for k in range(300)]
    rows = spark.createDataFrame(sets, "digest long, shingles array<long>").coalesce(1)
    for slices in (4, 16):
        sent.clear()
        got = {r.digest: r.alone for r in similarity._alone(rows, 0.4, slices).collect()}
        assert got == {k: len(s) for k, s in sets} and max(sent) <= len(sets)


def test_components_of_chains_rings_and_stars(spark):
    rng = random.Random(10)
    names = rng.sample(range(1000), 90)
    edges = [*zip(names[:40], names[1:41]), *zip(names[41:60], names[42:61]), (names[60], names[41]), *((names[61], k) for k in names[62:80]), (names[85], names[85])]
    want = {k: min(part) for part in (names[:41], names[41:61], names[61:80]) for k in part}
    got = similarity.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(want) and {r.doc_id: r.component for r in got} == want


def test_pieces_of_texts_with_signs_and_line_breaks():
    """Made-up texts: words keep their answer whatever signs and line breaks follow them, and the ids are the library's."""
    rng = random.Random(12)
    bits = ["ab", "Cd", "é", "1", " ", "\n", "\r\n", "\t", "　", ".", ",", "&&", "'s", "'", "_", "^", "`", "́", "…", "(", "<|endoftext|>"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(15))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
        want = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder([text.encode() for text in texts])] == want
        encoder([b"one wordy&&&\nwordy wordy$$ wordy"])
        asked = len(encoder.known)
        encoder([b"one\none wordy$$"])
        assert {b"&&&", b"$$"} < set(encoder.known) and len(encoder.known) - asked <= 1
