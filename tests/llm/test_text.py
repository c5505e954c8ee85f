"""Text operators against the libraries and brute force, on small made-up rows with odd ones among them."""

import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointerflow.llm import (
    byte_bpe, fingerprints, language, licences, packing, quality, sampling, token_counts, url_rules,
)
from pointerflow.llm.merges import MergeRules

VOCABULARIES = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", " \n\t ", "a", "two  words\n\n here ", "ñandú 日本 😀😀\r\n", "<|endoftext|> <s> it's <|endoftext|>x",
       "x" * 30_000, " " * 50, "12345 3.14!!", "\x00  é", "▁▁ x"]


def made_up_texts(n=60, seed=2):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéstion") for _ in range(rng.randint(1, 9)))
    return [rng.choice([" ", "\n", "  "]).join(word() for _ in range(rng.randint(1, 900))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash", i) for i, text in enumerate(ODD + made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, length long").repartition(4)


def test_token_counts_equal_the_library(documents):
    import sentencepiece

    path = os.path.join(VOCABULARIES, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = documents.select("text", token_counts.count_tokens(F.col("text"), path).alias("n")).collect()
    assert [r.n for r in rows] == [len(library.encode(r.text or "")) for r in rows]


def test_state_maps_of_any_chunks_give_the_same_count():
    transducer = token_counts.compile_transducer(os.path.join(VOCABULARIES, "piece_bpe_32k.model"))
    for text in [t for t in ODD if t and len(t) < 100] + made_up_texts(5):
        assert len({transducer.count(text, chunk) for chunk in (3, 17, 1 << 20)}) == 1


def test_byte_level_tokens_equal_the_library_and_decode_to_the_text(documents):
    from tokenizers import Tokenizer

    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoded = documents.select("text", byte_bpe.encode(F.col("text"), path).alias("ids"))
    for row in encoded.withColumn("decoded", byte_bpe.decode(F.col("ids"), path)).collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_every_token_is_packed_once_without_gaps(documents):
    from tokenizers import Tokenizer

    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids + [2] for r in documents.collect()}
    pieces = documents.select("doc_id", F.inline(packing.cut(packing.document_ids(F.col("text"), path, 2), 256)))
    rows = packing.pack(pieces, groups=3, capacity=256).collect()
    found, used = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes())
        found[r.doc_id] += piece
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == ids
    for places in used.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(map(len, ids.values())) / (256 * len(used)) > 0.97


def test_fingerprints_compare_equal_edited_and_other_texts(documents):
    with_next = fingerprints.with_next(documents.select("doc_id", "text"), "doc_id", ["text"], groups=7)
    texts = dict(documents.select("doc_id", "text").collect())
    assert {r.doc_id: r.next_text for r in with_next.collect()} == {i: texts[(i - 1) % len(texts)] for i in texts}

    sketched = fingerprints.with_sketch(documents, "text", "sketch").collect()
    for row in sketched:
        words = (row.text or "").split()
        assert bool(row.sketch) == bool((row.text or "").strip(" \t\n\r\f\x0b")) and row.words == "clash"
        assert len(row.sketch) <= max(1, len(words))
    kept = [(len(r.sketch), len(r.text.split()) - 4) for r in sketched if r.text and len(r.text.split()) > 400]
    assert 0.22 < sum(k for k, _ in kept) / sum(n for _, n in kept) < 0.28


def test_estimates_from_fingerprints_are_near_the_exact_shares(spark):
    """Pairs of made-up texts of very unequal lengths, with none to all words in common."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    rows = []
    for size in (1, 4, 5, 9, 30, 67, 68, 150, 600, 5000):
        for length in (size, 3 * size, 4000 + size):
            whole = [word() for _ in range(length)]
            for share in (0, 0.3, 0.8, 1):
                part = whole[:int(share * size)] + [word() for _ in range(size - int(share * size))]
                rows.append((" ".join(part), " ".join(whole)))
    rows += [("", "a b"), (None, ""), ("a b", None)]
    pairs = fingerprints.with_sketch(spark.createDataFrame(rows, "a string, b string"), "a", "part")
    found = fingerprints.with_sketch(pairs, "b", "whole").select(
        "a", "b", fingerprints.likeness(F.col("part"), F.col("whole")).alias("likeness"),
        fingerprints.containment(F.col("part"), F.col("whole")).alias("containment")).collect()

    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    unknown, errors = 0, []
    for row in found:
        a, b = shingles(row.a), shingles(row.b)
        likeness = len(a & b) / len(a | b) if a | b else 1.0
        containment = len(a & b) / len(a) if a else 1.0
        if max(len(a), len(b)) < fingerprints.LEAST_KEPT:
            assert (row.likeness, row.containment) == (likeness, containment)
        errors.append(row.likeness - likeness)
        unknown += row.containment is None
        if row.containment is not None and (len(a) > 60 or containment in (0, 1)):
            assert abs(row.containment - containment) < 0.2, (len(a), len(b), row)
        assert row.containment is not None or len(a) < 20 < 1000 < len(b)
    assert np.abs(errors).max() < 0.16 and np.mean(np.abs(errors)) < 0.03 and unknown < len(rows) / 5


def test_licences_are_found_in_any_spelling(spark):
    mit = "MIT Licence\n\nCopyright (c) 2020 Somebody Made Up\n\n" + "\n\n".join(licences.TEXTS["MIT"]).lower()
    cases = {
        mit: (["MIT"], True), "Made-up words.\nreleased under THE mit licence\nMore.": (["MIT"], False),
        "This work is licensed under the GNU General Public License, version 3.": (["GPL-3.0"], True),
        "Licensed under CC BY-NC 4.0.\nText.\nLicensed under the Apache License, Version 2.0.":
            (["Apache-2.0", "CC-BY-NC-4.0"], False),
        "The licence of this text is under discussion.": ([], False), "": ([], False), None: ([], False),
    }
    rows = [(i, text, "clash") for i, text in enumerate(cases)]
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, text string, licences string")).collect()
    assert {r.doc_id: (r.licences, r.whole_text) for r in found} == dict(enumerate(cases.values()))


def test_full_texts_and_file_headers_of_every_licence_are_found(spark):
    """The copyright lines and the words around the texts are made up for the test."""
    bsd = lambda name, kind: f"{name}\n\nCopyright (c) 2020, Somebody Made Up\nAll rights reserved.\n\n" + "\n\n".join(
        licences.TEXTS[kind])
    full = {file.stem: file.read_text() for file in licences.LONG_TEXTS.glob("*.txt")} | {
        "BSD-2-Clause": bsd("BSD 2-Clause License", "BSD-2-Clause"), "BSD-3-Clause": bsd("", "BSD-3-Clause")}
    assert full.keys() | {"MIT", "ISC"} == licences.NAMES.keys()
    cases = [(text, licence, True) for licence, text in full.items()]
    # As one paragraph of a comment, with other line breaks.
    for licence, text in full.items():
        lines = textwrap.wrap(re.sub(r"(?mi)^( *copyright \(c\)|all rights reserved).*$", "", text), 60)
        cases.append(("x = 1\n\n# " + "\n# ".join(lines) + "\n\ny = 2", licence, False))
    apache = """#
# Copyright 2020 Somebody Made Up
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     https://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.
"""
    gnu = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the {0} as published by
    the Free Software Foundation, either version {1} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful.
"""
    cases += [(apache, "Apache-2.0", True)]
    cases += [(gnu.format(*name), licence, False) for licence, name in licences.GNU_NAMES.items()]
    cases += [("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the "
               "MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
               "MPL-2.0", True)]
    rows = [(i, text) for i, (text, *_) in enumerate(cases)]
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {r.doc_id: (r.licences, r.whole_text) for r in found}
    assert found == {i: ([licence], whole) for i, (_, licence, whole) in enumerate(cases)}


def test_the_longest_site_rule_wins(spark):
    rules = [url_rules.site_rule("allow", "com/"), url_rules.site_rule("block", "example.com/en/"),
             url_rules.site_rule("allow", "www.example.com/en/"), *url_rules.GENERAL_RULES]
    cases = {
        "https://Example.COM/en/1?x#y": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"), "http://a.org/x/login?q=1": ("a.org", "/x/login", None, "block"),
        "http://a.org/x.example.com/en/": ("a.org", "/x.example.com/en/", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    index = url_rules.index_rules(rules, url_rules.token_counts(pages, rules))
    found = pages.select(url_rules.verdicts(F.col("url"), index).alias("f")).select("f.*").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(cases.values())


def test_unwanted_sites_are_blocked_where_no_site_rule_decides(spark):
    """The addresses are made up for the test."""
    blocked = [
        "https://m.adult-a.test/en/1", "http://a.test/free/porn/2", "http://xxx.a.test", "https://Casino-b.test/x",
        "http://www.best-bets.test/", "http://a.test/online-casino?x", "http://cheap-pills.test/de/",
        "http://a.test/buy_viagra", "http://my-pharmacy.test:80/", "https://spam-c.test/en/3",
    ]
    allowed = [
        "http://a.test/books/young-adult/1", "http://a.test/mail/what-is-spam", "http://a.test/history/of-poker",
        "http://adulthood.test/", "http://alphabets.test/pills", "http://essex.test/", "http://a.test/?q=casino",
    ]
    rules = [url_rules.site_rule("allow", "good.test/"), *url_rules.GENERAL_RULES]
    pages = spark.createDataFrame([(u,) for u in [*blocked, *allowed, "http://casino.good.test/"]], "url string")
    index = url_rules.index_rules(rules, url_rules.token_counts(pages, rules))
    found = pages.select("url", url_rules.verdicts(F.col("url"), index).alias("f")).select("url", "f.*").collect()
    assert [r.url for r in found if r.verdict == "block"] == blocked
    assert all(r.rule is None and r.pattern for r in found if r.verdict == "block")


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ka", "ro", "mi", "tun"], "bb": ["che", "lü", "wor", "sti"]}
    rows = [(i, " ".join(rng.choice(s) + rng.choice(s) for _ in range(rng.randint(3, 60))), lang)
            for i, (lang, s) in enumerate(list(syllables.items()) * 60)]
    texts = spark.createDataFrame(rows + [(1000, None, "aa"), (1001, "12 !", "aa"), (1002, "karo", None)],
                                  "doc_id long, text string, lang string")
    apart = sampling.held_out("doc_id", 4, 2)
    model = language.fit(texts.where(~apart))
    found = {r.doc_id: (r.lang, r.f) for r in
             texts.select("doc_id", "lang", apart.alias("apart"), language.predict(F.col("text"), model).alias("f")).collect()}
    assert found[1000][1].lang_pred == found[1001][1].lang_pred == "und"
    known = [lang == f.lang_pred for i, (lang, f) in found.items() if i < 1000]
    assert np.mean(known) > 0.97 and all(0 <= f.score <= 1 for _, f in found.values())
    none = language.fit(texts.where("false"))
    assert texts.select(language.predict(F.col("text"), none).alias("f")).where("f.lang_pred <> 'und'").count() == 0


def test_texts_in_languages_left_out_of_training_are_rejected(spark):
    """Made-up languages, of which only two are learned; one of the others shares most letters with these.

    Some of the known texts hold keys and numbers, all made up for the test.
    """
    rng = random.Random(6)
    syllables = {"aa": ["ka", "ro", "mi", "tun", "sel"], "bb": ["che", "lü", "wor", "sti", "and"],
                 "cc": ["mo", "kor", "nit", "la", "sut"], "dd": ["жи", "зна", "мо", "ря", "ле"]}

    def text(lang, words):
        return " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))

    key = lambda: ' key = "' + "".join(rng.choice("0123456789abcdef") for _ in range(24)) + '" 4111 1111 !!!'
    known = [(i, text(lang, rng.randint(3, 90)) + (key() if i % 8 == 0 else ""), lang)
             for i, lang in enumerate(["aa", "bb"] * 150)]
    model = language.fit(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert 0.01 < model.temperature < 20
    cases = [(lang, words, text(lang, words)) for lang in syllables for words in (4, 40, 40, 4000)]
    cases += [("aa", 41, text("aa", 40) + key())]
    cases += [("mixed", 90, text("aa", 40) + ". " + text("bb", 50))]
    found = spark.createDataFrame(cases, "lang string, words int, text string").select(
        "lang", "words", language.predict(F.col("text"), model).alias("f")).select("lang", "words", "f.*").collect()
    for row in found:
        if row.lang in ("aa", "bb"):
            assert row.lang_pred == row.lang and row.score > 0.5, row
        if row.words > 4:
            assert (row.known > 0.5) == (row.lang in ("aa", "bb", "mixed")), row
            assert row.score <= row.known


def test_quality_is_learned_and_empty_labels_are_harmless(spark):
    good = made_up_texts(80, seed=8)
    rows = [(i, text if i % 2 else text.upper().replace(" ", "!! "), "clash") for i, text in enumerate(good)]
    texts = spark.createDataFrame(rows + [(900, None, ""), (901, "", "")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(900, None)], "doc_id long, quality int")
    model = quality.fit(texts, labels)
    found = {r.doc_id: r.s for r in texts.select("doc_id", quality.score(F.col("text"), model).alias("s")).collect()}
    assert np.mean([(found[i] >= 0.5) == bool(i % 2) for i in range(50, 80)]) > 0.9
    assert all(0 <= s <= 1 for s in found.values())
    blank = quality.fit(texts, labels.where("false"))
    assert texts.select(quality.score(F.col("text"), blank).alias("s")).where("s <> 0.5").count() == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert licences.scan(empty).count() == 0
    assert fingerprints.with_next(empty, "doc_id", ["text"], 3).count() == 0
    pieces = empty.select("doc_id", F.inline(packing.cut(F.array().cast("array<int>"))))
    assert packing.pack(pieces, 2).count() == 0


def test_pairs_stay_apart_just_if_replayed_merges_leave_them():
    """Random rules, among them ones whose parts merge later than the whole."""
    draw = random.Random(5)

    def replay(ranks: dict, text: str) -> list[str]:
        parts = list(text)
        while known := [(ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]:
            at = min(known)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    for _ in range(60):
        tokens, pairs = ["a", "b", "c"], []
        for _ in range(12):
            pairs.append((draw.choice(tokens), draw.choice(tokens)))
            tokens.append("".join(pairs[-1]))
        ranks = {pair: draw.randrange(20) for pair in pairs if len("".join(pair)) < 9}
        rules = MergeRules(ranks)
        for left in {"", *tokens}:
            for right in set(tokens):
                expected = [token for token in (left, right) if token]
                assert rules.compatible[left, right] == (replay(ranks, left + right) == expected)
