"""Operators on documents against brute force, on small texts made up for the tests."""

import collections
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from lectern.llm import decontamination
from lectern.llm.decontamination import find_leaks, without_leaks
from lectern.llm.licences import SIGNS, find_licences, known_sentences, licence_texts
from lectern.llm.repeated_sentences import remove_repeats
from lectern.llm.similar_texts import one_of_each, similar_texts

ODD = [None, "", " \n\t ", "one", "two words", "éè 日本 \U0001f600"]
SCHEMA = "doc_id long, text string, place string, size int, token string"


def frame(spark, texts):
    """Documents with further columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], SCHEMA)


def prose(rnd, n, stops=True):
    words = [rnd.choice("aeiou") + "".join(rnd.choices("bcdfgl", k=3)) + str(rnd.randint(0, 99))
             for _ in range(n)]
    return " ".join(w + ("." if stops and k % 9 == 8 else "") for k, w in enumerate(words))


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def linked(texts):
    sets = {i: shingle_set(t) for i, t in texts}
    name = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = {k: new if v == old else v for k, v in name.items()}
    return {i: (len(sets[i]), name[i]) for i in sets}


@pytest.fixture(scope="module")
def copies():
    rnd = random.Random(3)
    texts, shared = list(ODD) + ["one", "ONE", None], prose(rnd, 60)
    for size in (6, 40, 90, 100, 115, 130, 400, 900):
        base = prose(rnd, size).split()
        texts.append(" ".join(base))
        for edits in range(7):  # some stay above the threshold, some fall below, some form chains
            base = list(base)
            for _ in range(max(1, edits * size // 250)):
                base[rnd.randrange(size)] = f"edit{rnd.randint(0, 10**6)}"
            texts.append(" ".join(base))
    texts += [shared + " " + prose(rnd, rnd.randint(5, 60)) for _ in range(40)]
    rnd.shuffle(texts)
    return list(enumerate(texts))


def test_similar_texts_match_all_pairs(spark, copies):
    found = similar_texts(frame(spark, copies)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked(copies)
    assert len(found) == len(copies)


def test_a_set_that_only_leads_is_linked(spark):
    rnd, texts = random.Random(0), []
    for _ in range(6):  # which first hashes a set has depends on the words
        x, z, passage = prose(rnd, 44), prose(rnd, 44), prose(rnd, 10)
        texts += [x, f"{x} {passage}", f"{z} {passage}", f"{x} {prose(rnd, 36)}",
                  *[f"{z} {prose(rnd, 36)}" for _ in range(3)]]
    texts = list(enumerate(texts))
    expected = linked(texts)
    assert all(expected[k + 1] == (50, k) for k in range(0, len(texts), 7))
    found = similar_texts(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_one_text_stays_of_each_group(spark, copies):
    kept = one_of_each(frame(spark, copies))
    assert kept.columns == ["doc_id", "text", "place", "size", "token"]
    assert {r.doc_id for r in kept.collect()} == {name for _, name in linked(copies).values()}


def test_rows_with_null_or_repeated_ids_are_judged_one_by_one(spark):
    rnd = random.Random(11)
    a, b, c, d, e, item = [prose(rnd, 40) for _ in range(6)]
    rows = [(None, a), (None, b), (None, c), (1, c), (2, d), (2, e), (2, e), (3, d), (0, d), (None, None)]
    kept = one_of_each(frame(spark, rows))
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == collections.Counter(
        [(None, a), (None, b), (1, c), (2, e), (0, d), (None, None)])
    rows = [(None, a), (None, f"{b} {item}"), (None, None), (1, c), (1, f"{d} {item}"), (2, e), (2, e)]
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    kept = without_leaks(frame(spark, rows), benchmark)
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == collections.Counter(
        [(None, a), (None, None), (1, c), (2, e), (2, e)])


def test_leaks_are_found_whole_or_nearly(spark):
    rnd = random.Random(5)
    items = [prose(rnd, n) for n in (12, 30, 30, 60)] + ["yes", None, ""]
    edited = items[3].split()
    edited[20] = "changed"
    half = " ".join(items[3].split()[:30])
    around = [prose(rnd, 50) for _ in range(8)]
    texts = [f"{around[0]} {items[0].upper()} {around[1]}", items[1], f"{around[2]}\n{items[2]}",
             f"{' '.join(edited)} {around[3]}", f"{around[4]} {half} {around[5]}", around[6], "Yes", "yes no",
             f"{items[0]} {items[1]} {items[0]}", *ODD]
    docs = frame(spark, list(enumerate(texts)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2), (3, 3), (6, 4), (8, 0), (8, 1)}
    assert found[0, 0].word == 50 and found[0, 0].similarity == 1
    assert found[3, 3].similarity == pytest.approx(51 / 61)
    kept = without_leaks(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {0, 1, 2, 3, 6, 8}
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_equal_a_search_of_all_windows(spark):
    rnd = random.Random(8)
    items = [prose(rnd, n, stops=False) for n in (5, 8, 30, 30, 60)] + ["b a b a b a b c"]
    items.append(" ".join(items[2].split()[:15] + items[3].split()[:15]))  # parts of two others
    texts = list(ODD)
    for k in range(120):
        words = rnd.choice(items).split()
        for _ in range(rnd.choice([0, 0, 1, 2, 6])):
            words[rnd.randrange(len(words))] = f"edit{k}"
        texts.append(prose(rnd, rnd.randint(0, 30)) + " " + " ".join(words) + " " + prose(rnd, rnd.randint(0, 30)))

    def counted(words):
        return collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    want = set()
    for (d, text), (i, item) in itertools.product(enumerate(texts), enumerate(items)):
        words, own = (text or "").lower().split(), counted(item.split())
        n = len(item.split())
        parts = [counted(words[a:a + n]) for a in range(len(words))]
        if any(p and 10 * (p & own).total() >= 8 * (p | own).total() for p in parts):
            want.add((d, i))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_leaks(frame(spark, enumerate(texts)), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want) > 30


def test_only_numbers_are_sent_to_every_executor(spark, monkeypatch):
    """A document can have any number of windows, so rows with lists have no bounded size."""
    sent = []
    small_side = decontamination.small_side
    monkeypatch.setattr(decontamination, "small_side", lambda df, n: sent.append(df) or small_side(df, n))
    item = " ".join(f"w{k}" for k in range(8))
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert find_leaks(frame(spark, [(1, f"{item} {item}"), (2, "other")]), benchmark).count() == 1
    assert sent and {t for df in sent for _, t in df.dtypes} <= {"bigint", "int"}


def test_leaks_at_the_threshold_are_found(spark):
    rnd = random.Random(66)  # gives fingerprints that differ in 20 bits
    item, end = prose(rnd, 103, stops=False), prose(rnd, 11, stops=False)
    docs = frame(spark, [(1, " ".join(item.split()[:92] + end.split()))])
    found = find_leaks(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.word, r.similarity) for r in found] == [(1, 5, 0, 0.8)]


def test_later_copies_of_passages_go(spark):
    rnd = random.Random(7)
    passage, alone = prose(rnd, 54), [prose(rnd, 27) for _ in range(6)]
    texts = [(4, f"{alone[0]} {passage} {alone[1]}"), (2, f"{alone[2]}\n{passage}"), (7, passage),
             (9, f"{alone[3]} Yes. No. Yes. No."), (10, f"{alone[4]} Yes. No. Yes. No."),
             (11, f"{alone[5]} {passage} {passage}"), *enumerate(ODD, 20)]
    cleaned = {r.doc_id: r for r in remove_repeats(frame(spark, texts)).collect()}
    assert {i: r.text for i, r in cleaned.items()} == dict(texts) | {
        4: f"{alone[0]} {alone[1]}", 7: "", 11: alone[5]}
    assert cleaned[4].removed_sentences == list(range(3, 9))
    assert cleaned[2].removed_sentences is None
    same = frame(spark, [(1, passage), (1, passage)])
    assert [r.text for r in remove_repeats(same).collect()] == [passage, passage]


def test_licences_from_sentences(spark):
    header = """/* Copyright 2020 A. Nobody
     * Licensed under the Apache License, Version 2.0 (the "License");
     * you may not use this file except in compliance with the License.
     * You may obtain a copy of the License at
     *     http://www.apache.org/licenses/LICENSE-2.0 */"""
    texts = [header, "some text\nReleased under the MIT Licence.\nmore", "SPDX-License-Identifier: MIT",
             "The above copyright notice and this permission notice shall be included in all copies or "
             "substantial portions of the Software.", "my license to talk", *ODD]
    found = {r.doc_id: (r.licences, r.unused) for r in find_licences(frame(spark, enumerate(texts))).collect()}
    assert found == {0: (["Apache-2.0"], []), 1: (["MIT"], []), 2: (["MIT"], []), 3: ([], ["MITInclusion"])}


def test_every_licence_sentence_is_found_in_a_text(spark):
    known = licence_texts()
    texts = [f"Some words. {sentence}\nMore words." if sentence[-1] in ".;:" else sentence for sentence, _ in known]
    found = {r.doc_id: r.sentences for r in find_licences(frame(spark, enumerate(texts))).collect()}
    assert found == {k: [name] for k, (_, name) in enumerate(known)}


def test_notices_as_licences_give_them(spark):
    gnu = """ * This {} is free software{} you can redistribute it and/or
 * modify it under the terms of the GNU {}General Public
 * License as published by the Free Software Foundation{} either
 * version {} of the License, or (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful."""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    texts = [gnu.format("program", ":", "", ",", "3"), gnu.format("program", ";", "", ";", "2"),
             gnu.format("library", ";", "Lesser ", ";", "2.1"), gnu.format("program", ":", "Affero ", ",", "3"),
             mpl, mpl.replace("v. 2.0", "v.\n * 2.0")]
    found = {r.doc_id: (r.licences, r.unused) for r in find_licences(frame(spark, enumerate(texts))).collect()}
    assert found == {k: ([name], []) for k, name in enumerate(
        ["GPL-3.0-or-later", "GPL-2.0-or-later", "LGPL-2.1-or-later", "AGPL-3.0-or-later", "MPL-2.0", "MPL-2.0"])}


def test_repeated_notices_and_whole_licences(spark):
    mit = "Released under the MIT License."
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    third = """
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software without
   specific prior written permission.
"""
    gpl = "Licensed under the GNU General Public License, version 3."
    texts = [f"{mit} {mit}", f"{mit}\n{gpl}\n{mit} {mit}", bsd, bsd + third, bsd + third + bsd + third + bsd,
             f"{gpl}\nSPDX-License-Identifier: GPL-3.0-only", f"Words and words. {mit} " * 20_000]
    found = {r.doc_id: (r.licences, r.unused) for r in find_licences(frame(spark, enumerate(texts))).collect()}
    assert found == {k: (names, []) for k, names in enumerate([
        ["MIT"], ["MIT", "GPL-3.0-only"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["BSD-3-Clause", "BSD-2-Clause"],
        ["GPL-3.0-only"], ["MIT"]])}


def test_every_licence_sentence_has_a_sign():
    missing = [s for s in known_sentences() if not any(sign in s for sign in SIGNS)]
    assert not missing


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, [(1, "x")]).where(F.lit(False))
    for job in (similar_texts, one_of_each, remove_repeats, find_licences):
        assert job(none).count() == 0
    assert collections.Counter(r.component_id for r in similar_texts(
        frame(spark, [(None, "a b c d e f"), (3, "a b c d e f")])).collect()) == {None: 1, 3: 1}
