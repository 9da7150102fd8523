"""The corpus operators on rows made up for these tests, against brute-force versions."""

import hashlib
import math
import random
import re
from collections import Counter
from pathlib import Path
from re._constants import ASSERT_NOT, BRANCH, IN, LITERAL, MAX_REPEAT, MIN_REPEAT, RANGE, SUBPATTERN
from re._parser import parse

import pytest
import xxhash
from pyspark.sql import functions as F

from pricewatch.llm import (decontamination, language_model, license_rules, license_scan, link_graph, quality_rules,
                            relative_parse, simhash, suffix_array)
from pricewatch.llm.word_hashes import hash_text_words
from pricewatch.sources import storage

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n, vocabulary=500):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: shared passages, copies, repeated lines, one very long text, and odd rows."""
    rng = random.Random(1)
    passage, other = prose(rng, 70), prose(rng, 49)
    texts = [" ".join(prose(rng, rng.randrange(1, 200))) for _ in range(60)]
    texts += [" ".join(prose(rng, 30) + passage + prose(rng, rng.randrange(40))) for _ in range(12)]
    texts += [" ".join(other + prose(rng, 5)) for _ in range(5)] + [texts[3], texts[3], texts[65], texts[65] + " end"]
    texts += [None, "", " \n\t ", "one", "a b a b a b a b\na b a b\n a b a b", "é è ê ### $5 <b>", " ".join(prose(rng, 30_000))]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def empty(docs):
    return docs.where("false")


def clashing(docs):
    """Extra columns named like those that operators make."""
    return docs.withColumns({c: F.lit("x") for c in ("row", "words", "n_words", "failures", "key_", "component", "seed", "pattern", "size")})


def test_quality_measures_equal_brute_force(docs, texts):
    for r in quality_rules.rule_ledger(clashing(docs)).collect():
        text = texts[r.doc_id] or ""
        words = WORDS.findall(text)
        places = {}
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i:i + 3]), []).append(i)
        repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (r.failures & 1 > 0) == (len(words) < 50)
        assert (r.failures & 2 > 0) == (100 * len(repeated) > 50 * len(words))
    assert quality_rules.rule_ledger(empty(docs)).count() == 0


def test_insults_of_each_language_are_learned_from_labels(spark):
    """The texts and their insults are made up for the test."""
    rng = random.Random(8)
    bad = {"fr": ["zutalor", "vilénix"], "de": ["grimmbold", "schurkox"]}
    rows = [(i, " ".join(prose(rng, 60) + (bad[lang] if i % 4 == 0 else ["Grimmbold", "schurkox"] if lang == "fr" else [])), lang)
            for i in range(200) for lang in [("fr", "de")[i // 4 % 2]]]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    insults = quality_rules.learn_insults(corpus, labels)
    assert insults == {lang: sorted(words) for lang, words in bad.items()}
    unseen = labels.where(quality_rules.held_out(F.col("doc_id")))
    found = quality_rules.rule_ledger(corpus, insults=insults).join(unseen, "doc_id").collect()
    bit = 1 << [rule.name for rule in quality_rules.RULES].index("insults")
    assert {r.toxic for r in found} == {0, 1} and all(bool(r.failures & bit) == bool(r.toxic) for r in found)


def test_ablation_counts_documents_that_one_rule_removes(docs):
    ledger = quality_rules.rule_ledger(docs)
    rows = {r.rule: (r.failed, r.removed_by_it_alone) for r in quality_rules.ablation(ledger, "base-1").collect()}
    bits = [r.failures & 3 for r in ledger.collect()]
    assert rows["few_words"] == (sum(b & 1 for b in bits), bits.count(1))


def test_simhash_fingerprints_and_components(docs, texts):
    def brute(text):
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not words:
            return 0
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = {r.id: r for r in simhash.near_duplicates(clashing(docs)).collect()}
    prints = {i: brute(t) for i, t in texts.items()}
    assert {i: r.fp % 2**64 for i, r in found.items()} == prints
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    assert {i: r.component for i, r in found.items()} == root
    assert simhash.near_duplicates(empty(docs)).count() == 0


@pytest.mark.parametrize("bucket_rows", [10, 20_000])
def test_fingerprints_near_each_other_are_linked_whatever_the_bucket_size(spark, bucket_rows):
    rng = random.Random(2)
    prints = {0}
    for _ in range(40):
        fp = rng.getrandbits(64)
        for _ in range(12):
            fp ^= sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))})
            prints.add(fp)
    prints = sorted(prints)
    rows = [(fp - 2**64 if fp >> 63 else fp, i) for i, fp in enumerate(prints)]
    links = simhash.near_links(spark.createDataFrame(rows, "fp long, node long"), 3, bucket_rows).collect()

    def components(pairs):
        root = list(range(len(prints)))
        def top(i):
            while root[i] != i:
                i = root[i]
            return i
        for a, b in pairs:
            x, y = sorted((top(a), top(b)))
            root[y] = x
        return [top(i) for i in range(len(prints))]

    near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert components((r.src, r.dst) for r in links) == components(near)


def test_one_document_of_each_near_duplicate_group_stays(spark, docs):
    kept = simhash.drop_near_duplicates(clashing(docs.unionByName(docs)))
    groups = {r.component for r in simhash.near_duplicates(docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)
    assert kept.columns == clashing(docs).columns
    no_ids = spark.createDataFrame([(None, "a b c d"), (None, "e f g h"), (None, "e f g h")], "doc_id long, text string")
    assert sorted(r.text for r in simhash.drop_near_duplicates(no_ids).collect()) == ["a b c d", "e f g h"]


def test_passages_of_earlier_documents_are_removed(docs, texts):
    seen, expected = {}, {}
    for id_, text in sorted(texts.items()):
        words = WORDS.findall(text or "")
        gone = set()
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i:i + 50]), id_) < id_:
                gone.update(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[id_] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = relative_parse.drop_copied_passages(clashing(docs)).collect()
    assert {r.id: (r.n_words, sum(s.end - s.start for s in r.spans), hashlib.sha256(r.text.encode()).hexdigest())
            for r in found} == expected
    assert sum(n for _, n, _ in expected.values()) > 700
    assert relative_parse.drop_copied_passages(empty(docs)).count() == 0


def test_repeated_passages_are_found_in_every_document_that_holds_them(docs, texts):
    holders = {}
    for id_, text in texts.items():
        words = WORDS.findall(text or "")
        for i in range(len(words) - 49):
            holders.setdefault(tuple(words[i:i + 50]), {}).setdefault(id_, i)
    expected = {id_ for found in holders.values() if len(found) > 1 for id_ in found}
    rows = suffix_array.repeated_passages(clashing(docs)).collect()
    assert {r.id for r in rows} == expected
    for r in rows:
        passage = " ".join(WORDS.findall(texts[r.id])[r.first_word:r.first_word + 50])
        assert r.n_words >= 50 and any(passage in " ".join(WORDS.findall(texts[o] or "")) for o in texts if o != r.id)
    assert suffix_array.repeated_passages(empty(docs)).count() == 0


def test_benchmark_passages_are_found_with_substituted_words(spark, docs):
    rng = random.Random(3)
    item = [f"bench{i}" for i in range(30)]
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    half = [w if i % 2 else "other" for i, w in enumerate(item)]
    rows = [(1, " ".join(prose(rng, 40) + item)), (2, "Said: " + ", ".join(changed).upper() + "."), (3, " ".join(half)),
            (4, " ".join(item[12:] + prose(rng, 20_000))), (5, None), (6, " ".join(item[:5])), (None, " ".join(item))]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item)), (9, None), (10, "too short")], "item_id long, text string")
    for seeds_at_once in (20, 100_000):
        leaks = decontamination.find_leaks(corpus, bench, seeds_at_once=seeds_at_once).collect()
        assert sorted((r.id or 0, r.item_id) for r in leaks) == [(i, item_id) for i in (0, 1, 2, 4) for item_id in (7, 8)]
    assert sorted(r.doc_id for r in decontamination.drop_leaks(corpus.unionByName(corpus), bench).collect()) == [3, 3, 5, 5, 6, 6]
    assert decontamination.find_leaks(docs, bench.where("false")).count() == 0
    assert decontamination.find_leaks(corpus.where("false"), bench).count() == 0


@pytest.mark.parametrize("n_words", [20, 38, 59])
def test_passages_with_every_fifth_word_replaced_are_found_wherever_that_starts(spark, n_words):
    rng = random.Random(7)
    item = [f"bench{i}" for i in range(n_words)]
    rows = [(first, " ".join(prose(rng, 10 * first) + ["other" if i % 5 == first else w for i, w in enumerate(item)] + prose(rng, 9)))
            for first in range(5)]
    leaks = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.id: r.similarity for r in leaks} == {first: pytest.approx(11 / 13) for first in range(5)}
    assert all(10 * r.id <= r.first_word < 10 * r.id + n_words for r in leaks)


def test_equal_short_and_repetitive_benchmark_items_are_all_found(spark):
    rng = random.Random(11)
    item, short = prose(rng, 20), ["six", "made", "up", "words", "of", "one"]
    # The seed "la la la la la la" stands at three places of the refrain; only the middle one has these words around it.
    refrain = ["la"] * 6 + ["one", "two", "three", "four"] + ["la"] * 6 + ["five", "six", "seven", "eight", "nine", "ten", "more"] + ["la"] * 6
    items = [(1, item), (2, item), (3, item), (4, short), (5, refrain), (6, ["too", "short"]), (7, ["la"] * 5000), (7, ["la"] * 5000)]
    docs = [(1, prose(rng, 30) + item), (2, short), (3, prose(rng, 5) + refrain[6:10] + ["la"] * 6 + refrain[16:19]),
            (4, ["too", "short"]), (5, prose(rng, 50)), (6, ["la"] * 3000), (7, [])]
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in rows], f"{name} long, text string")
    leaks = decontamination.find_leaks(table(docs, "doc_id"), table(items, "item_id")).collect()
    assert sorted((r.id, r.item_id, r.similarity) for r in leaks) == [(1, 1, 1.0), (1, 2, 1.0), (1, 3, 1.0), (2, 4, 1.0), (3, 5, 1.0), (6, 7, 1.0)]


def test_license_labels_and_places(spark):
    rows = [(1, "Released under the MIT License. The  Apache-License, too: mit\nlicense"), (2, None), (3, ""),
            (4, "GNU General Public License, version 3"), (5, "summit license, mit licenses"),
            (6, "SPDX-License-Identifier: BSD-3-Clause"), (7, "Licensed under CC BY-NC 4.0. " + "word " * 50_000)]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    one = found[1]
    assert (one.n_words, one.n_base, one.first_word, one.last_word, one.base_labels) == (11, 3, 3, 9, "apache,mit")
    assert (found[2].n_words, found[2].n_base, found[2].first_word, found[2].labels) == (0, 0, None, "")
    assert found[4].base_labels == "gpl" and found[4].labels == "gpl,gpl-3.0"
    assert found[5].n_base == 0
    assert found[6].labels == "bsd-3-clause" and found[7].labels == "cc-by-nc-4.0"


def a_match(rng, parsed):
    """A random string that a parsed regular expression matches."""
    out = ""
    for op, value in parsed:
        if op is LITERAL:
            out += chr(value)
        elif op is IN:
            kind, first = rng.choice(value)
            out += chr(first) if kind is LITERAL else chr(rng.randint(*first)) if kind is RANGE else "x"
        elif op is BRANCH:
            out += a_match(rng, rng.choice(value[1]))
        elif op in (MAX_REPEAT, MIN_REPEAT):
            out += "".join(a_match(rng, value[2]) for _ in range(rng.randint(value[0], min(value[1], value[0] + 12))))
        elif op is SUBPATTERN:
            out += a_match(rng, value[3])
        else:
            assert op is ASSERT_NOT
    return out


def test_no_text_that_a_license_rule_matches_lacks_its_keywords():
    rng, scanner = random.Random(6), license_scan.Scanner()
    for rule, pattern in scanner.rules:
        parsed = parse(rule.pattern)
        for _ in range(300):
            text = a_match(rng, parsed)
            assert pattern.search(text.encode()) and set(rule.keywords) & set(text.split()), (rule.label, text)
    for text, label in [("Released under GPL3", "gpl-3.0"), ("License: Apache2", "apache-2.0"), ("MPL2", "mpl-2.0"), ("EPL2", "epl-2.0")]:
        assert label in scanner.scan(text.encode())[5].split(",")


TAGS = """0BSD AFL-3.0 AGPL-3.0-only Apache-1.1 Apache-2.0 Artistic-1.0 Artistic-2.0 BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause
BSD-3-Clause BSD-4-Clause BSL-1.0 BUSL-1.1 CC0-1.0 CDDL-1.0 CECILL-2.1 CPL-1.0 ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.2 GFDL-1.3-or-later GPL-1.0-only
GPL-2.0-or-later GPL-3.0-only HPND IPL-1.0 ISC LGPL-2.0-only LGPL-2.1-or-later LGPL-3.0-only LGPL LPPL-1.3c MIT-0 MIT MPL-1.1 MPL-2.0
MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0 ODC-By-1.0 OFL-1.1 OpenSSL OSL-3.0 PHP-3.01 PostgreSQL Python-2.0 QPL-1.0 Ruby SSPL-1.0
Unicode-DFS-2016 Unlicense UPL-1.0 Vim W3C WTFPL Zlib ZPL-2.1""".split()


def test_every_license_is_found_by_its_identifier():
    scanner = license_scan.Scanner()
    names = [label for label, _, _ in license_rules.NAMES]
    assert len(TAGS) == len(names)
    creative = [f"CC-BY{terms}-{number}" for terms in ("", "-NC", "-NC-ND", "-NC-SA", "-ND", "-SA") for number in ("1.0", "2.0", "2.5", "3.0", "4.0")]
    for tag, label in [*zip(TAGS, names), *((tag, tag.lower()) for tag in creative)]:
        for text in (f"// SPDX-License-Identifier: {tag}\nint x;", f"This file is licensed under {tag}, see below."):
            assert [d["label"] for d in scanner.scan(text.encode())[7]] == [label], text
    for text, labels in [("Licensed under the GPL.", "gpl"), ("released under AFL 2.1", ""), ("available under Python", ""),
                         ("MIT and Ruby", ""), ("Licensed under MIT. 2020 ff", "mit")]:
        assert scanner.scan(text.encode())[5] == labels, text


GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License
as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
BSD_TEXT = """Copyright (c) 2020, Universität Zürich. All rights reserved.
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution."""
NOTICES = [
    (GNU_NOTICE.format("General Public", "2"), "gpl,gpl-2.0"), (GNU_NOTICE.format("General Public", "3"), "gpl,gpl-3.0"),
    (GNU_NOTICE.format("Lesser General Public", "2.1"), "gpl,lgpl-2.1"), (GNU_NOTICE.format("Lesser General Public", "3"), "gpl,lgpl-3.0"),
    (GNU_NOTICE.format("Library General Public", "2"), "gpl,lgpl-2.0"), (GNU_NOTICE.format("Affero General Public", "3"), "agpl-3.0,gpl"),
    ("GNU Lesser General Public License v3.0", "gpl,lgpl-3.0"), ("GNU General Public License v2.0", "gpl,gpl-2.0"),
    ("See the GNU General Public License. 3. You may copy it.", "gpl"), ("GNU Lesser General Public License", "gpl,lgpl"),
    ("GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007. Everyone is permitted to copy and distribute verbatim copies "
     "of this license document, but changing it is not allowed.", "gpl,lgpl-3.0"),
    ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
     "apache,apache-2.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
    ("MIT License. Copyright (c) 2020 A. Author. All rights reserved. Permission is hereby granted, free of charge, to any person "
     "obtaining a copy of this software and associated documentation files", "mit"),
    (BSD_TEXT, "bsd-2-clause"),
    (BSD_TEXT + "\n3. Neither the name of the Universität Zürich nor the names of its contributors may be used to endorse or promote", "bsd-3-clause"),
    ("CC-BY-SA-2.5", "cc-by-sa-2.5"), ("Creative Commons Attribution-ShareAlike 3.0 Unported License", "cc-by-sa-3.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "cc-by-nc-4.0"),
    ("CC BY-SA", "cc-by-sa-4.0"), ("CC BY 2.1", ""), ("© 2020 Company. All rights reserved.", "proprietary"),
]


def test_standard_notices_have_exactly_their_own_labels():
    scanner = license_scan.Scanner()
    assert [(text, scanner.scan(text.encode())[5]) for text, _ in NOTICES] == NOTICES


def test_better_detections_suppress_those_within_them():
    outer, inner, apart = (-1, -6, 2, 10, "a", 0.9), (0, -2, 3, 12, "b", 0.6), (0, -3, 4, 14, "c", 0.6)
    assert license_scan.surviving([inner, apart, outer]) == [outer, apart]


def test_trust_and_distrust_flow_along_links(spark):
    page = lambda to: f'<a href="https://{to}/x">to</a> <a href="/own">own</a>'
    rows = [(1, "http://good.org/fr/1", page("friend.com")), (2, "http://friend.com/a", page("friend2.com")),
            (3, "http://friend2.com/", ""), (4, "http://spam.net/a", ""), (5, "http://farm.com/b?x#y", page("spam.net")),
            (6, None, None), (7, "no address", "x"), (8, "HTTP://Sub.Example.NET/en/a?b", ""), (9, "http://a.example.com/de/", "")]
    found = {r.id: r for r in link_graph.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: r.verdict for i, r in found.items()} == {1: "allow", 2: "allow", 3: "allow", 4: "block", 5: "block", 6: "allow",
                                                        7: "allow", 8: "allow", 9: "block"}
    assert (found[8].host, found[8].path, found[8].rule) == ("sub.example.net", "/en/a", "example.net/en/")
    assert (found[5].host, found[5].path, found[5].rule) == ("farm.com", "/b", None) and found[6].host == found[7].path == ""


def test_one_bad_link_among_many_does_not_block_a_host(spark):
    links = lambda *hosts: " ".join(f'<a href="http://{h}/">x</a>' for h in hosts)
    rows = [(1, "http://clean.com/a", links("spam.net", *[f"shop{i}.com" for i in range(30)])), (2, "http://fan.com/", links("clean.com")),
            (3, "http://farm.com/", links("farm2.com")), (4, "http://farm2.com/", links("spam.net")), (5, "http://spam.net/", "")]
    found = link_graph.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.id: r.verdict for r in found} == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "block"}


def test_held_out_junk_has_higher_perplexity_than_trusted_prose(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(prose(rng, 80, 60)), "en") for i in range(200)]
    rows += [(1000 + i, " ".join(f"x{rng.random()}" for _ in range(80)), "en") for i in range(20)] + [(2000, None, None), (2001, "w1", "xx")]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(150)], "id long")
    kept = {r.id: r.kept for r in language_model.judge_documents(corpus, trusted).collect()}
    assert len(kept) == len(rows) and sum(kept[i] for i in range(150, 200)) >= 45
    assert not any(kept[1000 + i] for i in range(20)) and kept[2000] is False


def kneser_ney(texts):
    """Perplexity under an interpolated modified Kneser-Ney trigram model of all words of the texts."""
    three = Counter(g for t in texts for w in [["", "", *t.split()]] for g in zip(w, w[1:], w[2:]))
    two = Counter(g[1:] for g in three)
    one = Counter(g[1:] for g in two)

    def discounted(counts):
        n1, n2, n3, n4 = (max(1, sum(c == i for c in counts.values())) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        off = [min(max(i - (i + 1) * y * b / a, 0.05), i - 0.05) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        total, left = Counter(), Counter()
        for g, c in counts.items():
            total[g[:-1]] += c
            left[g[:-1]] += off[min(c, 3) - 1]
        return lambda g: ((counts[g] - off[min(counts[g], 3) - 1]) / total[g[:-1]] if g in counts else 0,
                          left[g[:-1]] / total[g[:-1]] if g[:-1] in total else 1)

    orders = [discounted(counts) for counts in (one, two, three)]

    def perplexity(text):
        words = ["", "", *text.split()]
        logs = 0
        for g in zip(words, words[1:], words[2:]):
            p = 1 / (len(one) + 1)
            for n, order in enumerate(orders, 1):
                own, left = order(g[-n:])
                p = own + left * p
            logs += math.log(p)
        return math.exp(-logs / (len(words) - 2))

    return perplexity


@pytest.mark.parametrize("common", [0, 300, 1_000_000])
def test_every_word_of_the_training_half_counts(spark, common):
    rng = random.Random(5)
    texts = {i: " ".join(prose(rng, 2500 if i % 5 == 0 else 40, 90)) for i in range(40)}
    corpus = spark.createDataFrame([(i, t, "en") for i, t in texts.items()] * 2, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(30)], "id long")
    half = {r.id for r in trusted.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(2)) == 0).collect()}
    expected = kneser_ney([texts[i] for i in half] * 2)
    found = language_model.judge_documents(corpus, trusted, common=common).collect()
    assert len(found) == 80
    for r in found:
        assert r.perplexity == pytest.approx(expected(texts[r.id]), rel=1e-6)


def test_equal_words_have_equal_hashes_wherever_they_stand():
    texts = [b"", b" b\xc3\xa9  a\n", b"\t", b"ab ba a b\xc3\xa9" + b" x" * 3, b"y" * 5000 + b" " + b"y" * 4999]
    hashes, n_words = hash_text_words(texts)
    words = [word for text in texts for word in text.split()]
    assert n_words.tolist() == [len(text.split()) for text in texts]
    assert len(set(hashes.tolist())) == len(set(words)) == len(set(zip(words, hashes.tolist())))


def test_a_model_in_parts_scores_alike_and_leaves_only_scores_on_disk(spark):
    rng = random.Random(6)
    texts = {i: " ".join(prose(rng, 300, 90)) for i in range(40)} | {40: None, 41: " "}
    corpus = spark.createDataFrame([(i, t, "en") for i, t in texts.items()] * 2, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(30)], "id long")
    half = {r.id for r in trusted.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(2)) == 0).collect()}
    expected = kneser_ney([texts[i] for i in half] * 2)
    folder = Path(storage.shared_root(spark).removeprefix("file:")) / "pricewatch"
    before = set(folder.glob("*/*"))
    found = language_model.judge_documents(corpus, trusted, common=100, part_bytes=1 << 14).collect()
    assert len(found) == 84
    for r in found:
        assert r.perplexity == (pytest.approx(expected(texts[r.id]), rel=1e-6) if r.id < 40 else None)
    assert {path.parent.name for path in set(folder.glob("*/*")) - before} == {"perplexity"}
