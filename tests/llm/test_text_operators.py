"""Text operators against plain versions of what they compute, on small and odd rows.

All texts, names, numbers and secrets here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from emporium.llm import bpe, language, licenses, packing, privacy, quality, queries, simhash, toxicity

ODD = [None, "", "   \n", "x", "a b", "A  B", "é漢字😀", "word " * 3000]


def documents(spark, texts, **more):
    rows = [(i, t, *[v[i] for v in more.values()]) for i, t in enumerate(texts)]
    kinds = "".join(f", {name} string" for name in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")


# SimHash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components_match_brute_force(spark):
    base = " ".join(f"w{i}" for i in range(600))
    texts = ODD + [base, base, base.replace("w300 ", "v300 "), base.replace("w10 ", "v "), "other words altogether"]
    docs = documents(spark, texts).withColumn("fingerprint", F.lit("clash"))
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs.union(docs.where("doc_id = 3"))).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r["fingerprint"], 16) for i, r in rows.items()} == prints
    component = {i: i for i in prints}
    for _ in prints:
        for i, j in combinations(prints, 2):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                component[i] = component[j] = min(component[i], component[j])
    assert {i: r["component_id"] for i, r in rows.items()} == component
    kept = simhash.deduplicate(docs.union(docs.where("doc_id = 3")))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(component.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [0, 64])
def test_close_prints_connect_what_is_close(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw = random.Random(5)
    centers = [draw.getrandbits(64) for _ in range(4)]
    values = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(5))) for c in centers for _ in range(30)}
    signed = [simhash._signed(v) for v in values]
    links = simhash.close_prints(spark.createDataFrame([(v,) for v in signed], "print long"))
    from emporium.operators.components import connected_components

    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    group = {v: v for v in values}
    for _ in range(12):
        for a, b in combinations(values, 2):
            if (a ^ b).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    for a, b in combinations(values, 2):
        same = found.get(simhash._signed(a), a) == found.get(simhash._signed(b), b)
        assert same == (group[a] == group[b])


# BPE


def test_tokens_equal_the_public_tokenizer_and_decode_back(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    public = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})
    draw = random.Random(2)
    pool = "aaaabbb  \n\té漢字😀ÀthinganderTHE123456.!'s're"
    texts = ODD + ["".join(draw.choices(pool, k=draw.randrange(80))) for _ in range(400)]
    texts += ["a" * 5000, " " * 3001, "ab" * 999, "= " * 900, "<|endoftext|>"]
    rows = bpe.encode_documents(documents(spark, texts), ranks).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        assert row["ids"] == public.encode_ordinary(text or "")
        assert row["decoded"] == (text or "")


def test_counted_tokens_are_those_of_the_encoding(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    texts = [*ODD, "it's 12345 words\n\n  " * 100_000, " " * 1_000_000, "a" * 100_000]
    docs = bpe.encode_documents(documents(spark, texts), ranks)
    rows = docs.select(F.size("ids").alias("n"), bpe.token_count(spark, "text", ranks).alias("counted")).collect()
    assert [r["counted"] for r in rows] == [r["n"] for r in rows]


def test_long_texts_are_cut_where_a_piece_begins():
    text = "one two  three\n four, five's " * 50
    assert "".join(bpe.cut(text, 40)) == text
    assert all(part[0] == " " for part in list(bpe.cut(text, 40))[1:])


# Language


def test_language_spans_follow_a_switch(spark):
    english = "the house and the garden with this other thing that they were thinking about"
    german = "der garten und das haus mit einer anderen sache über die sie nachdenken"
    russian = "дом и сад и другая вещь о которой они думали"
    docs = documents(spark, [english, german, russian, None, "no label"], lang=["en", "de", "ru", "en", None])
    model = language.fit(docs)
    texts = [f"{english}. {german} {german}", "Сад", "123 ½ ①²", None, "", "漢字", german]
    rows = language.identify_documents(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows[:5]] == ["de", "ru", "und", "und", "und"]
    assert [s["lang"] for s in rows[0]["spans"]] == ["en", "de"]
    assert texts[0][rows[0]["spans"][1]["start"] :].startswith("der garten")
    assert rows[5]["lang_pred"] in model.languages and rows[6]["score"] == 1.0
    empty = language.fit(docs.limit(0))
    assert language.identify_documents(documents(spark, ["x"]), empty).first()["lang_pred"] == "und"


def test_best_path_matches_enumeration():
    scores = np.random.default_rng(1).normal(size=(9, 3)) * 3
    counts = np.array([4, 0, 5])
    found = language.best_path(scores, counts, 1.5)
    for begin, size in ((0, 4), (4, 5)):
        paths = np.array(np.meshgrid(*[range(3)] * size)).reshape(size, -1).T
        totals = [scores[range(begin, begin + size), p].sum() - 1.5 * (np.diff(p) != 0).sum() for p in paths]
        assert (paths[int(np.argmax(totals))] == found[begin : begin + size]).all()


# Toxicity and quality


def test_disguised_insults_are_restored_and_scored(spark):
    draw = random.Random(3)
    plain = [" ".join(draw.choices("the idea of this garden was stone river light under".split(), k=12)) for _ in range(60)]
    rude = [f"{t} idiot stupid" for t in plain[:20]]
    docs = documents(spark, rude + plain[20:])
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(60)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    for word in ("1d10t", "i-d-i-o-t", "i d i o t", "IDIOOOT", "!diot"):
        assert "idiot" in toxicity.restore(f"the {word} was", model.trigrams)
    texts = ["what an 1d10t and $tup1d", "the garden was light", None, ""]
    rows = toxicity.score_documents(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r["predicted"] for r in rows] == [1, 0, 0, 0]
    untrained = toxicity.fit(docs.limit(0), labels.limit(0))
    assert 0 <= toxicity.score_documents(documents(spark, ["x"]), untrained).first()["score"] <= 1


def test_spaced_long_and_other_scripts_are_restored(spark):
    draw = random.Random(5)
    words = "you are a man the idiot stupid garden light and what under идиот дурак сад свет ηλίθιος κήπος φως".split()
    texts = [" ".join(draw.choices(words, k=40)) for _ in range(50)]
    trigrams = toxicity.character_model(documents(spark, texts))
    for disguised, plain in [
        ("you are a s t u p i d man", "you are a stupid man"),
        ("y o u i d i o t", "you idiot"),
        ("the " + "i" * 50 + "diot", "the idiot"),
        ("и-д-и-о-т", "идиот"),
        ("иди0т", "идиот"),
        ("дурааааак", "дурак"),
        ("φφφ-ω-ς", "φως"),
        ("a-b" * 30_000, None),
    ]:
        assert toxicity.restore(disguised, trigrams) == plain or plain is None


def test_sparse_sites_are_shrunk_toward_the_rest(spark):
    rows = [("good", "a", 0.9)] * 200 + [("bad", "a", 0.1)] * 200 + [("new", "a", 0.1)]
    found = quality.site_posteriors(spark.createDataFrame(rows, "host string, section string, p double"))
    odds = {r["host"]: r["site_log_odds"] for r in found.collect()}
    assert odds["bad"] < odds["new"] < odds["good"]


def test_quality_keeps_every_row_and_column(spark):
    docs = documents(spark, ODD, source=["s"] * 7 + [None], lang=["en"] * 8).withColumn("p", F.lit(1))
    scored = quality.score_documents(docs, quality.fit(docs, spark.createDataFrame([(1, 1), (7, 0)], "doc_id long, quality int")))
    assert scored.count() == len(ODD) and scored.columns == [*docs.columns, "quality_score", "keep"]
    assert scored.where("quality_score is null or not quality_score between 0 and 1").count() == 0


def test_site_evidence_matches_a_plain_version(spark):
    draw = np.random.default_rng(3)
    rows = [(i, f"h{h}", f"s{h}{s}", float(draw.normal(h - 1, 1))) for i, (h, s) in enumerate(draw.integers(0, 4, (400, 2)))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, log_odds double")
    found = {r["doc_id"]: r["quality_score"] for r in quality.pool_evidence(docs, F.col("log_odds")).collect()}

    p = 1 / (1 + np.exp(-np.array([r[3] for r in rows])))

    def groups(column):
        return {name: p[[r[column] == name for r in rows]] for name in {r[column] for r in rows}}

    def strength(of):
        sizes, means = (np.array([f(g) for g in of.values()]) for f in (len, np.mean))
        within = sum(((g - g.mean()) ** 2).sum() for g in of.values()) / (len(p) - len(of))
        between = (sizes * (means - p.mean()) ** 2).sum() - (len(of) - 1) * within
        spread = between / (len(p) - (sizes**2).sum() / len(p))
        return min(max(within / max(spread, 1e-9), 1), 1e6)

    def logit(x):
        return np.log(x / (1 - x))

    hosts, sections = groups(1), groups(2)
    of_host, of_section = strength(hosts), strength(sections)
    host = {name: (g.sum() + of_host * p.mean()) / (len(g) + of_host) for name, g in hosts.items()}
    for i, h, s, own in rows:
        site = (sections[s].sum() + of_section * host[h]) / (len(sections[s]) + of_section)
        total = own + quality.SITE_WEIGHT * (logit(site) - logit(p.mean()))
        assert found[i] == pytest.approx(1 / (1 + np.exp(-total)), abs=1e-9)


# Packing


def test_borders_are_optimal():
    draw = np.random.default_rng(4)
    longest = np.cumsum(draw.integers(1, 9, 9)).astype(float)
    counts = draw.integers(1, 20, 9).astype(float)

    def padding(borders):
        ends = [*borders, len(counts) - 1]
        to = [longest[min(e for e in ends if e >= i)] for i in range(len(counts))]
        return ((np.array(to) - longest) * counts).sum()

    found = packing.best_borders(counts, counts * longest, longest, 3)
    assert padding(found[:-1]) == min(padding(c) for c in combinations(range(8), 2))


def test_every_row_is_packed_within_the_budget(spark):
    docs = documents(spark, ODD + ["w " * n for n in range(1, 200)]).withColumn("bucket", F.lit("clash"))
    docs = docs.union(docs.where("doc_id = 9"))
    rows = packing.pack(docs, token_budget=1000).collect()
    assert len(rows) == len(ODD) + 200
    batches = {}
    for r in rows:
        assert r["n_tokens"] <= r["padded_length"]
        batches.setdefault(r["batch"], []).append(r["padded_length"])
    assert all(sum(b) <= 1000 or len(b) == 1 for b in batches.values())
    assert packing.pack(docs.limit(0)).count() == 0


def test_batches_are_filled_by_bpe_tokens(spark, tmp_path):
    texts = ["漢字" * 5000, "internationalisation " * 400, "a b", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.packed_batches(spark, str(tmp_path)).orderBy("doc_id").collect()
    staged = corpus_pipeline.pack_batches(spark, documents(spark, texts), "").orderBy("doc_id").collect()
    ranks = bpe.parse_ranks(queries.token_ranks())
    public = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = [len(public.encode_ordinary(t or "")) for t in texts]
    assert [r["n_tokens"] for r in rows] == [r["n_tokens"] for r in staged] == want
    estimated = packing.pack(documents(spark, texts)).orderBy("doc_id").first()
    assert estimated["n_tokens"] == 10_000


# Licences


def test_license_rules(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software. The above "
        'copyright notice and this permission notice shall be included. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT '
        "WARRANTY OF ANY KIND."
    )
    texts = [mit, "GNU General Public License, version 3, or any later version.", "Licensed under CC BY-NC 4.0.", "No licence"]
    found = [r["licenses"] for r in licenses.scan(documents(spark, texts + ODD)).orderBy("doc_id").collect()]
    assert found == [["MIT"], ["GPL-3.0-or-later"], ["CC-BY-NC"], []] + [[]] * len(ODD)


@pytest.mark.parametrize(
    "notice, licence",
    [
        ("Released under GPLv3.", "GPL-3.0"),
        ("GPL v2", "GPL-2.0"),
        ("AGPL v3", "AGPL-3.0"),
        ("LGPL", "LGPL"),
        ("Apache 2.0", "Apache-2.0"),
        ("BSD 3-Clause", "BSD-3-Clause"),
        ("3-Clause BSD", "BSD-3-Clause"),
        ("new BSD", "BSD-3-Clause"),
        ("modified BSD", "BSD-3-Clause"),
        ("BSD 2-Clause", "BSD-2-Clause"),
        ("2-Clause BSD", "BSD-2-Clause"),
        ("simplified BSD", "BSD-2-Clause"),
        ("Attribution-ShareAlike", "CC-BY-SA"),
        ("Attribution-NonCommercial", "CC-BY-NC"),
        ("Attribution-NonCommercial-ShareAlike", "CC-BY-NC-SA"),
        ("Attribution-NonCommercial-NoDerivatives", "CC-BY-NC-ND"),
        ("Attribution-NoDerivatives", "CC-BY-ND"),
        ("CC_BY 4.0", "CC-BY"),
        ("Creative Commons Zero", "CC0-1.0"),
        ("placed in the public domain", "Public-Domain"),
    ],
)
def test_short_notices_are_found(spark, notice, licence):
    assert licenses.scan(documents(spark, [notice])).first()["licenses"] == [licence]


GNU_HEADER = (
    "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public "
    "License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later "
    "version.\n\nIt is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of FITNESS FOR A PARTICULAR PURPOSE. See the GNU {}General Public License for more details.\n\nYou should have "
    "received a copy of the GNU {}General Public License along with this program; if not, write to the Foundation."
)
BSD_2 = (
    "Copyright (c) 2020, Somebody\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions are met:\n1. Redistributions of source code must "
    "retain the above copyright notice, this list.\n2. Redistributions in binary form must reproduce the above copyright notice."
)
FEE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"


NOTICES = [
    (GNU_HEADER.format(";", "", ";", "2", "", ""), ["GPL-2.0-or-later"]),
    (GNU_HEADER.format(":", "", ",", "3", "", ""), ["GPL-3.0-or-later"]),
    (GNU_HEADER.format(";", "Lesser ", ";", "2.1", "Lesser ", "Lesser "), ["LGPL-2.1-or-later"]),
    (GNU_HEADER.format(":", "Affero ", ",", "3", "Affero ", "Affero "), ["AGPL-3.0-or-later"]),
    ("Under version 2 of the GNU General Public License.", ["GPL-2.0"]),
    ("Under version 2 or later of the GPL.", ["GPL-2.0-or-later"]),
    ("GPLv2+", ["GPL-2.0-or-later"]),
    (BSD_2, ["BSD-2-Clause"]),
    (f"{BSD_2}\n3. Names may not... may be used to endorse or promote products derived from this software.", ["BSD-3-Clause"]),
    (f"{FEE}, provided that the above copyright notice appears in all copies.", ["ISC"]),
    (f"{FEE}.", ["0BSD"]),
    (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely.",
        ["Zlib"],
    ),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
    ("Available under the terms of the Eclipse Public License v1.0", ["EPL-1.0"]),
    ('Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file', ["Apache-2.0"]),
    ("Licensed under MIT/Apache-2.0", ["Apache-2.0", "MIT"]),
    ("MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
    ("Copyright 2020 Somebody. All rights reserved.", ["Proprietary"]),
    ("Die Lizenz mit der Apache 2.0 mit uns und mit BSD.", ["Apache-2.0"]),
]


def test_headers_and_notices_are_named_exactly(spark):
    found = licenses.scan(documents(spark, [notice for notice, _ in NOTICES])).orderBy("doc_id").collect()
    assert [r["licenses"] for r in found] == [licences for _, licences in NOTICES]


def test_spdx_lines_are_named_exactly(spark):
    names = (
        "MIT Apache-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later LGPL-2.1-only LGPL-2.1-or-later "
        "LGPL-3.0-only LGPL-3.0-or-later AGPL-3.0-only AGPL-3.0-or-later BSD-2-Clause BSD-3-Clause ISC MPL-2.0 EPL-1.0 "
        "EPL-2.0 CC0-1.0 Unlicense Zlib BSL-1.0 0BSD WTFPL Artistic-2.0 CDDL-1.0 EUPL-1.2 MS-PL"
    ).split()
    lines = [f"// SPDX-License-Identifier: {name}\nimport os\n" for name in names]
    lines += [f"# SPDX-License-Identifier: {a} OR {b}\n" for a, b in combinations(names[:1] + names[3:4] + names[14:16], 2)]
    want = [{name} for name in names] + [{a, b} for a, b in combinations(names[:1] + names[3:4] + names[14:16], 2)]
    assert [set(r["licenses"]) for r in licenses.scan(documents(spark, lines)).orderBy("doc_id").collect()] == want


def test_identifiers_follow_the_text(spark):
    text = "Under the BSD 3-Clause, the MIT License and GPLv3. All rights reserved. In the public domain; Apache 2.0"
    found = documents(spark, [text]).select(licenses.sentence_ids("text").alias("ids")).first()["ids"]
    assert found == ["bsd-3-name", "mit-name", "gpl", "version-3.0", "all-rights", "public-domain", "apache-2-name"]


# Personal data


def test_long_secrets_keep_their_length_and_names_follow_the_key(spark):
    secrets = ["0123456789abcdef" * 200, "7" * 2000, "AKIA" + "Q7" * 8]
    docs = documents(spark, secrets).select("text", privacy.surrogate(F.col("text"), "k").alias("s"))
    rows = docs.collect()
    assert all(len(r["s"]) == len(r["text"]) and r["s"] != r["text"] for r in rows)
    names = privacy.GIVEN_NAMES[1]
    one, other = (privacy._exchanged(names, key) for key in ("k", "l"))
    assert sorted(one.values()) == sorted(names) and all(a != b for a, b in one.items())
    # One known pair must not tell the others: the step through the list differs from name to name.
    steps = {(names.index(b) - names.index(a)) % len(names) for a, b in one.items()}
    assert len(steps) > len(names) / 4 and one != other


def test_surrogates_keep_kind_and_identity(spark):
    texts = [
        "Mail ann.34@mail7.example.com or +1 (017) 555-7713, card 4785380592391139, host 152.143.123.131.",
        'ANN.34@MAIL7.EXAMPLE.COM token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"',
        "Mr. Smith met Alice Smith and Андрей Петров.",
        "Nothing 1.2 here on 2020-01-02",
    ]
    rows = privacy.replace_entities(documents(spark, texts + ODD), "k").orderBy("doc_id").collect()
    new = [r["text"] for r in rows]
    assert new[3:] == [texts[3], *ODD]
    for secret in ("ann.34", "555-7713", "4785380592391139", "152.143", "24be6443", "Smith", "Alice", "Петров"):
        assert not any(secret.lower() in (t or "").lower() for t in new)
    assert new[0].split()[1] == new[1].split()[0]
    title, surname, _, given, same = new[2].split()[:5]
    assert title == "Mr." and surname == same and given in privacy.GIVEN_NAMES[0]
    assert new[2].split()[6] in privacy.GIVEN_NAMES[3]


def test_numbers_map_one_to_one(spark):
    numbers = [f"+1 (555) 010-{i:04d}" for i in range(2000)] + [f"10.0.{i // 250}.{i % 250}" for i in range(2000)]
    made = documents(spark, numbers).select(privacy.surrogate(F.col("text"), "k").alias("s"))
    assert made.distinct().count() == len(numbers)


def test_spellings_of_one_address_are_one_entity(spark):
    texts = ["from 1.2.3.4 to 1.2.3.04", "8.8.8.8 08.08.08.08"]
    for row in privacy.replace_entities(documents(spark, texts), "k").collect():
        words = [w for w in row["text"].split() if "." in w]
        assert words[0] == words[1] and words[0] not in ("1.2.3.4", "8.8.8.8")


def test_common_names_later_mentions_and_national_numbers_are_replaced(spark):
    texts = [
        "John Smith, William Brown and Maria Garcia came. Then Smith's car broke and Maria left Brown.",
        "John F. Kennedy, Anna Maria Weber-Lang. Lang slept. Иван Петров ушёл, Петров устал.",
        "Call 555.123.4567, 020 7946 0958, 01 23 45 67 89 or 555 123 4567.",
        "Brown bread and Smith machines in 10.5 or 2020-01-02 and 1,010 2000 3000.",
    ]
    new = [r["text"] for r in privacy.replace_entities(documents(spark, texts), "k").orderBy("doc_id").collect()]
    names = "John Smith William Brown Maria Garcia Kennedy Anna Weber Lang Иван Петров".split()
    for old in [*names, "555.123.4567", "020 7946 0958", "01 23 45 67 89", "555 123 4567"]:
        assert not any(old in t for t in new[:3]), old
    words = new[0].replace(",", "").split()
    assert words[9] == f"{words[1]}'s" and words[13] == words[5] and words[15] == f"{words[3]}."
    assert new[3] == texts[3]


def test_double_names_are_replaced_and_places_stay(spark):
    texts = [
        "Mr Jean-luc Picard met Anne-marie Dupont and Jean-Luc Godard. Picard left.",
        "San Francisco Bay, Victoria Falls, the Charlotte Hornets and St. John River.",
    ]
    new = [r["text"] for r in privacy.replace_entities(documents(spark, texts), "k").orderBy("doc_id").collect()]
    assert new[1] == texts[1]
    words = new[0].replace(".", "").split()
    first, second = words[1].split("-")
    # Jean is a name of men and women, and so is what stands for it.
    assert first in privacy.GIVEN_NAMES[-1] and second.islower() and words[7] == f"{first}-{second.capitalize()}"
    assert words[4].split("-")[0] in privacy.GIVEN_NAMES[0] and words[9] == words[2]
    for old in ("Jean", "Picard", "Anne", "marie", "Dupont", "Godard", "Luc"):
        assert old not in new[0]
