"""Operators over documents against brute force on small tables made up for the tests."""

import hashlib
import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tellerscope.llm import language, leaks, licenses, near_copies, packing, repeats, toxicity
from tellerscope.llm.texts import split_words, word_runs
from tests.llm.texts import DOCUMENTS, SCHEMA, plain_words, random_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(random_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(row) -> tuple:
    return tuple(np.frombuffer(row["ids"], packing.id_type(Path(TOKENIZER).read_text())).tolist())


def test_pieces_hold_the_tokenizers_ids(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    wanted = Counter()
    for doc_id, text, *_ in random_documents():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        wanted.update((doc_id, k, k * 64, tuple(ids[k * 64:(k + 1) * 64])) for k in range(-(-len(ids) // 64)))
    rows = packing.tokenized_pieces(docs, TOKENIZER, 64, with_ids=True).collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], ids_of(r)) for r in rows) == wanted


def test_words_with_special_tokens_keep_their_ids():
    """Also words met before, and batches after which words are forgotten."""
    definition = Path(TOKENIZER).read_text()
    encoder, tokenizer = packing.WordIds(definition), Tokenizer.from_str(definition)
    for texts in (["one two <|endoftext|> three", None, ""], ["two,four. <|startoftext|>x", "one"], ["a<|endoftext|>b<|endoftext|> two"], [], [""]):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        wanted = [tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]
        assert ids.tolist() == [k for x in wanted for k in x] and counts.tolist() == [len(x) for x in wanted]


def test_new_words_are_encoded_together(monkeypatch):
    """Letters that become several words of the tokenizer, or none known, keep their ids."""
    definition, calls = Path(TOKENIZER).read_text(), []
    encoder, tokenizer = packing.WordIds(definition), Tokenizer.from_str(definition)
    own = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: calls.append(len(texts)) or own(texts))
    texts = [" ".join("abcdefghij"[k // 100 % 10] + "klmnopqrst"[k // 10 % 10] + "uvwxyzabcd"[k % 10] for k in range(1000)), "\u0130stanbul \ufb1d e\u0301t\u00e9 na\u00efve, \u4e2d\u6587 x\u00a0y \u00a0 \u2026 don't 42 \u0301"]
    ids, counts = encoder.encode(pa.array(texts))
    wanted = [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]
    assert ids.tolist() == [k for x in wanted for k in x] and counts.tolist() == [len(x) for x in wanted]
    assert sum(calls) < 300


def test_packed_sequences_hold_all_tokens(docs):
    wanted = Counter((r["doc_id"], r["piece"], r["start"], ids_of(r)) for r in packing.tokenized_pieces(docs, TOKENIZER, 64, with_ids=True).collect())
    sequences = packing.pack_documents(docs, TOKENIZER, 64)
    found, rows = Counter(), sequences.collect()
    for r in rows:
        assert len(r["ids"]) == sum(x["length"] for x in r["pieces"]) <= 64
        found.update((x["doc_id"], x["piece"], x["start"], tuple(r["ids"][x["offset"]:x["offset"] + x["length"]])) for x in r["pieces"])
    assert found == wanted
    digests = Counter((r["doc_id"], r["piece"], r["ids_crc32"]) for r in packing.packed_pieces(sequences).collect())
    assert digests == Counter((r["doc_id"], r["piece"], r["ids_crc32"]) for r in packing.tokenized_pieces(docs, TOKENIZER, 64).collect())


def test_sequences_have_no_gaps_and_are_few(docs):
    pieces = packing.tokenized_pieces(docs, TOKENIZER, 64)
    rows = packing.pack_pieces(pieces, 64, part_rows=40).collect()
    assert len(rows) == pieces.count()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    best = packing.fewest_bins(np.array([r["length"] for r in rows]), 64)
    assert best <= len(sequences) <= best + 2


def test_bounds_never_exceed_a_packing():
    rng = np.random.default_rng(3)
    for top in (10, 40, 64):
        lengths = rng.integers(1, top + 1, 200)
        bins = packing.best_fit_decreasing(lengths, 64)
        assert np.bincount(bins, lengths).max() <= 64
        assert packing.fewest_bins(lengths, 64) <= bins.max() + 1
    assert packing.fewest_bins(np.full(7, 33), 64) == 7


def test_near_copies_match_all_pairs(docs):
    for width in (2, 5):
        rows = random_documents()
        sets = []
        for _, text, *_ in rows:
            words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            sets.append(frozenset(tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset())
        group = list(range(len(rows)))
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                if one and other and 100 * len(one & other) >= 80 * len(one | other):
                    group = [group[b] if x == group[a] else x for x in group]
        lowest = {}
        for k, (doc_id, *_) in enumerate(rows):
            if doc_id is not None:
                lowest[group[k]] = min(doc_id, lowest.get(group[k], doc_id))
        wanted = Counter((r[0], len(sets[k]), lowest.get(group[k]) if sets[k] else r[0]) for k, r in enumerate(rows))
        found = near_copies.near_copy_groups(docs, width).collect()
        assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == wanted


def test_large_clusters_are_dealt_in_blocks(docs, monkeypatch):
    whole = near_copies.near_copy_groups(docs, 2).collect()
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 100)
    assert Counter(near_copies.near_copy_groups(docs, 2).collect()) == Counter(whole)


def test_large_leaves_lose_no_links(spark, monkeypatch):
    """Each sketch is like the one before it, but not like the first."""
    monkeypatch.setattr(near_copies, "CHUNK_ROWS", 4)
    rows = [(1, k, (1 << 3 * k) - 1, 0) for k in range(20)]
    monkeypatch.setattr(near_copies, "most_apart", lambda similarity: 3)
    found = near_copies._candidates(spark.createDataFrame(rows, "node long, set_id long, a long, b long").coalesce(1), 0.8).collect()
    assert {tuple(sorted(r)) for r in found} == {(k, k + 1) for k in range(19)}


def test_near_copies_without_ids_are_removed(spark):
    one, other = (" ".join(f"{x}{k}" for k in range(40)) for x in "ab")
    rows = [(None, one), (None, one), (None, one + " end"), (5, other), (None, other), (None, None), (None, None), (None, " "), (42, other + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in near_copies.without_near_copies(docs).collect()]
    assert sum((text or "").startswith("a0") for _, text in left) == 1
    assert Counter(x for x in left if not (x[1] or "").startswith("a0")) == Counter([(5, other), (None, None), (None, None), (None, " ")])
    assert near_copies.near_copy_groups(docs).where("kept").count() == 5


def test_many_short_near_copies_in_one_partition(spark):
    """6,000 short texts, each like one other."""
    texts = [" ".join(f"{k}x{n}" for n in range(12)) for k in range(3_000)]
    rows = [(2 * k + more, text + " end" * more) for k, text in enumerate(texts) for more in (0, 1)]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), 2).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: k - k % 2 for k in range(6_000)}


@pytest.mark.parametrize("common_uses", [repeats.COMMON_USES, 4])
def test_repeats_match_every_window(docs, monkeypatch, common_uses):
    monkeypatch.setattr(repeats, "COMMON_USES", common_uses)
    rows, length = random_documents(), 6
    lowest = {}
    known = [(1 << 62 if doc_id is None else doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text, *_ in rows]
    for doc_id, words in known:
        for k in range(len(words) - length + 1):
            window = tuple(words[k:k + length])
            lowest[window] = min(doc_id, lowest.get(window, doc_id))
    wanted = Counter()
    for doc_id, words in known:
        gone = {i for k in range(len(words) - length + 1) if lowest[tuple(words[k:k + length])] < doc_id for i in range(k, k + length)}
        if doc_id < 1 << 62:
            wanted[doc_id, len(words), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    found = repeats.cut_repeats(docs, length).where("doc_id is not null").collect()
    assert Counter((r["doc_id"], r["repeats"]["n_words"], " ".join(re.findall(r"[^\x20\x09-\x0D]+", r["repeats"]["kept"]))) for r in found) == wanted


def test_a_common_phrase_makes_no_repeats(spark):
    """60,000 texts anchored on the same five words, with no window of 13 words in common."""
    phrases = [f"{k} of the other five" for k in range(2_000)]
    seeds, whole = word_runs(split_words(pa.array(phrases)), repeats.SEED_WORDS)
    phrase = phrases[int(np.argmin(seeds[whole]))]
    text = F.concat_ws(" ", *(F.concat(F.lit(f"{x}"), "id") for x in "abcdefgh"), F.lit(phrase), *(F.concat(F.lit(f"{x}"), "id") for x in "ijklmnop"))
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert repeats.cut_repeats(docs).where("size(repeats.spans) > 0").count() == 0
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    assert len(repeats.common_anchors(docs.withColumnRenamed("doc_id", "ref"), 13, size)) == 1


def test_repeats_leave_other_text_as_it_was(spark):
    shared = "a b c d e f g"
    docs = spark.createDataFrame([(1, f"x\n{shared}\ny"), (2, f"p  q\n{shared} r\n\ns"), (3, shared)], "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in repeats.without_repeats(docs, 7).collect()}
    assert texts == {1: f"x\n{shared}\ny", 2: "p  q\nr\n\ns"}


def test_benchmark_matches_every_window(spark, docs):
    items = [(1, "alpha beta gamma delta"), (2, "Beta gamma"), (3, None), (4, "..."), (5, " ".join(plain_words(random_documents()[0][1])[2:9]))]
    windows = {}
    for item, text in items:
        words = plain_words(text)
        for k in range(max(1, len(words) - 3) if words else 0):
            windows.setdefault(tuple(words[k:k + 4]), set()).add(str(item))
    wanted = Counter()
    for doc_id, text, *_ in random_documents():
        words, hit, seen = plain_words(text), set(), set()
        for window, own in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    seen |= own
                    hit |= set(range(k, k + len(window)))
        wanted[doc_id, len(words), len(hit), tuple(sorted(seen))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 30):
        rows = leaks.benchmark_matches(docs, benchmark, 4, block_bytes).select("doc_id", "matches").collect()
        assert Counter((r[0], r[1]["n_words"], sum(s["length"] for s in r[1]["spans"]), tuple(r[1]["items"])) for r in rows) == wanted


def test_suffixes_are_sorted():
    codes = np.append(np.random.default_rng(5).integers(0, 3, 200), 0)
    suffixes = ["".join(map(str, codes[k:])).split("0")[0] for k in range(len(codes))]
    order = leaks.suffix_array(codes)
    assert [suffixes[k] for k in order] == sorted(x for x in suffixes if x)


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(2)
    sounds = {"aa": ["lo", "mi", "ra", "no"], "bb": ["sch", "ung", "kei", "ter"]}
    rows = [(k, " ".join("".join(rng.choice(sounds[lang], 3)) for _ in range(30)), lang) for k, lang in enumerate(["aa", "bb"] * 100)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(labelled.where("doc_id < 150"))
    tested = language.predict_languages(labelled.where("doc_id >= 150"), model).collect()
    assert sum(r["lang_pred"] == rows[r["doc_id"]][2] for r in tested) >= 48
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 ?!")], "doc_id long, text string")
    assert all((r["lang_pred"], r["score"]) == (language.UNKNOWN, 0.0) for r in language.predict_languages(odd, model).collect())
    assert language.train_language_model(labelled.where("false")) is None


def test_every_labelled_language_is_learned(spark):
    """105 languages made up for the test, each with four syllables of its own."""
    rng = np.random.default_rng(8)
    letters = list("abcdefghijklmnopqrstuvwxyz")
    rows = []
    for lang in range(105):
        syllables = ["".join(rng.choice(letters, 3)) for _ in range(4)]
        rows += [(12 * lang + k, " ".join("".join(rng.choice(syllables, 2)) for _ in range(20)), f"l{lang}") for k in range(12)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(labelled.where("doc_id % 12 < 9"))
    tested = language.predict_languages(labelled.where("doc_id % 12 >= 9"), model).collect()
    assert len(model.languages) == 105 and len({r["lang_pred"] for r in tested}) >= 103
    assert sum(r["lang_pred"] == rows[r["doc_id"]][2] for r in tested) >= 0.95 * len(tested)


def test_network_gradients():
    """Backpropagation agrees with finite differences."""
    rng = np.random.default_rng(1)
    reader = language.GatedReader.start(3, rng)
    for name, value in vars(reader).items():
        setattr(reader, name, value.astype(np.float64))
    codes, pull = rng.integers(0, 5, (4, 2)), rng.normal(size=(4, 2, 3))

    def run():
        h, trail = np.zeros((2, 3)), []
        for row in codes:
            trail.append(reader.step(h, row))
            h = trail[-1][0]
        return trail

    slopes = reader.backwards(codes, run(), pull)
    for weight, slope in zip(vars(reader).values(), slopes):
        at = tuple(x - 1 for x in weight.shape) if weight.shape[0] < 256 else (int(codes[1, 0]), 1)
        weight[at] += 1e-6
        up = sum((x[0] * p).sum() for x, p in zip(run(), pull))
        weight[at] -= 2e-6
        down = sum((x[0] * p).sum() for x, p in zip(run(), pull))
        weight[at] += 1e-6
        assert slope[at] == pytest.approx((up - down) / 2e-6, rel=1e-4, abs=1e-7)


def test_toxicity_of_held_out_texts(spark):
    """Texts with made-up insults are found, long clean ones are not."""
    rng = np.random.default_rng(4)
    rows, labels = [], []
    for k in range(900):
        words, bad = [f"w{x}" for x in rng.integers(0, 300, 400 if k % 7 == 0 else 40)], k % 5 == 0
        rows.append((k, " ".join(words + ["grobnik", "grobnikov!"][:1 + k % 2] * bad)))
        labels.append((k, int(bad), int(bad and k % 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, rude int, very_rude int")
    chain = toxicity.train_toxicity_chain(docs, known.where("doc_id < 600"), ["rude", "very_rude"])
    found = toxicity.predict_toxicity(docs.where("doc_id >= 600"), chain, ["rude", "very_rude"]).collect()
    assert all((r["rude"] > 0.5) == bool(labels[r["doc_id"]][1]) for r in found)
    assert all((r["very_rude"] > 0.5) == bool(labels[r["doc_id"]][2]) for r in found)
    untaught = toxicity.train_toxicity_chain(docs, known.where("false"), ["rude"])
    assert toxicity.predict_toxicity(docs, untaught, ["rude"]).where("rude > 0.01").count() == 0


def test_licences_are_told_apart(spark):
    rows = [
        (1, "Prose.\nReleased under the MIT License.\nMore prose."), (2, "Licensed under CC BY-NC 4.0."), (3, "Licensed under CC BY 4.0."),
        (4, "This work is licensed under the GNU General Public License, version 2."), (5, "She lost her driving licence on the way to town and wept."),
        (6, None), (7, ""), (8, "Licensed under the Apache License, Version 1.1."),
    ]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["license"] for r in found} == {1: "MIT", 2: "CC-BY-NC-4.0", 3: "CC-BY-4.0", 4: "GPL-2.0"}


def test_licences_beside_copyright_lines_and_each_other(spark):
    """Holders and notices made up for the test."""
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    rows = [
        (1, f"Copyright (c) 2021 Jane Doe. {mit}", ["MIT"]), (2, f"Copyright (c) 2019-2021 J. Doe and others\n{mit}", ["MIT"]),
        (3, f"{mit}\n{apache}", ["MIT", "Apache-2.0"]), (4, f"Copyright 2020 The Apache Software Foundation. All rights reserved.\n{mit} {apache}", ["MIT", "Apache-2.0"]),
        (5, "Licensed under the MIT License or the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]), (6, "Copyright (c) 2021 Jane Doe", []),
        (7, "Licensed under the Apache\nLicense, Version 1.1.", []), (8, "Licensed under the Apache License\nVersion 1.1 of the License.", []),
        (9, "Copyright 2021 Jane Doe, released under the MIT License.", ["MIT"]), (10, f"{mit}\n{mit}\n{apache}", ["MIT", "Apache-2.0"]),
    ]
    found = licenses.license_notices(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).collect()
    assert {k: [r["license"] for r in found if r["doc_id"] == k] for k, *_ in rows} == {k: names for k, _, names in rows}


GNU_HEADER = """
    # This {program} is free software; you can redistribute it and/or
    # modify it under the terms of the {name}
    # as published by the Free Software Foundation; either version {version}
    # of the License, or (at your option) any later version.
    #
    # This {program} is distributed in the hope that it will be useful,
    # but WITHOUT ANY WARRANTY; without even the implied warranty of
    # MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    # {name} for more details."""
BSD_NOTICE = """Copyright (c) 2019, J. Doe
    All rights reserved.

    Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:

     * Redistributions of source code must retain the above copyright notice, this
       list of conditions and the following disclaimer.
     * Redistributions in binary form must reproduce the above copyright notice,
       this list of conditions and the following disclaimer in the documentation
       and/or other materials provided with the distribution."""
# The standard notices as source files print them, with holders made up for the test.
NOTICES = {
    "MIT": """MIT License

        Copyright (c) 2020 Jane Doe

        Permission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal
        in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    "ISC": """Copyright 2018 Jane Doe <jane@example.com>

        Permission to use, copy, modify, and/or distribute this software for any
        purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": BSD_NOTICE,
    "BSD-3-Clause": BSD_NOTICE + """
     * Neither the name of Doe Works nor the names of its contributors may be used
       to endorse or promote products derived from this software without specific
       prior written permission.""",
    "Apache-2.0": """// Licensed under the Apache License, Version 2.0 (the "License");
        // you may not use this file except in compliance with the License.
        // You may obtain a copy of the License at
        //
        //     http://www.apache.org/licenses/LICENSE-2.0
        //
        // Unless required by applicable law or agreed to in writing, software
        // distributed under the License is distributed on an "AS IS" BASIS.""",
    "GPL-2.0": GNU_HEADER.format(program="program", name="GNU General Public License", version=2),
    "GPL-3.0": GNU_HEADER.format(program="program", name="GNU General Public License", version=3),
    "LGPL-2.1": GNU_HEADER.format(program="library", name="GNU Lesser General Public License", version=2.1),
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
         * License, v. 2.0. If a copy of the MPL was not distributed with this
         * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
}


def test_full_notices_give_their_own_licence(spark):
    """Alone, within other text, and by identifier."""
    names = list(NOTICES)
    rows = [(k, NOTICES[name]) for k, name in enumerate(names)]
    rows += [(100 + k, f"Some words first. And a few more.\n\n{NOTICES[name]}\n\nThe story begins here, on a rainy day.") for k, name in enumerate(names)]
    rows += [(200 + k, f"// SPDX-License-Identifier: {name}\nint main() {{}}") for k, name in enumerate(names)]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(k, names[k % 100]) for k, _ in rows]


def test_licences_without_a_version_or_known_wording_are_not_guessed(spark):
    texts = ["Licensed under the Apache License.", "This is BSD licensed.", "SPDX-License-Identifier: Zlib", "Released under the GNU General Public License.", "GPL " * 50_000]
    assert licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count() == 0


def test_empty_tables(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert packing.pack_documents(empty, TOKENIZER).count() == 0
    assert near_copies.near_copy_groups(empty).count() == 0
    assert repeats.cut_repeats(empty).count() == 0
    assert leaks.benchmark_matches(empty, benchmark).count() == 0
    assert language.predict_languages(empty, None).count() == 0
    assert licenses.license_notices(empty).count() == 0


def test_filters_keep_columns_and_clean_documents(spark):
    benchmark = spark.createDataFrame([(1, "nothing of the kind")], "item_id long, text string")
    docs = spark.createDataFrame(DOCUMENTS, SCHEMA).withColumns({"matches": F.lit("own"), "repeats": F.lit(1), "nodes": F.lit(2), "ref": F.lit(3)})
    clean = docs.where("doc_id < 3")
    for kept in (near_copies.without_near_copies(clean), repeats.without_repeats(clean), leaks.without_benchmark(clean, benchmark)):
        assert kept.columns == docs.columns
        assert kept.select("doc_id", "text").orderBy("doc_id").collect() == clean.select("doc_id", "text").orderBy("doc_id").collect()


def test_very_long_text(spark):
    """One text of many words, and one long word, among short ones."""
    words = " ".join(f"t{k}" for k in range(300_000))
    docs = spark.createDataFrame([(1, words), (2, "x" * 2_000_000), (3, words + " end"), (4, "t5 t6")], "doc_id long, text string")
    cut = {r["doc_id"]: r["kept"] for r in repeats.cut_repeats(docs).select("doc_id", "repeats.kept").collect()}
    assert cut[3].split() == ["end"] and hashlib.md5(cut[1].encode()).digest() == hashlib.md5(words.encode()).digest()
    groups = {r["doc_id"]: r["component_id"] for r in near_copies.near_copy_groups(docs).collect()}
    assert groups == {1: 1, 2: 2, 3: 1, 4: 4}
