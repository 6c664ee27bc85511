"""Corpus operators on small made-up rows, against brute force, exact round trips and worked results."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import (bpe, chat, components, decontamination, licenses, near_duplicates, quality_model, repetition, secrets,
                             sharding, url_rules, words)

WORDS = [f"word{k}" for k in range(400)]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def documents(spark, texts, **extra):
    rows = [(k, t, "src", "en", *extra.values()) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string" + "".join(f", {c} string" for c in extra))


def test_words_are_cut_at_ascii_white_space_only():
    texts = [None, "", " a\u00a0b\tc\x1cd \x0b e ", "x" * 100]
    for part in words.slices(pa.array(texts), limit=4):
        found = words.find_words(part)
        for row in range(len(part)):
            spans = range(*found.bounds[row:row + 2])
            got = [part.data[found.starts[k]:found.ends[k]].tobytes().decode() for k in spans]
            assert got == re.findall(r"[^\x20\x09-\x0D]+", texts[part.first + row] or "")


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicate_groups_equal_brute_force(spark):
    base, texts = prose(1, 120), [None, "", "one two", "ONE two", " \n"]
    for k in range(40):  # copies with more and more words replaced, so that many pairs lie near the threshold
        copy = list(base)
        for at in random.Random(k).sample(range(120), k % 9):
            copy[at] = f"new{k}-{at}"
        texts.append(" ".join(copy))
    texts += [" ".join(prose(k, 60)) for k in range(50, 60)] + [" ".join(base)] * 3
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in range(len(texts))}
    kept = near_duplicates.drop_near_duplicates(documents(spark, texts, component_id="x"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and "component_id" in kept.columns
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(30, 31), (31, 30), (5, 5)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {k: 0 for k in range(21)} | {30: 30, 31: 30}


def repetition_figures(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n = len(found)
    triples, repeated, covered, longest = Counter(zip(found, found[1:], found[2:], strict=False)), set(), set(), 0
    for i in range(n):
        if i + 2 < n and triples[tuple(found[i:i + 3])] > 1:
            repeated |= {i, i + 1, i + 2}
        best = 0
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and found[i + k] == found[j + k]:
                k += 1
            best = max(best, k)
        if best >= repetition.SEED_WORDS:
            covered |= set(range(i, i + best))
            longest = max(longest, best)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [n, sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(covered), longest]


def test_repetition_figures_equal_brute_force(spark):
    draw = random.Random(3)
    texts = [None, ""] + ["".join(draw.choices(["a ", "b ", "é# ", "\n", "ab\n", " "], k=draw.choice([1, 5, 40, 90]))) for _ in range(60)]
    found = repetition.judge_repetition(documents(spark, texts)).orderBy("doc_id").collect()
    assert [list(r)[1:8] for r in found] == [repetition_figures(t) for t in texts]
    good, poor = " ".join(WORDS[:100]), "again and again " * 40
    assert [r.text for r in repetition.drop_low_quality(documents(spark, [good, poor, None])).collect()] == [good]


def test_edited_benchmark_passages_are_found(spark):
    item, other = prose(7, 40), prose(8, 40)
    edited = [f"changed{k}" if k % 7 == 3 else w.upper() for k, w in enumerate(item)]
    texts = [" ".join(prose(20, 300) + item + prose(21, 50)), " ".join(prose(22, 30)) + ", " + ", ".join(edited), " ".join(prose(23, 500)), None, ""]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert {k: r.item_id for k, r in found.items()} == {0: 1, 1: 1} and found[0].score == 1 > found[1].score
    assert texts[0][found[0].start:found[0].end] == " ".join(item)
    assert sorted(r.doc_id for r in decontamination.drop_leaks(documents(spark, texts), benchmark).collect()) == [2, 3, 4]


def test_edited_passages_are_found_beside_exact_copies(spark):
    items = [prose(k, k - 14) for k in range(30, 40)]
    edited = [[f"changed{k}" if k % 4 == 3 else w for k, w in enumerate(item)] for item in items]
    texts = [" ".join(prose(60 + k, 50) + passage + prose(90 + k, 50)) for k, passage in enumerate(items + edited)]
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k % 10) for k in range(20)]


def test_secrets_and_their_owners(spark):
    # All keys and passwords here are made up for the test.
    key, opaque, copied = "AKIA" + "Q7" * 8, "Zx9" * 8, "Ab1" * 8
    texts = [f"é token = '{'0a' * 14}' and {key}.", f"mine: {opaque}", f"see {copied}", f"see {copied}", "password: abc", None]
    docs = documents(spark, texts).withColumn("source", F.concat(F.lit("s"), F.col("doc_id").cast("string")))
    found = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.spans] for r in secrets.find_secrets(docs, F.col("source"), F.col("source")).collect()}
    assert found == {0: [("assign", 2, 39, True), ("hex", 11, 39, True), ("access", 45, 65, True)], 1: [("opaque", 6, 30, True)],
                     2: [], 3: [], 4: [], 5: []}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs, F.col("source"), F.col("source")).collect()}
    assert masked == {**dict(enumerate(texts)), 0: "é [secret]' and [secret].", 1: "mine: [secret]"}


def test_chat_layouts_and_round_trip(spark):
    # Made-up records; the texts hold control strings on purpose.
    odd = "<|end|></s>[INST] <!|x [!/INST] \n"
    records = ['{"messages":[{"role":"user","content":"a"},{"role":"assistant","content":"b"}]}',
               '{"conversations":[{"from":"human","value":"a"},{"from":"gpt","value":"b"}],"id":7}',
               '{"prompt":"a","completion":"b"}', '{"instruction":"a","output":"b"}', '{"unknown":1}']
    turns = chat.canonical_turns(spark.createDataFrame([(r,) for r in records], "j string").select(F.parse_json("j").alias("record")))
    assert [r.turns and [tuple(t) for t in r.turns] for r in turns.collect()] == [[("user", "a"), ("assistant", "b")]] * 4 + [None]
    rows = spark.createDataFrame([(1, 2, "assistant", odd), (1, 1, "user", odd), (2, 1, "assistant", None)], "conv_id long, turn long, role string, text string")
    formatted = chat.format_turns(chat.canonical_turns(chat.records_of_rows(rows)))
    found = {r.conv_id: r for r in formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                                                    chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", odd), ("assistant", odd)] and found[1].learned == odd
    assert found[1].formatted.count("<|end|>") == 2 and "[INST]" not in found[1].formatted and found[2].learned == ""


def test_ids_equal_those_of_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(file)
    draw = random.Random(5)
    parts = ["'s", "'", "ll", " the", "the", "  ", " ", "\n", "\t", "é", "12", "中", "\u00a0", "🙂", "-", "<|endoftext|>", "a" * 50]
    texts = [None, ""] + ["".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(300)]
    encoded = bpe.encode_documents(documents(spark, texts), file)
    found = bpe.decode_documents(encoded, file).orderBy("doc_id").collect()
    assert [r.ids for r in found] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r.decoded for r in found] == [t or "" for t in texts]


def test_url_rules(spark):
    assert spark.range(1).select(*url_rules.split_url(F.lit("x://A.Org?p"))).first() == ("a.org", "")
    urls = [f"http://{h}.org/news/{k}" for k in range(30) for h in "ab"] + [f"http://c.com/bets/{k}" for k in range(30)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://d.net/bets/1", "http://d.net/other/", None, "org/x"])), "page_id long, url string")
    found = url_rules.judge_urls(pages, {"org/": "allow", "com/bets/": "block"}).orderBy("page_id").collect()
    assert len(found) == 94 and [(r.rule, r.verdict) for r in found[-5:]] == [("com/bets/", "block"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow")]


def test_language_folder_of_a_blocked_site_is_no_reason_elsewhere(spark):
    urls = [f"http://a.org/{lang}/{k}" for k in range(30) for lang in ("es", "en")] + [f"http://b{k}.net/es/1" for k in range(15)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge_urls(pages, {"org/": "allow", "a.org/es/": "block"}).collect()
    assert {(r.rule, r.verdict) for r in found} == {("org/", "allow"), ("a.org/es/", "block"), (None, "allow")}


def test_shards_are_even_and_keep_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 50)
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("hot")).when(F.col("id") % 2 == 0, F.lit("small")).alias("source"))
    found = sharding.assign_shards(docs, 10).toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == 1003 and sizes.max() - sizes.min() == 1 and len(sizes) == 10
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    mixture = found.fillna("none").groupby(["source", "shard"]).size().groupby("source")
    assert (mixture.max() - mixture.min()).max() <= 2


def test_quality_model_learns_held_out_texts(spark):
    texts = [" ".join(w + ("%%%" if k % 3 == 0 else "") for w in prose(k, 80)) for k in range(240)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(160)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality_model.score_documents(docs, quality_model.train(docs, labels)).collect()}
    assert len(scores) == 242 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[k] > 0.5) == (k % 3 > 0) for k in range(160, 240)]) > 0.95


def test_license_sentences_in_order(spark):
    apache = "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance with the License.\n# You may obtain a copy of the License at"
    found = {r.doc_id: (r.licenses, r.permissive) for r in licenses.find_licenses(documents(
        spark, [apache, "Text. Licensed under CC BY-NC 4.0.", "no licence here", None, ""])).collect()}
    assert found == {0: (["Apache-2.0"], True), 1: (["CC-BY-NC-4.0"], False)}


def test_wrapped_license_notices(spark):
    notices = {
        "MIT": """MIT License\n\nCopyright (c) 2020 A\n
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:\n
The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
        "BSD-3-Clause": """// Redistribution and use in source and binary forms, with or without
// modification, are permitted provided that the following conditions are met:
//
// 1. Redistributions of source code must retain the above copyright notice, this
//    list of conditions and the following disclaimer.
// 2. Redistributions in binary form must reproduce the above copyright notice,
//    this list of conditions and the following disclaimer in the documentation
//    and/or other materials provided with the distribution.
// 3. Neither the name of the copyright holder nor the names of its
//    contributors may be used to endorse or promote products derived from
//    this software without specific prior written permission.""",
        "GPL-2.0": """    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.""",
        "GPL-3.0": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
        "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
        "Apache-2.0": """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at\n\n       http://www.apache.org/licenses/LICENSE-2.0""",
        "CC-BY-SA-4.0": "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0\nInternational License. To view a copy of this license, visit",
    }
    notices["BSD-2-Clause"] = notices["BSD-3-Clause"].partition("// 3.")[0]
    texts = [text.replace("\n", end) for text in notices.values() for end in ("\n", "\r\n")]
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert found == {2 * k + j: [name] for k, name in enumerate(notices) for j in range(2)}


@pytest.mark.parametrize("texts", [[], ["one short text"], [None, ""], ["a", "b", "c"]])
def test_texts_without_frequent_words_are_encoded(spark, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.decode_documents(bpe.encode_documents(documents(spark, texts), file), file)
    assert sorted((r.doc_id, r.decoded) for r in encoded.collect()) == [(k, t or "") for k, t in enumerate(texts)]


def test_a_stock_phrase_of_many_items_makes_no_candidates(spark):
    phrase = "choose the best answer to the question below"
    items = spark.createDataFrame([(k, " ".join([phrase, *prose(k + 500, 14)])) for k in range(60)], "item_id long, text string")
    texts = [" ".join([*prose(k + 900, 40), phrase, *prose(k, 40)]) for k in range(200)]
    edited = items.where("item_id = 7").first().text.split()
    edited[10] = edited[15] = edited[20] = "changed"
    texts[11] += " " + " ".join(edited)
    pairs = decontamination.candidates(documents(spark, texts).select("doc_id", "text"), items).collect()
    assert (11, 7) in {tuple(p) for p in pairs} and len(pairs) < 20
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(spark, texts), items).collect()] == [(11, 7)]


def test_items_that_share_most_words_are_still_found(spark):
    frame = prose(1, 16)
    items = spark.createDataFrame([(k, " ".join([*frame, f"topic{k}", "now"])) for k in range(30)], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, ["see " + " ".join([*frame, "topic3", "now"])]), items).collect()
    assert max((r.score, r.item_id) for r in found) == (1.0, 3)


def test_repeated_rows_are_near_duplicates_and_rows_without_id_stay(spark):
    a, b = " ".join(prose(1, 60)), " ".join(prose(2, 60))
    rows = [(1, a), (1, a), (2, b), (3, a + " more"), (None, b), (None, b), (None, None)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, a), (2, b), (None, b), (None, None)]))


def test_columns_with_clashing_names_are_kept(spark):
    # The password is made up for the test.
    rows = documents(spark, ["say password=hunter2222 twice", None, "plain"], _rest="r", _keeps="k", _rows="w", _rank="n", shard="s", _bucket="b")
    masked = secrets.mask_secrets(rows, F.col("source"), F.col("lang")).orderBy("doc_id").collect()
    assert "hunter" not in masked[0].text and [r.text for r in masked[1:]] == [None, "plain"]
    assert {(r["_rest"], r["_keeps"], r["_bucket"]) for r in masked} == {("r", "k", "b")}
    placed = sharding.assign_shards(rows, 2).collect()
    assert {(r["_rows"], r["_rank"]) for r in placed} == {("w", "n")} and sorted((r.shard, r.slot) for r in placed) == [(0, 0), (0, 1), (1, 0)]


def test_the_whole_pipeline_runs_on_small_and_empty_tables(spark, tmp_path):
    import corpus_pipeline

    item = " ".join(prose(5, 30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    good = " ".join(prose(6, 90))
    texts = [good, good + " end", " ".join([*prose(7, 60), item]), "short", None, " ".join(prose(8, 80)) + " password=hunter2222"]
    for name, some in (("full", texts), ("empty", [])):
        (tmp_path / name).mkdir()
        docs = documents(spark, some).withColumn("n_chars", F.length("text"))
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.read.parquet(str(tmp_path / "benchmark.parquet")).write.parquet(str(tmp_path / name / "benchmark.parquet"))
    found = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path / "full")).collect()}
    assert set(found) == {0, 5} and found[0] == good and "hunter" not in found[5]
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
