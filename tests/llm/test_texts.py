"""Operators that judge each text on its own."""

from __future__ import annotations

import math
import os
import random
import re

import pytest

from jobmart.llm.byte_pair import decode, encode
from jobmart.llm.chat import conversation_digests, format_turns, parse, render
from jobmart.llm.decontaminate import find_benchmark_passages
from jobmart.llm.licences import scan_licences
from jobmart.llm.merges import PIECES, MergeTable, tokenizer_file
from jobmart.llm.quality import MEASURES, RULES, apply_quality_rules, binomial_tail, choose_cutoffs, measure
from jobmart.llm.token_counts import longest_prefix, prefix_token_counts, token_count
from jobmart.llm.toxicity import Lexicon, score_toxicity

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
TRICKY = ["", None, "it's  they'll\n\n ½ 漢字 😀", " " * 300, "a" * 5000, "<|endoftext|> we've<|endoftext|>", "x\u2003 y"]


@needs_tokenizers
def test_token_ids_match_the_library_and_decode_to_the_text(make_docs, corpus):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PIECES.pattern, mergeable_ranks=MergeTable.from_ranks(path).ids, special_tokens={})
    texts = corpus + TRICKY
    rows = decode(encode(make_docs(texts), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.text == (texts[row.doc_id] or "")
        assert row.ids == library.encode_ordinary(row.text)


@needs_tokenizers
def test_prefix_counts_match_the_library(make_docs, corpus):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = corpus[:20] + TRICKY
    counted = prefix_token_counts(make_docs(texts), path)
    for row in counted.select("*", token_count(counted.counts).alias("n"), longest_prefix(counted.counts, 7).alias("fits")).collect():
        text = texts[row.doc_id] or ""
        some = range(1, len(text) + 1) if len(text) < 500 else (1, 100, len(text))
        assert [row.counts[i - 1] for i in some] == [len(library.encode(text[:i]).ids) for i in some]
        assert row.n == (row.counts[-1] if text else 0) and row.n_bytes == len(text.encode())
        assert row.fits == max([i for i, n in enumerate(row.counts, 1) if n <= 7], default=0)


def test_turns_survive_formatting():
    rng = random.Random(2)
    parts = ["\\", "### ", "</turn>", "\n", "a", " ", "### assistant: ", "\n</turn>\n", ":"]
    turns = [("".join(rng.choices("a:\\\n#", k=rng.randint(0, 4))), "".join(rng.choices(parts, k=rng.randint(0, 8)))) for _ in range(3000)]
    written = "".join(render(*turn)[0] for turn in turns)
    assert [turn[:2] for turn in parse(written)] == turns


def test_conversations_in_order_with_missing_values(spark):
    # Made-up turns, out of order, with a missing role and text.
    rows = [(1, 1, "assistant", "yes </turn>"), (1, 0, "user", "ok?"), (2, 0, None, None), (None, 5, "assistant", "é")]
    got = {r.conv_id: r for r in conversation_digests(format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in got.items()} == {1: (2, 11), 2: (1, 0), None: (1, 1)}


def test_benchmark_passages_match_brute_force(spark, make_docs, corpus):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    items = {1: " ".join(corpus[60].split()[-30:]), 2: "changed", 3: " ".join((corpus[5] + " " + corpus[6]).split()[:8]), 4: "", 5: None}
    table = spark.createDataFrame([*items.items(), (None, corpus[1])], "item_id long, text string")
    texts = corpus + ["Changed, CHANGED"]
    windows = {}
    for i, text in items.items():
        w = words(text)
        for s in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[s : s + 13]), set()).add(str(i))
    for row in find_benchmark_passages(make_docs(texts), table).collect():
        w, hit, found = words(texts[row.doc_id]), set(), set()
        for size in set(map(len, windows)):
            for s in range(len(w) - size + 1):
                if tuple(w[s : s + size]) in windows:
                    hit |= set(range(s, s + size))
                    found |= windows[tuple(w[s : s + size])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(found))


def test_licences_by_sentences_in_order(make_docs):
    texts = [
        "Some words.\nLicensed under the Apache License, Version 2.0.\nMore.",
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance\nwith the License.\n'
        "You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n",
        "Released under the MIT License. Licensed under CC BY-NC 4.0.", "This licence is fine.", "", None,
    ]
    got = {r.doc_id: r.licences for r in scan_licences(make_docs(texts)).collect()}
    assert got == {0: ["Apache-2.0"], 1: ["Apache-2.0"], 2: ["MIT", "CC-BY-NC-4.0"], 3: [], 4: [], 5: []}


def test_licences_with_other_subjects_and_holders(make_docs):
    # Wording of common licences; projects and holders are made up.
    gnu = "you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version."
    wanted = {
        "This project is licensed under the MIT License.": ["MIT"],
        "This project is licensed under\nthe MIT License - see the LICENSE file for details.": ["MIT"],
        "This project is not licensed under the MIT License.": [],
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
        "* Neither the name of Example Inc. nor the names of its\ncontributors may be used to endorse or promote products derived from\nthis software without specific prior written permission.": ["BSD-3-Clause"],
        f"This library is free software; {gnu.format('Lesser General', '2.1')}": ["LGPL-2.1-or-later"],
        f"Example is free software: {gnu.format('Affero General', '3')}": ["AGPL-3.0-or-later"],
        f"This program is free software: {gnu.format('General', '3')}": ["GPL-3.0-or-later"],
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nCopyright": ["LGPL-3.0-only"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
        "copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at": ["EPL-2.0"],
        "To the extent possible under law, A. Writer has waived all copyright and related or neighboring rights to This Work.": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": ["GPL-2.0-or-later"],
    }
    got = {r.doc_id: r.licences for r in scan_licences(make_docs(list(wanted))).collect()}
    assert [got[i] for i in range(len(wanted))] == list(wanted.values())


def test_lexicon_folds_disguises_and_honours_exceptions():
    lexicon = Lexicon({"idiot": 2.0, "trash": 1.0, "vil*": 3.0})
    assert lexicon.weight("An IDI0T, an id\u0456ot") == 4.0  # a zero and a Cyrillic letter
    assert lexicon.weight("idiotic trash can, a vilest anvil") == 3.0


def test_toxicity_is_learnt_from_labels(spark, make_docs):
    rng = random.Random(4)
    calm = ["river", "table", "green", "slowly", "paper", "window", "seven", "garden"]
    # Invented insults with changing endings.
    texts = [" ".join(rng.choices(calm, k=40) + ([f"grumpf{rng.choice('aeiou')}"] * 3 if i % 4 == 0 else [])) for i in range(400)] + ["", None]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400) if i % 3] + [(None, 1), (1, None)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in score_toxicity(make_docs(texts), labels).collect()}
    held_out = range(0, 400, 3)
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in held_out) and scores[400] < 0.5 and scores[401] < 0.5
    assert {r.score for r in score_toxicity(make_docs(texts), labels.limit(0)).collect()} == {0.5}


def test_measures_of_a_text():
    line = "a b c d e f g h"
    assert measure(f"{line}\n{line}\n\nx# é") == (18, 19, 1, 1, 16, 3)
    assert measure("") == measure(" \n ") == (0, 0, 0, 0, 0, 0)


def test_binomial_tail_is_exact():
    for n, k, p in ((1, 0, 0.5), (40, 3, 0.1), (300, 0, 0.01)):
        assert binomial_tail(k, n, p) == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))
    assert binomial_tail(5, 5, 0.1) == 1


def test_cutoffs_reject_junk_and_spare_good_texts(spark, make_docs):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    texts = [" ".join(w + ("###" if i % 5 == 0 else "") for w in rng.choices(words, k=30)) for i in range(3000)] + ["", None]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(3000)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in apply_quality_rules(make_docs(texts), labels).collect()}
    assert not any(kept[i] for i in range(0, 3000, 5)) and not kept[3000] and not kept[3001]
    assert sum(not kept[i] for i in range(3000) if i % 5) <= 0.03 * 2400


def test_strictest_safe_cutoff_is_chosen(spark):
    cutoffs = RULES["symbols_per_word"][1]
    assert cutoffs[-3:] == (0.05, 0.02, 0.01)
    # Made-up texts of 100 words: a fifth is over the strictest cutoff only, five are over the next one too.
    measures = dict.fromkeys(MEASURES, 0) | {"n_words": 100, "word_chars": 500, "n_lines": 1}
    symbols = [2] * 1995 + [3] * 5 + [0] * 8000
    good = spark.createDataFrame([("en", *(measures | {"n_symbols": n}).values()) for n in symbols], ["stratum", *MEASURES])
    chosen = {r.rule: (r.cutoff, r.n_good, r.n_rejected) for r in choose_cutoffs(good).collect()}
    assert chosen["symbols_per_word"] == (0.02, 10_000, 5)
