"""Joins and removals of repeated text against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from jobmart.llm import line_dedup, substring_dedup
from jobmart.llm.line_dedup import remove_repeated_lines
from jobmart.llm.ngram_join import class_keys, similar, similar_texts
from jobmart.llm.substring_dedup import LENGTH, remove_repeats, repeated_strings


def _shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def _groups(ids, texts):
    sets, group = list(map(_shingles, texts)), list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {}
    for i, g in zip(ids, group):
        if i is not None:
            first[g] = min(i, first.get(g, i))
    return [(i, len(s), first.get(g)) for i, s, g in zip(ids, sets, group)]


def _key(row):
    return tuple((v is None, v) for v in row)


def test_similar_texts_match_all_pairs(make_docs, corpus):
    ids = [None if i == 7 else 11 if i == 12 else 1000 - i for i in range(len(corpus))]
    got = similar_texts(make_docs(corpus, ids)).collect()
    assert sorted(map(tuple, got), key=_key) == sorted(_groups(ids, corpus), key=_key)


def test_similar_sets_share_a_combination():
    rng = np.random.default_rng(3)
    for size in (*range(1, 60), 200, 1000):
        a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
        b = np.unique(np.concatenate((a[rng.permutation(len(a))[size // 9 :]], rng.integers(0, 1 << 63, size // 9).astype(np.uint64))))
        if similar(a, b):
            assert set(class_keys(a)) & set(class_keys(b))


def test_no_documents(make_docs):
    empty = make_docs([])
    assert similar_texts(empty).collect() == remove_repeats(empty).collect() == remove_repeated_lines(empty).collect() == []


def _cut(ids, texts):
    raw = [(t or "").encode() for t in texts]
    order = [float("inf") if i is None else i for i in ids]
    first = {}
    for i, t in zip(order, raw):
        for s in range(len(t) - LENGTH + 1):
            first[t[s : s + LENGTH]] = min(i, first.get(t[s : s + LENGTH], i))
    result = []
    for i, of, t in zip(ids, order, raw):
        gone = np.zeros(len(t) + 1, bool)
        for s in range(len(t) - LENGTH + 1):
            if first[t[s : s + LENGTH]] < of:
                gone[s : s + LENGTH] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        result.append((i, len(t), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), kept))
    return result


def test_repeated_strings_match_brute_force(make_docs, corpus):
    ids = [None if i == 7 else 988 if i == 11 else 1000 - i for i in range(len(corpus))]
    got = [(*row[:4], bytes(row.kept)) for row in remove_repeats(make_docs(corpus, ids)).collect()]
    assert sorted(got, key=_key) == sorted(_cut(ids, corpus), key=_key)


def test_index_finds_all_repeated_strings():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 2, 3000).astype(np.uint8)
    left = 1000 - np.arange(3000) % 1000
    places, starts = repeated_strings(data, left, 12)
    got = {tuple(sorted(g)) for g in np.split(places, starts[1:])}
    want = {}
    for i in range(3000):
        if left[i] >= 12:
            want.setdefault(data[i : i + 12].tobytes(), []).append(i)
    assert got == {tuple(g) for g in want.values() if len(g) > 1}


def test_segments_of_one_gram_are_compared_over_many_batches(monkeypatch):
    # Made-up texts around one k-gram, which come in small batches and overflow the index each time.
    rng = np.random.default_rng(4)
    around = [bytes(rng.integers(97, 99, 34).astype(np.uint8)) for _ in range(6)]
    pieces = [(5, rng.choice(around) + b"0123456789abcdef" + rng.choice(around), i // 2, i, 3) for i in range(80)]
    first, want = {}, set()
    for _, text, owner, key, at in pieces:
        for s in range(len(text) - LENGTH + 1):
            if first.setdefault(text[s : s + LENGTH], owner) < owner:
                want |= {(key, at + b) for b in range(s, s + LENGTH)}
    monkeypatch.setattr(substring_dedup, "INDEX_BYTES", 500)
    names = ["gram", "segment", "owner", "key", "at"]
    batches = [pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*pieces[i : i + 7]))))) for i in range(0, 80, 7)]
    spans = [row for found in substring_dedup._covered_spans(iter(batches)) for row in found.to_pylist()]
    assert {(r["key"], b) for r in spans for b in range(r["start"], r["end"])} == want


def test_lines_keep_their_first_place(make_docs):
    long = "The quick brown fox jumps over the lazy dog while the band plays on and nobody in town minds the noise at all"
    near = long.replace("lazy", "hazy")
    other = "Nothing here is like the line above, which is the point of having it in this small table of made-up lines"
    texts = [f"{other}\n\nshort", f"{near}\n{other}\nshort", f"{long}\nown line", None, "", " \n ", f"{long}\n{long}"]
    got = {r.doc_id: r.text for r in remove_repeated_lines(make_docs(texts)).collect()}
    assert got == {0: f"{other}\n\nshort", 1: near, 2: "own line", 3: None, 4: "", 5: " \n ", 6: ""}


def test_near_copies_are_found_among_lines_with_a_common_passage(make_docs):
    # Made-up lines: pairs of near copies that all begin with the same 300 characters.
    rng = random.Random(8)
    passage, *own = ("".join(rng.choices("abcdefghij ", k=k)) for k in (300, *[60] * 500))
    texts = [f"{passage}{text}{end}" for end in ("", "!?") for text in own]
    got = {r.doc_id: r.text for r in remove_repeated_lines(make_docs(texts)).collect()}
    assert got == {i: text if i < len(own) else "" for i, text in enumerate(texts)}


def test_lines_with_little_in_common_share_few_bands(spark):
    # Made-up lines: pairs that begin with the same 25 characters and differ in the other 60.
    rng = random.Random(9)
    phrases, *own = (["".join(rng.choices("abcdefghij ", k=k)) for _ in range(2000)] for k in (25, 60, 60))
    lines = [(i, phrase + rest) for i, (phrase, rest) in enumerate(zip(phrases * 2, own[0] + own[1]))]
    bands = line_dedup._bands(spark.createDataFrame(lines, "line_key long, line string"))
    assert bands.groupBy("band").count().where("count > 1").count() < 20


def test_near_copies_of_repeated_phrases_are_found(make_docs):
    # Made-up lines that say one phrase two hundred times; their near copies say it half as often.
    rng = random.Random(12)
    own = ["".join(rng.choices("abcdefghij ", k=50)) for _ in range(60)]
    texts = [phrase * 200 for phrase in own] + [f"{phrase * 100}!" for phrase in own]
    got = {r.doc_id: r.text for r in remove_repeated_lines(make_docs(texts)).collect()}
    assert got == {i: text if i < len(own) else "" for i, text in enumerate(texts)}


def test_lines_of_repeated_rows_and_missing_ids(make_docs):
    docs = make_docs(["same line", "same line", "same line"], [4, 4, None])
    got = remove_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id is None, r.text) for r in got.collect()) == [(False, "same line"), (False, "same line"), (True, "")]
