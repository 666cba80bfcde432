"""Hard negatives, shared openings and page texts against plain versions; all rows here are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from jobmart.llm import hard_negatives
from jobmart.llm.hard_negatives import mine_hard_negatives
from jobmart.llm.page_layouts import LAYOUTS, labelled_pages, lay_out
from jobmart.llm.page_text import PageModel, extract_main_text, leaf_blocks, main_text, train
from jobmart.llm.prefix_trie import conversation_paths, end_digests, prefix_trie

VECTORS = "vec_id long, embedding array<float>, label int, cell string, score string"


def test_hard_negatives_match_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6, 8))[rng.integers(0, 6, 400)] + rng.normal(size=(400, 8)) * 0.4
    vectors = np.vstack([vectors, np.repeat(vectors[:1], 150, axis=0)]).astype(np.float32)  # a third are copies
    rows = [(i, v.tolist(), int(rng.integers(0, 3)), "x", "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] * 8, 2), (904, [1.0] * 8, None), (905, [0.5], 1), (906, [], 1)]
    table = spark.createDataFrame([*rows, *rows[:20], *((*r, "x", "x") for r in odd)], VECTORS).repartition(5)
    got = sorted(tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect())

    ids = np.array([r[0] for r in rows] + [905, 906])
    labels = np.array([r[2] for r in rows] + [1, 1])
    whole = np.floor(256 * np.vstack([vectors, [[0.5] + [0] * 7], [[0] * 8]]).astype(float)).astype(int)
    want = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            want += [(ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(near, 1)]
    assert want and got == sorted(tuple(map(int, w)) for w in want)
    assert not mine_hard_negatives(table.limit(0), F.lit(True)).collect()


def test_prefix_trie_matches_a_plain_one(spark):
    rng = random.Random(4)
    talks = {c: [(rng.choice("ua"), rng.choice(["", "é", "yes"])) for _ in range(rng.randint(1, 6))] for c in range(300)}
    talks |= {c: talks[7] for c in range(300, 500)} | {c: [] for c in range(500, 503)} | {-5: [("u", "long " * 4000)]}
    rows = [(c, i or None, role if role != "" else None, text or None, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "u", "lost", "x")], "conv_id long, turn int, role string, text string, path string").repartition(7)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    paths = conversation_paths(table, ids)
    columns = ("conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved")
    got = sorted((tuple(r) for r in prefix_trie(paths).select(*columns).collect()), key=repr)

    members, children = defaultdict(list), defaultdict(list)
    for c, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        found = [below(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(f[0] for f in found) or 1, sum(f[1] for f in found) + own

    want = [(min(m), min(members[n[:-1]]) if n else None, len(n), len(m), len(children[n]), *below(n)) for n, m in members.items()]
    assert got == sorted(want, key=repr)
    assert end_digests(paths).count() == len({tuple(t) for t in talks.values()})
    assert not prefix_trie(conversation_paths(table.limit(0))).collect()


def test_blocks_of_broken_markup():
    page = "<div class='Ad'>Buy &amp; <b>go</b><p>One<br>two</div></div></p><script>'</p>'</script> x <a href='>'>link</a><!-- <p>no"
    assert [(b.text, b.tag) for b in leaf_blocks(page)] == [("Buy & go", "div"), ("One two", "p"), ("x link", "")]


def test_main_text_of_known_and_new_layouts(spark):
    rng = random.Random(6)
    words = "the of harbour stone river winter letter green window carried slowly before night bread".split()

    def sentence(n):
        return " ".join(rng.choices(words, k=n)).capitalize() + "."

    pages = []
    for i in range(120):
        body = "".join(f"<p>{sentence(rng.randint(4, 60))}</p>" for _ in range(rng.randint(1, 9)))
        pages.append(f"<nav><ul><li><a href='/'>{sentence(1)}</a></li></ul></nav><div class='ad'>{sentence(9)}</div>"
                     f"<article><h1>{sentence(5)} &lt;{i}</h1>{body}</article><footer>&copy; {sentence(4)}</footer>")
    table = spark.createDataFrame([(i, "u", p, "x") for i, p in enumerate([*pages, None, "", "just text"])], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(table, labelled_pages(table)).collect()}
    for i, page in enumerate(pages):
        assert got[i] == "\n\n".join(b.text for b in leaf_blocks(page) if "<article>" in b.within)
    assert got[120] == got[121] == "" and len(got) == 123

    known = [(r.html, r.main) for r in labelled_pages(table.where("page_id < 100")).collect()]
    model = train(known)
    right = total = 0
    for _ in range(150):
        texts = [sentence(rng.randint(5, 50)) for _ in range(4)]
        page, main = lay_out(rng.choice(LAYOUTS), sentence(5), texts, [sentence(12), sentence(25)], rng)
        right, total = right + (main_text(page, model) == main), total + 1
    assert right >= 0.9 * total
    assert main_text("<p>a</p><p>b</p>", PageModel()) == "a\n\nb" and train([]) == PageModel()
    assert not extract_main_text(table.limit(0), labelled_pages(table.limit(0))).collect()
