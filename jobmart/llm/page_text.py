"""The main text of web pages, found by a linear-chain conditional random field.

A page is read as its leaf blocks in order: runs of text that no block-level tag
interrupts.  Each block is described by the tags, classes and ids that it stands in
and by its text.  The model weighs these together with the label of the block before,
and the Viterbi algorithm finds the most likely labels of the whole page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import map_rows

#: Elements whose content is never text of the page.
_HIDDEN = "script|style|template|noscript|svg|textarea|title|iframe|object|canvas|math"
#: A tag that is never closed ends at the next one, so broken pages take no longer to read.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/a-z][^<>]*+>?", re.S | re.I
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html label legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
#: Tags that say what a part of the page is for.
_PART_TAGS = frozenset("article aside footer form header main nav section".split())
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MAIN, _OTHER = 1, 0


@dataclass(slots=True)
class Block:
    """One leaf block: its text, the tag around it, and the names of all elements and of the nearest named one that it stands in."""

    text: str
    tag: str
    within: frozenset[str]
    nearest: frozenset[str]
    link_chars: int


def _names(attributes: str) -> frozenset[str]:
    """Classes, ids and roles of an element, whole and by word."""
    given = [name for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()]
    return frozenset([name.lower() for name in given] + [word.lower() for name in given for word in _WORD.findall(name)])


def leaf_blocks(page: str) -> list[Block]:
    """Blocks with text, in page order; tags left open or closed twice do no harm."""
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str], frozenset[str]]] = [("", frozenset(), frozenset())]
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    at = link_chars = 0
    in_link = False

    def close_block():
        nonlocal link_chars
        if parts and (text := " ".join("".join(parts).split())):
            blocks.append(Block(text, *stack[-1], link_chars))
        parts.clear()
        link_chars = 0

    def add(raw: str):
        nonlocal link_chars
        text = html.unescape(raw) if "&" in raw else raw
        parts.append(text)
        link_chars += len(text) if in_link else 0

    for markup in _MARKUP.finditer(page):
        if markup.start() > at:
            add(page[at : markup.start()])
        at = markup.end()
        tag = (markup[3] or "").lower()
        if tag in _BLOCK_TAGS:
            close_block()
            in_link = False
            if not markup[2]:
                names = _names(markup[4]) if markup[4] else frozenset()
                own = names or (frozenset((f"<{tag}>",)) if tag in _PART_TAGS else stack[-1][2])
                stack.append((tag, stack[-1][1].union((f"<{tag}>",), names), own))
                open_tags[tag] += 1
            elif open_tags[tag]:
                while (closed := stack.pop()[0]) != tag:
                    open_tags[closed] -= 1
                open_tags[tag] -= 1
        elif tag == "a":
            in_link = not markup[2]
        elif tag == "br":
            parts.append(" ")
    if at < len(page):
        add(page[at:])
    close_block()
    return blocks


def features(block: Block) -> list[str]:
    """What the model knows about a block."""
    text, words = block.text, block.text.count(" ") + 1
    links = "all" if block.link_chars >= 0.9 * len(text) else "some" if block.link_chars else "no"
    shape = f"{min(words, 64).bit_length()} lengths, {links} links"
    found = [f"in {name}" for name in block.within]
    found += [f"nearest {name}" for name in block.nearest]
    found += [f"tag {block.tag}", shape, f"{links} links", f"{block.tag} with {links} links"]
    if text[-1] in ".!?…»\"”":
        found.append("ends a sentence")
    if "©" in text or "(c)" in text:
        found.append("copyright")
    return found


@dataclass
class PageModel:
    """Weights of a chain with two labels; positive ones speak for main text."""

    weights: dict[str, float] = field(default_factory=dict)
    start: tuple[float, float] = (0.0, 0.0)
    steps: tuple[tuple[float, float], tuple[float, float]] = ((0.0, 0.0), (0.0, 0.0))

    def is_main(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks (Viterbi); equal chances count as main text."""
        if not blocks:
            return []
        weigh = self.weights.get
        other, main = self.start
        came_from = []
        for i, block in enumerate(blocks):
            if i:
                (oo, om), (mo, mm) = self.steps
                came_from.append((_MAIN if main + mo >= other + oo else _OTHER, _MAIN if main + mm >= other + om else _OTHER))
                other, main = max(main + mo, other + oo), max(main + mm, other + om)
            main += sum(weigh(name, 0.0) for name in features(block))
        label = _MAIN if main >= other else _OTHER
        labels = [label]
        for before in reversed(came_from):
            label = before[label]
            labels.append(label)
        return [label == _MAIN for label in reversed(labels)]


def train(pages: list[tuple[str, str]], rounds: int = 120, rate: float = 0.15, decay: float = 1e-6) -> PageModel:
    """Fit a model to ``(html, main text)`` pairs by maximum likelihood.

    Blocks of the main text are separated by an empty line; a page's block counts as
    main text if it is one of them.  Without pages, all text counts as main text.
    """
    read = [(leaf_blocks(page), set(main.split("\n\n"))) for page, main in pages]
    # Longest first: the chains that reach a place are then always the first ones.
    read = sorted(((blocks, main) for blocks, main in read if blocks), key=lambda r: -len(r[0]))
    if not read:
        return PageModel()
    places: dict[str, int] = {}
    length = max(len(blocks) for blocks, _ in read)
    cells, names = [], []
    truth, there = np.zeros((len(read), length), int), np.zeros((len(read), length), bool)
    for i, (blocks, main) in enumerate(read):
        there[i, : len(blocks)] = True
        for j, block in enumerate(blocks):
            truth[i, j] = block.text in main
            for name in features(block):
                cells.append(i * length + j)
                names.append(places.setdefault(name, len(places)))
    cells, names = np.array(cells), np.array(names)
    n_blocks, both = there.sum(), there[:, 1:]
    held = np.zeros(len(places) + 6)  # then the start's two weights, and the four steps
    slope, square = np.zeros_like(held), np.zeros_like(held)
    for turn in range(1, rounds + 1):
        scores = np.zeros((len(read), length, 2))
        scores[..., _MAIN] = np.bincount(cells, held[names], truth.size).reshape(truth.shape)
        scores[:, 0] += held[-6:-4]
        single, double = _marginals(scores, held[-4:].reshape(2, 2), there)
        missed = np.where(there, truth - single[..., _MAIN], 0)
        steps = np.zeros((2, 2))
        np.add.at(steps, (truth[:, :-1][both], truth[:, 1:][both]), 1)
        gradient = np.concatenate([
            np.bincount(names, missed.ravel()[cells], len(places)),
            np.bincount(truth[:, 0], minlength=2) - single[:, 0].sum(0), (steps - double).ravel(),
        ]) / n_blocks - decay * held
        # Adam: steps of like size for rare and frequent features.
        slope, square = 0.9 * slope + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        held += rate * (slope / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    weights = {name: float(held[place]) for name, place in places.items()}
    return PageModel(weights, tuple(held[-6:-4].tolist()), tuple(map(tuple, held[-4:].reshape(2, 2).tolist())))


def _marginals(scores: np.ndarray, steps: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each label in each place, and summed chances of each step (forward-backward)."""
    reach = there.sum(0)  # how many chains have a block in each place
    forward, backward = scores.copy(), np.zeros_like(scores)
    total = np.logaddexp(forward[:, 0, 0], forward[:, 0, 1])
    for j, on in enumerate(reach[1:], 1):
        forward[:on, j] += np.logaddexp(*(forward[:on, j - 1, k, None] + steps[k] for k in (0, 1)))
        total[:on] = np.logaddexp(forward[:on, j, 0], forward[:on, j, 1])
    double = np.zeros((2, 2))
    for j in range(len(reach) - 1, 0, -1):
        on = reach[j]
        ahead = steps + (scores[:on, j] + backward[:on, j])[:, None]
        double += np.exp(forward[:on, j - 1, :, None] + ahead - total[:on, None, None]).sum(0)
        backward[:on, j - 1] = np.logaddexp(ahead[..., 0], ahead[..., 1])
    return np.where(there[..., None], np.exp(forward + backward - total[:, None, None]), 0), double


def main_text(page: str | None, model: PageModel) -> str:
    """The main text's blocks, joined by empty lines."""
    blocks = leaf_blocks(page or "")
    return "\n\n".join(block.text for block, kept in zip(blocks, model.is_main(blocks)) if kept)


def extract_main_text(pages: DataFrame, labelled: DataFrame, most_labelled: int = 2_000) -> DataFrame:
    """``page_id, url, text``: what each page says without menus, adverts, comments and the like.

    ``labelled`` has ``html`` and the known ``main`` text; the model is fitted on
    ``most_labelled`` of them at most, those with the smallest hash.  Character references
    are decoded, white space within a block becomes one space, and blocks are joined by an
    empty line; nothing else is changed or cut.  A missing or empty page has an empty text.
    Repeated rows are read like any other; other columns are ignored.
    """
    known = labelled.select("html", "main").where("html is not null and main is not null")
    model = train([tuple(r) for r in known.orderBy(F.xxhash64("html", "main"), "html").limit(most_labelled).collect()])

    def start():
        return lambda page_id, url, page: [(page_id, url, main_text(page, model))]

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])
    return map_rows(rows, rows.columns, "page_id long, url string, text string", schema, start)
