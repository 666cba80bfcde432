"""Labelled pages to learn from: real texts in layouts whose main part is known.

Pages that mark their article with ``<article>`` label themselves.  Their texts are
also set into layouts without that tag, as older sites, blogs and shops have them, so
that a model learns names and texts that tell an article from what stands around it.
"""

from __future__ import annotations

import random
import re
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import map_rows
from .page_text import leaf_blocks

#: Names that sites give to the parts of a page; a layout's ``[part]`` becomes one of them.
PART_NAMES = {
    "main": "content main article post entry story text body entry-content post-body article-body page-content main-content news-text single hentry blog-post",
    "menu": "menu nav navbar navigation topnav breadcrumb breadcrumbs main-menu site-nav links pagination tabs",
    "top": "header top masthead banner logo site-header page-header topbar branding",
    "side": "sidebar side aside widget rail left right column-right secondary widgets related recommended more-stories trending popular",
    "end": "footer bottom copyright site-footer page-footer legal imprint colophon credits disclaimer",
    "ad": "ad ads advert advertisement sponsored promo promotion banner-ad adsense commercial sponsor teaser-ad",
    "notice": "cookie cookie-notice cookie-banner consent gdpr notice alert popup modal overlay message privacy-notice paywall announcement",
    "comments": "comments comment comment-list comments-area discussion replies responses reader-comments disqus feedback reviews",
    "form": "newsletter subscribe signup search search-form login contact subscription register newsletter-signup",
    "share": "share social share-buttons social-links tags toolbar share-bar author-box byline meta",
}
#: ``{menu}`` and the like stand for text around the article; ``{body}`` is the article's.
#: A number of layouts put foreign parts inside the article.
LAYOUTS = (
    "<header><div class='[top]'>{line}</div><nav><ul>{menu}</ul></nav></header><main>{body}</main><aside class='[side]'><h3>{line}</h3><ul>{menu}</ul><p>{text}</p></aside><footer><p>&copy; {line}</p><p>{text}</p></footer>",
    "<div id='[top]'><p>{line}</p><ul class='[menu]'>{menu}</ul></div><div id='[main]'>{body}</div><div id='[side]'><p>{text}</p></div><div id='[end]'><p>{line}</p><p>{text}</p></div>",
    "<div class='[notice]'><p>{text}</p><button>{word}</button></div><div class='[main]'><div class='[main]'>{body}</div></div><div class='[comments]'><h3>{line}</h3><div class='[comments]'><p>{text}</p></div><div class='[comments]'><p>{text}</p></div></div>",
    "<table><tr><td class='[side]'>{menu}</td><td class='[main]'>{body}</td><td class='[side]'><p class='[ad]'>{text}</p></td></tr></table><div class='[end]'>{line}</div>",
    "<div class='[menu]'>{menu}</div><div class='[ad]'><p>{text}</p></div><article>{body}<section class='[comments]'><h2>{line}</h2><p>{text}</p><p>{text}</p></section></article><div class='[end]'>{line}</div>",
    "<article>{half}<aside><p>{text}</p></aside>{rest}<form class='[form]'><p>{text}</p><label>{line}</label><button>{word}</button></form></article><footer><ul>{menu}</ul><p>{text}</p></footer>",
    "<div class='[menu]'>{menu}</div><div class='[main]'>{half}<div class='[ad]'><p>{text}</p></div>{rest}</div><div class='[side]'><h3>{line}</h3><ul>{menu}</ul></div>",
    "<div role='banner'><p>{line}</p></div><div role='navigation'>{menu}</div><div role='main'>{body}</div><div role='complementary'><p>{text}</p></div><div role='contentinfo'><p>{text}</p></div>",
    "<div class='[notice]'>{text}</div><section class='[main]'>{body}</section><section id='[comments]'><ol><li><p>{text}</p></li><li><p>{text}</p></li></ol><form><p>{line}</p></form></section>",
    "<div><ul>{menu}</ul></div><div>{body}</div><div><ul>{menu}</ul></div><p>&copy; {line}</p>",
    "<form class='[form]'><label>{word}</label></form><article><header>{title}</header><div class='[share]'>{menu}</div>{untitled}</article><div class='[ad]'><p>{text}</p></div><div class='[notice]'><p>{line}</p></div>",
    "<nav>{menu}</nav><div class='[ad]'>{text}</div><article>{half}<div class='[ad]'>{text}</div>{rest}<div class='[side]'><p>{text}</p></div><div class='[form]'><p>{text}</p></div></article><div class='[comments]'><p>{text}</p></div><footer>&copy; {line}</footer>",
    "<header><h2>{line}</h2><p>{text}</p></header><article class='[main]'>{body}<div class='[share]'>{line}</div><footer>{line}</footer></article><section class='[comments]'><article><p>{text}</p></article><article><p>{text}</p></article></section><div class='[notice]'><p>{text}</p></div>",
)


def lay_out(layout: str, title: str, paragraphs: list[str], others: list[str], rng: random.Random) -> tuple[str, str]:
    """A page in this layout, and its main text.  ``others`` are texts that fill the rest."""
    heading = f"<h1>{escape(title)}</h1>"
    marked = [f"<p>{escape(p)}</p>" for p in paragraphs]
    half = len(marked) // 2
    page = re.sub(r"\[(\w+)\]", lambda m: rng.choice(PART_NAMES[m[1]].split()), layout)
    own = {"{title}": heading, "{untitled}": "".join(marked), "{body}": heading + "".join(marked),
           "{half}": heading + "".join(marked[:half]), "{rest}": "".join(marked[half:])}

    def foreign(kind: str) -> str:
        text = rng.choice(others)
        if kind == "{text}":
            return escape(text)
        words = text.split()[: 1 if kind == "{word}" else rng.randint(2, 9)]
        if kind != "{menu}":
            return escape(" ".join(words))
        return "".join(f"<li><a href='/{i}'>{escape(w)}</a></li>" for i, w in enumerate(words))

    for kind in ("{menu}", "{text}", "{line}", "{word}"):
        while kind in page:
            page = page.replace(kind, foreign(kind).replace("{", "&#123;"), 1)
    for kind, text in own.items():
        page = page.replace(kind, text)
    return f"<html><body>{page}</body></html>", "\n\n".join([title, *paragraphs])


def labelled_pages(pages: DataFrame, most_pages: int = 400, layouts_each: int = 4, longest: int = 100_000) -> DataFrame:
    """``html, main``: pages with one ``<article>``, as they are and in some of the layouts.

    At most ``most_pages`` pages are taken, those with the smallest hash among pages of up
    to ``longest`` characters.  Pages without text in an article, or without any outside,
    teach nothing and are left out.
    """

    def start():
        def label(page: str):
            blocks = leaf_blocks(page)
            inside = [b.text for b in blocks if "<article>" in b.within]
            outside = [b.text for b in blocks if "<article>" not in b.within]
            if not inside or not outside:
                return []
            found = [(page, "\n\n".join(inside))]
            rng = random.Random(len(page))
            title, *paragraphs = inside
            for layout in rng.sample(LAYOUTS, layouts_each):
                # Comments and notices read like articles, so an article's own sentences fill them too.
                others = [*outside, *(s for p in rng.sample(inside, min(3, len(inside))) if len(s := p[: rng.randint(20, 300)]) < len(p))]
                found.append(lay_out(layout, title, paragraphs, others, rng))
            return found

        return label

    marked = pages.select("html").where((F.length("html") <= longest) & (F.size(F.split("html", "<article", 3)) == 2))
    some = marked.orderBy(F.xxhash64("html"), "html").limit(most_pages)
    return map_rows(some, ["html"], "html string, main string", pa.schema([("html", pa.string()), ("main", pa.string())]), start)
