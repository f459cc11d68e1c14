"""Main text of web pages, by page templates learned for each layout of a host.

Pages of one layout are token streams of tags and texts. They are aligned one after the other
into a wrapper, a regular expression without alternatives: runs that recur become repeated
groups, tokens that some pages lack become optional, differing texts become slots. Slots
that hold the article are kept; texts that all pages share, and slots inside menus, adverts
and the like, are not.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|</?[a-zA-Z](?:[^>\"']|\"[^\"]*\"|'[^']*')*>|<|[^<]+", re.S)
_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is text until their end tag.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a line; all others begin a new block.
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements, and words of class, id and role, that mark parts around an article.
_SIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "head", "svg", "dialog", "menu", "object", "canvas"} | _RAW
_SIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
    "cookies", "consent", "disqus", "footer", "form", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "pagination", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget", "complementary", "contentinfo",
}
_CONTENT_TAGS = {"article", "main"}
#: A tag that closes an open one of the same kind.
_CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
_BLOCK_CLOSES_P = {"p", "div", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "table", "section", "article", "aside", "nav", "footer", "header", "form", "blockquote", "pre", "hr"}


def _element(tag: str) -> str:
    """An opening tag's name with the words of its class, id and role, as it counts for a template."""
    labels = sorted({w for m in _LABEL.finditer(tag) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()) if w})
    return ".".join([_NAME.match(tag)[1].lower(), *labels])


def _beside(element: str, inside_content: bool) -> bool:
    """Whether an element holds something around the article."""
    name, *labels = element.split(".")
    if name in _CONTENT_TAGS or name in ("html", "body"):
        return False
    return name in _SIDE_TAGS or name == "header" and not inside_content or bool(_SIDE_WORDS & set(labels))


def page_texts(html: str) -> Iterator[tuple[tuple[str, ...], bool, str]]:
    """Every text of a page with the elements it stands in and whether it begins a new block.

    Comments, markup and the content of scripts and styles are left out. Missing end tags
    are implied as browsers do.
    """
    open_, block, at = [], True, 0
    while at < len(html):
        token = _TOKEN.match(html, at)[0]
        at += len(token)
        if token == "<" or not token.startswith("<"):
            yield tuple(open_), block, token
            block = False
        elif name := _NAME.match(token):
            name = name[1].lower()
            block = block or name not in _INLINE
            if token[1] == "/":
                names = [x.split(".")[0] for x in open_]
                if name in names:
                    del open_[len(names) - 1 - names[::-1].index(name) :]
                continue
            if name in _RAW:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
                continue
            closes = _CLOSES.get(name, set()) | ({"p"} if name in _BLOCK_CLOSES_P else set())
            for i in range(len(open_) - 1, -1, -1):
                inner = open_[i].split(".")[0]
                if inner in closes:
                    del open_[i:]
                elif inner not in _INLINE:
                    break
            if name not in _VOID and not token.endswith("/>"):
                open_.append(_element(token))


def _stream(html: str) -> list[tuple[str, str]]:
    """A page as (path, text) tokens; paths without elements of a line, repeats in a row once."""
    out: list[tuple[str, str]] = []
    for path, _, text in page_texts(html):
        place = "/".join(x for x in path if x.split(".")[0] not in _INLINE)
        text = " ".join(unescape(text).split())
        if text and (not out or out[-1][0] != place):
            out.append((place, text))
        elif text:
            out[-1] = (place, "")  # a repeated group has no fixed text
    return out


def _places(paths: set[str]) -> dict[str, tuple[bool, bool]]:
    """For each path, whether it leads into an article or main element, and whether past the article."""
    places = {}
    for path in paths:
        inside, beside = False, False
        for element in path.split("/"):
            beside = beside or _beside(element, inside)
            inside = inside or element.split(".")[0] in _CONTENT_TAGS
        places[path] = inside, beside
    return places


def _framed(places: dict[str, tuple[bool, bool]]) -> bool:
    """Whether an article or main element holds the article; those in menus or comments don't."""
    return any(inside and not beside for inside, beside in places.values())


def page_layout(html: str) -> str:
    """What pages of one layout share: the two outermost elements around each text of the body, and whether an element frames the article."""
    paths = {path for path, _ in _stream(html)}
    outer = {"/".join([x for x in path.split("/") if x.split(".")[0] not in ("html", "body")][:2]) for path in paths}
    return " ".join([str(_framed(_places(paths))), *sorted(outer)])


def infer_wrapper(pages: list[str]) -> list[dict]:
    """Align pages of one layout into a wrapper: its text slots in order.

    Each slot has its `path`, the `fixed` text that all pages share there, or an empty string,
    and whether it is `optional`.
    """
    wrapper: list[dict] = []
    for number, html in enumerate(pages):
        stream = _stream(html)
        if not number:
            wrapper = [{"path": p, "fixed": t, "optional": False} for p, t in stream]
            continue
        merged: list[dict] = []
        match = SequenceMatcher(None, [s["path"] for s in wrapper], [p for p, _ in stream], autojunk=False)
        for kind, a, b, c, d in match.get_opcodes():
            if kind == "equal":
                merged += [s | {"fixed": s["fixed"] if s["fixed"] == t else ""} for s, (_, t) in zip(wrapper[a:b], stream[c:d], strict=True)]
            else:
                merged += [s | {"optional": True} for s in wrapper[a:b]]
                merged += [{"path": p, "fixed": t, "optional": True} for p, t in stream[c:d]]
        wrapper = merged
    return wrapper


def content_rules(wrapper: list[dict], pages: int) -> dict[str, bool | list[str]]:
    """What a wrapper says of each path: whether its slots hold the article, and texts to leave out.

    If an article or main element frames the article, only slots inside it can. Otherwise a text
    that all of three or more pages share belongs to the template if other slots differ.
    """
    places = _places({s["path"] for s in wrapper})
    framed = _framed(places)
    keep = {path: not beside and (inside or not framed) for path, (inside, beside) in places.items()}
    varied = any(keep[s["path"]] and not s["fixed"] for s in wrapper)
    fixed = sorted({s["fixed"] for s in wrapper if s["fixed"] and not s["optional"]}) if pages >= 3 and varied and not framed else []
    return {"keep": keep, "fixed": fixed}


def main_text(html: str, rules: dict | None) -> str:
    """The article of a page: blocks in page order, joined by one space.

    Paths that the layout's wrapper doesn't know are judged by the page's own structure.
    """
    own = None
    blocks: list[str] = []
    fixed = set((rules or {}).get("fixed", ()))
    for path, new, text in page_texts(html):
        place = "/".join(x for x in path if x.split(".")[0] not in _INLINE)
        keep = (rules or {"keep": {}})["keep"].get(place)
        if keep is None:
            if own is None:
                own = content_rules([{"path": p, "fixed": "", "optional": True} for p, _ in _stream(html)], 1)["keep"]
            keep = own.get(place, False)
        if any(_beside(x, True) for x in path if x.split(".")[0] in _INLINE):
            keep = False
        if new or not blocks:
            blocks.append("")
        if keep:
            blocks[-1] += text
    texts = (" ".join(unescape(b).split()) for b in blocks)
    return " ".join(t for t in texts if t and t not in fixed)


def extract_main_text(pages: DataFrame, sample_pages: int = 12) -> DataFrame:
    """page_id, url and the main `text` of every page (page_id, url, html).

    Every page is assigned to a layout of its host. Wrappers are inferred from at most
    `sample_pages` pages of each layout, picked by hash; every page is then read by its layout's
    wrapper. Pages without url share one host. A null or empty page gives an empty text; repeated
    rows are read as often as they occur.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    @F.pandas_udf("string")
    def layout(html: pd.Series) -> pd.Series:
        return html.map(lambda text: page_layout(text or "")).astype("object")

    def with_layout(rows: DataFrame) -> DataFrame:
        return rows.withColumn("layout", F.xxhash64(layout("html")))

    order = Window.partitionBy("host", "layout").orderBy(F.xxhash64("page_id"), "page_id")
    chosen = with_layout(pages.where("html <> ''")).select("page_id", "host", "layout").withColumn("n", F.row_number().over(order))
    chosen = stored(chosen.where(F.col("n") <= sample_pages).select("page_id").distinct(), "template-pages")

    def infer(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows.sort_values("page_id")["html"].tolist()
        rules = json.dumps(content_rules(infer_wrapper(texts), len(texts)))
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "layout": [rows["layout"].iloc[0]], "rules": [rules]})

    sample = with_layout(pages.where("html <> ''").join(chosen, "page_id", "left_semi").select("page_id", "host", "html"))
    wrappers = stored(sample.groupBy("host", "layout").applyInPandas(infer, "host string, layout long, rules string"), "page-templates")

    @F.pandas_udf("string")
    def read(html: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known: dict[str, dict] = {}
        for texts, rules in html:
            out = []
            for text, rule in zip(texts, rules, strict=True):
                if rule and rule not in known:
                    known.clear() if len(known) > 1000 else None
                    known[rule] = json.loads(rule)
                out.append(main_text(text or "", known.get(rule)))
            yield pd.Series(out, dtype="object")

    return with_layout(pages).join(wrappers, ["host", "layout"], "left").select("page_id", "url", read("html", "rules").alias("text"))
