"""Main text of web pages, by deducing the template that pages of a host share.

Tags and texts that occur equally often on the same pages of a host form an equivalence
class. Classes with enough members, on enough pages, are the host's template, put there by
the site and not by the author; what stands between them are slots. The slot that holds most
text of the host is its main slot. Template text goes where it stands outside of articles and
of the main slot. Names such as ``menu`` in a tag are a hint that an element beside the main
slot is no article; inside of one, only tags and names that say nothing else count.
Occurrence vectors are compared by hash sums over pages, so a host of any size is counted
by partial aggregates and never gathered.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from itertools import takewhile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerml.operators.joins import join_lookup
from ledgerml.session import materialize

# Templates are broadcast up to this many tokens in all, of eight bytes each.
BROADCAST_TOKENS = 2_000_000

# A token belongs to a template if at least this share of the host's pages has it. That also
# bounds a template: it has at most 1 / SHARE times as many tokens as an average page.
SHARE = 0.5

# Text counts as template only on hosts with this many different pages, and in a class of
# this many members; fewer can agree by chance.
LEAST_PAGES = 5
LEAST_MEMBERS = 3

# Text in an element that is hinted to be aside weighs this much less as the main slot.
HINT_WEIGHT = 0.25

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attrs>(?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>]*+))*+)>|<[!?/][^>]*>", re.S | re.I)
_MARKED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements that lay out a page; only these can open a slot.
_LAYOUT = frozenset("html body div section article main nav header footer aside form table ul ol dl figure dialog".split())
# These belong to the text around them, so they are no slots of their own.
_LISTS = frozenset("ul ol dl figure".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
_ARTICLE = frozenset(("article", "main"))
_NEVER_ASIDE = _ARTICLE | {"html", "body"}
# Elements without any text of an article, and never around one.
_CONTROLS = frozenset("head button select".split())
# Elements, and words in a class, id or role, that mark what isn't part of an article.
_ASIDE = frozenset("nav header footer aside form dialog head button select".split())
_ASIDE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                         "cookies disqus footer header masthead menu nav navbar navigation newsletter notice popup promo "
                         "related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that may stand beside those above in the name of such an element inside an article.
_PLAIN_WORDS = frozenset("area article bar block body box button buttons container content form inner items links list post "
                         "section text thread top bottom wrap wrapper".split())
# Inside an article these elements belong to it.
_PART_OF_ARTICLE = frozenset(("header", "footer"))


def _tag(match: re.Match) -> str:
    """A tag as it counts in a template: its name with its class, id and role, or ``/name``."""
    name = match["name"].lower()
    if match["close"]:
        return "/" + name
    marks = " ".join(" ".join(filter(None, m)) for m in _MARKED.findall(match["attrs"])).lower()
    return f"{name} {marks}".strip()


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little") >> 1


@lru_cache(1 << 16)
def _token(tag: str) -> int:
    """What stands for a whole tag in a template: a negative number."""
    return ~_hash(tag)


def _pieces(page: str) -> Iterator[tuple[str, int | None, re.Match | None]]:
    """Every text with its token (none if blank) and the markup after it.

    The token of a text, a positive number, depends on the layout elements around it, so
    that a phrase of the footer is not mistaken for the same phrase in an article.
    """
    path: list[str] = []
    at = 0
    for match in [*_MARKUP.finditer(page), None]:
        text = page[at: match.start() if match else len(page)]
        words = " ".join(text.split())
        yield text, _hash("/".join(path) + " " + words) if words else None, match
        if not match:
            return
        at = match.end()
        name = (match["name"] or "").lower()
        if name in _LAYOUT:
            if not match["close"]:
                path.append(name)
            elif name in path:
                del path[len(path) - 1 - path[::-1].index(name):]


def page_tokens(page: str | None) -> Counter[int]:
    """How often each text and each layout tag occurs on a page."""
    found: Counter[int] = Counter()
    for _, text, match in _pieces(page or ""):
        if text is not None:
            found[text] += 1
        if match and match["name"] and match["name"].lower() in _LAYOUT:
            found[_token(_tag(match))] += 1
    return found


def host_templates(pages: DataFrame, html_col: str, host_col: str, key_col: str) -> DataFrame:
    """The template of every host: columns ``host_col``, ``template`` (array of tokens).

    Tokens on too few of the host's pages are left out. Those with equal occurrence vectors
    form a class. Tags belong to the template if they stand once on each page that has them,
    texts if they stand equally often on each; the others are content of slots.
    """

    @F.pandas_udf("array<struct<token: bigint, n: int>>")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"token": a, "n": n} for a, n in page_tokens(t).items()])

    sizes = materialize(pages.groupBy(host_col).agg(
        F.count(F.lit(1)).alias("pages"), F.count_distinct(F.xxhash64(html_col)).alias("different")))
    found = pages.select(host_col, key_col, F.explode(tokens(html_col)).alias("t")).select(host_col, key_col, "t.*")
    part = F.xxhash64(key_col, "n").cast("decimal(20,0)")
    vectors = found.groupBy(host_col, "token").agg(F.sum(part).alias("vector"), F.max("n").alias("most"),
                                                   F.min("n").alias("least"), F.count(F.lit(1)).alias("on_pages"))
    common = join_lookup(vectors, sizes, host_col).where(F.col("on_pages") >= SHARE * F.col("pages"))
    classes = common.where((F.col("most") == 1) | (F.col("token") >= 0) & (F.col("most") == F.col("least"))).groupBy(
        host_col, "vector", "most").agg(F.collect_list("token").alias("tokens"), F.first("different").alias("different"))
    texts_too = (F.col("different") >= LEAST_PAGES) & ((F.size("tokens") >= LEAST_MEMBERS) | (F.col("most") > 1))
    return classes.groupBy(host_col).agg(F.flatten(F.collect_list(
        F.when(texts_too, F.col("tokens")).otherwise(F.filter("tokens", lambda t: t < 0)))).alias("template"))


def _is_aside(tag: str) -> bool:
    name, *marks = re.split(r"[^a-z0-9]+", tag)
    return name in _ASIDE or not _ASIDE_WORDS.isdisjoint(marks)


def _is_aside_inside(tag: str) -> bool:
    """The same for an element inside an article: a whole class, id or role must speak of nothing else."""
    name, *names = tag.split(" ")
    parts = [re.split(r"[^a-z0-9]+", n) for n in names]
    return name in _ASIDE - _PART_OF_ARTICLE or any(
        not _ASIDE_WORDS.isdisjoint(p) and _ASIDE_WORDS.union(_PLAIN_WORDS).issuperset(p) for p in parts)


@dataclass(frozen=True)
class _Element:
    name: str
    label: int  # the tag's token if it is in the template, else that of its name
    in_template: bool
    hinted: bool
    main: bool  # whether it is, or holds, the main slot
    inside: bool  # whether it is, or lies in, an article or the main slot

    @property
    def aside(self) -> bool:
        return self.name in _CONTROLS or self.hinted and not self.main


def _texts(page: str, template: frozenset[int], main: tuple[int, ...]) -> Iterator[tuple[str, bool, bool, list[_Element]]]:
    """Every text with whether it is template, whether a block ends after it, and the elements around it.

    An element stays open until its own end tag or that of a template element around it, so
    missing end tags inside a slot do no harm to the slots after it.
    """
    open_: list[_Element] = []
    for text, token, match in _pieces(page):
        name = (match["name"] or "").lower() if match else ""
        yield text, token in template, not match or bool(name) and name not in _INLINE, open_
        if name not in _LAYOUT and name not in _ASIDE:
            continue
        if not match["close"]:
            tag = _tag(match)
            known = _token(tag) in template
            label = _token(tag if known else name)
            at = len(open_)
            on_way = at < len(main) and main[at] == label and (not open_ or open_[-1].main)
            within = bool(open_) and open_[-1].inside
            hinted = name not in _NEVER_ASIDE and (_is_aside_inside(tag) if within else _is_aside(tag))
            inside = within or name in _ARTICLE or on_way and at + 1 == len(main) and name not in _NEVER_ASIDE
            open_.append(_Element(name, label, known, hinted, on_way, inside))
            continue
        for i in range(len(open_) - 1, -1, -1):
            if open_[i].name == name:
                del open_[i:]
                break
            if open_[i].in_template and _token("/" + open_[i].name) in template and _token("/" + name) not in template:
                break  # a stray end tag from a slot's content can't end a template element


def slot_weights(page: str | None, template: frozenset[int]) -> dict[tuple[tuple[int, ...], bool], float]:
    """How much text each slot of a page holds, by the labels of the elements around it and whether one is an article."""
    found: dict[tuple[tuple[int, ...], bool], float] = {}
    for text, known, _, around in _texts(page or "", template, ()):
        in_article = any(e.name in _ARTICLE for e in around)
        if (in_article or not known) and (size := len(text.strip())) and not any(e.name in _CONTROLS for e in around):
            outer = takewhile(lambda e: e.name not in _LISTS, around)
            slot = tuple(e.label for e in outer), in_article
            found[slot] = found.get(slot, 0.0) + size * HINT_WEIGHT ** sum(e.hinted for e in around)
    return found


def article_text(page: str | None, template: frozenset[int], main: tuple[int, ...] = (), in_article: bool = True) -> str:
    """Text of a page's slots that aren't aside.

    ``template`` holds the host's template, ``main`` the labels of the elements around its
    main slot. If that lies in an article element (``in_article``), text outside of such
    elements goes on pages that have one. Within articles and the main slot no text counts
    as template, however many pages share it.
    """
    blocks: list[tuple[bool, str]] = []
    words: list[str] = []
    for text, known, ends, around in _texts(page or "", template, main):
        if not any(e.aside for e in around):
            own = around and (around[-1].inside or around[-1].main and len(around) == len(main))
            words.append(text if own or not known else " ")
        if ends:
            if block := " ".join(html.unescape("".join(words)).split()):
                blocks.append((any(e.name in _ARTICLE for e in around), block))
            words.clear()
    article = in_article and " ".join(text for inside, text in blocks if inside)
    return article or " ".join(text for _, text in blocks)


def main_slots(pages: DataFrame, html_col: str, host_col: str) -> DataFrame:
    """The slot with most text of every host: ``host_col``, ``main`` (labels of the elements around it), ``in_article``."""

    @F.pandas_udf("array<struct<main: array<bigint>, in_article: boolean, weight: double>>")
    def slots(htmls: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([[{"main": list(path), "in_article": inside, "weight": weight} for (path, inside), weight
                           in slot_weights(h, frozenset(() if t is None else t)).items()] for h, t in zip(htmls, found)], dtype=object)

    sums = (pages.select(host_col, F.explode(slots(html_col, "template")).alias("s")).select(host_col, "s.*")
            .groupBy(host_col, "main", "in_article").agg(F.sum("weight").alias("weight")))
    best = F.max_by(F.struct("main", "in_article"), F.struct(F.round("weight", 3), "main"))
    return sums.groupBy(host_col).agg(best.alias("best")).select(host_col, "best.*")


def _side(lookup: DataFrame, tokens: str) -> DataFrame:
    held = lookup.agg(F.sum(F.size(tokens) + 8)).first()[0] or 0
    return F.broadcast(lookup) if held <= BROADCAST_TOKENS else lookup


def extract_text(pages: DataFrame, html_col: str = "html", url_col: str = "url", id_col: str = "page_id") -> DataFrame:
    """Add ``text``, the main text of every whole page, and its length ``n_chars``.

    Character references are decoded, white space within a block becomes one space and
    blocks are joined in page order by a space. Null and empty pages have an empty text.
    Pages without a URL or with one that names no host share a template. Repeated rows and
    null ids are allowed. Existing columns named ``text`` or ``n_chars`` are replaced.
    """
    data = pages.drop("text", "n_chars").withColumn(
        "__host", F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^[^:/?#]+://([^/?#]*)", 1), F.lit(""))))
    keyed = data.select("__host", F.xxhash64(id_col, url_col).alias("__page"), F.col(html_col).alias("__html"))
    templates = materialize(host_templates(keyed, "__html", "__host", "__page"))
    side = _side(templates, "template")
    mains = _side(materialize(main_slots(keyed.join(side, "__host", "left"), "__html", "__host")), "main")

    @F.pandas_udf("string")
    def text(htmls: pd.Series, found: pd.Series, main: pd.Series, in_article: pd.Series) -> pd.Series:
        return pd.Series([article_text(h, frozenset(() if t is None else t), () if m is None else tuple(m), a is None or bool(a))
                          for h, t, m, a in zip(htmls, found, main, in_article)], dtype=object)

    marked = data.join(side.withColumnRenamed("template", "__template"), "__host", "left").join(
        mains.select("__host", F.col("main").alias("__main"), F.col("in_article").alias("__in")), "__host", "left")
    return (marked.withColumn("text", text(F.col(html_col), F.col("__template"), F.col("__main"), F.col("__in")))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*data.drop("__host").columns, "text", "n_chars"))
