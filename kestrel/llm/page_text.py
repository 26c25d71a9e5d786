"""Main text of web pages, with the help of templates deduced from each host's pages.

Pages of one host come from one template. Its parts show up on the same pages
equally often, so tokens (opening tags and texts) are grouped by their
occurrence vector: how often they stand on each of the host's pages. Groups of
tokens that most pages have are the template; what lies between them are slots.
Text of the template is not content, inside an article or not, nor are slots in
menus, adverts and the like. As a host may show one article at several
addresses, text inside articles has to stand in nearly all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.names import free_name
from kestrel.llm.columns import with_python_columns

#: Templates are broadcast up to this number of hosts; beyond it, Spark shuffles pages by host.
MOST_BROADCAST = 10_000
#: Sums over tokens that a task holds before it passes them on.
MOST_SUMS = 50_000
#: Stand-ins for tokens, to count a host's pages and those with an article.
ANY_PAGE, ARTICLE_PAGE = -1, -2

#: Elements that are left out with all they hold.
RAW = frozenset("script style noscript template iframe object svg math textarea select title".split())
MARKUP = re.compile(
    rf"<!--|<!\[CDATA\[|\]\]>|<(?P<raw>{'|'.join(sorted(RAW))})\b[^<>]*(?<!/)>"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.IGNORECASE)
RAW_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in RAW}
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)

#: Elements inside a line of text: their tags don't separate words.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of their kind ends.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
#: Stands for all other elements: a new one of these kinds ends none that lies outside of them.
WALL = ""
#: Elements without main text.
OUTSIDE = frozenset("aside button dialog footer form head menu nav".split())
ARTICLE = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Occurrence vectors are sums below this number.
VECTORS = 1 << 62
#: Words in class, id and role that mark parts without main text, wherever they stand.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus gdpr menu modal nav navbar navigation newsletter notice notices pagination paywall popup promo "
    "promotion recommended related respond share sharing sidebar social sponsor sponsored subscribe subscription toolbar".split())
#: The same, but only outside an article.
PAGE_NAMES = frozenset("footer header masthead search top bottom".split())
#: Names such as has-sidebar tell what else the page has, not what the element is.
LAYOUT_NAMES = re.compile(r"(?<![a-z0-9])(?:has|with|without|no)[-_]+[a-z0-9]+")


@dataclass
class Block:
    """Text between two block-level tags, and where it stands.

    ``wraps`` counts the elements around its article whose names mark parts
    without main text; ``own_article`` tells an article element from main, and
    ``heading`` a heading inside it.
    """

    text: str
    in_article: bool
    wraps: int = 0
    own_article: bool = False
    heading: bool = False


@dataclass
class Walk:
    """One pass through a page: template tokens seen, and text blocks outside of menus and the like."""

    tokens: dict[tuple[str, bool], int] = field(default_factory=dict)  # by token and whether it stands in an article
    blocks: list[Block] = field(default_factory=list)


def _names(rest: str) -> tuple[set[str], str, bool]:
    """Words in class, id and role; class and id as written; whether the element is hidden."""
    words, written, hidden = set(), [], False
    for name, *values in ATTRIBUTE.findall(rest):
        name, value = name.lower(), "".join(values)
        if name == "style":
            hidden |= "display:none" in value.replace(" ", "").lower()
        elif name == "hidden" or name == "aria-hidden":
            hidden |= name == "hidden" or value.lower() == "true"
        else:
            lower = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower()
            words.update(re.split(r"[^a-z0-9]+", LAYOUT_NAMES.sub(" ", lower)))
            written.append(value)
    return words, " ".join(written), hidden


def markup(html: str) -> Iterator[tuple[str, re.Match | None]]:
    """Each piece of text with the tag after it; None stands for other markup, for raw elements and for the end.

    A comment or raw element without an end lasts to the end of the page. Each
    part of a page is searched a fixed number of times, so that time is in
    proportion to its length.
    """
    at, last = 0, html.rfind(">") + 1  # no tag ends after it
    while match := MARKUP.search(html, at, last):
        text, at, tag = html[at:match.start()], match.end(), match
        raw = (match["raw"] or match["tag"] or "").lower()
        if match[0] == "<!--":
            end = html.find("-->", at)
            at, tag = end + 3 if end >= 0 else len(html), None
        elif raw in RAW and not match["close"] and not (match["rest"] or "").endswith("/"):
            end = RAW_ENDS[raw].search(html, at)
            at, tag = end.end() if end else len(html), None
        elif not raw:
            tag = None
        yield text, tag
    yield html[at:].partition("<!--")[0].replace("<![CDATA[", ""), None


def walk_page(html: str | None) -> Walk:
    """Reads a whole page, however broken, in one pass."""
    walk, pieces = Walk(), []
    top = (False, False, False, 0, False, "")
    stack: list[tuple[str, bool, bool, bool, int, bool, str]] = []  # tag, outside, barred, in an article, wraps, own article, holder
    outside, barred, in_article, wraps, own_article, holder = top  # barred: outside by more than names, for articles too
    places: dict[str, list[int]] = {WALL: []}  # where each tag stands in the stack

    def end_block():
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text and not outside:
            walk.blocks.append(Block(text, in_article, wraps, own_article, in_article and holder in HEADINGS))

    def shut(tag: str, in_wall: bool = False) -> None:
        """Ends the innermost open ``tag`` and what is open in it; ``in_wall``: unless a wall stands in it."""
        nonlocal outside, barred, in_article, wraps, own_article, holder
        if places.get(tag) and not (in_wall and places[WALL] and places[WALL][-1] > places[tag][-1]):
            for name, *_ in reversed(stack[places[tag][-1]:]):
                places[name].pop()
                if name not in INLINE and name not in SELF_ENDING:
                    places[WALL].pop()
                stack.pop()
        outside, barred, in_article, wraps, own_article, holder = stack[-1][1:] if stack else top

    for text, match in markup(html or ""):
        pieces.append(text)
        tag = match["tag"].lower() if match else ""
        if not tag or tag == "wbr":
            continue
        if tag in ("br", "hr"):
            pieces.append(" ")
            continue
        if tag not in INLINE or outside:
            end_block()
        if match["close"]:
            shut(tag)
        elif tag not in VOID:
            words, written, hidden = _names(match["rest"]) if match["rest"].strip() else (set(), "", False)
            if tag in SELF_ENDING:
                shut(tag, in_wall=True)
            inside = in_article or tag in ARTICLE or "main" in words and tag in ("div", "section")
            token = f"<{tag} {written}>", inside
            walk.tokens[token] = walk.tokens.get(token, 0) + 1
            bar = barred or tag in OUTSIDE or hidden or tag == "header" and not in_article
            named = (tag not in ARTICLE and tag not in ("html", "body") or "comment" in words) and (
                not words.isdisjoint(OUTSIDE_NAMES) or not in_article and not words.isdisjoint(PAGE_NAMES))
            away = bar or named or outside and tag not in ARTICLE
            if tag in INLINE and away != outside:
                end_block()
            places.setdefault(tag, []).append(len(stack))
            if tag not in INLINE and tag not in SELF_ENDING:
                places[WALL].append(len(stack))
            stack.append((tag, away, bar, inside, wraps + named, own_article or tag == "article", holder if tag in INLINE else tag))
            outside, barred, in_article, wraps, own_article, holder = stack[-1][1:]
    end_block()
    return walk


def token_hash(token: str, in_article: bool) -> int:
    """A token's number: 0 or more, and odd if the token stands in an article."""
    return xxhash.xxh64_intdigest(token) >> 2 << 1 | in_article


def page_tokens(html: str | None) -> dict[int, int]:
    """How often a page has each token: its opening tags and its texts."""
    walk = walk_page(html)
    for block in walk.blocks:
        token = block.text, block.in_article
        walk.tokens[token] = walk.tokens.get(token, 0) + 1
    return {token_hash(*token): n for token, n in walk.tokens.items()}


def host_templates(pages: DataFrame, least_pages: int = 4) -> DataFrame:
    """The template of each host: ``template`` lists the hashes of its tokens.

    ``pages`` has host, page (a number that tells pages apart) and html. An
    occurrence vector is summed up from one hash per page and count, so that a
    host of any size is worked out by partial aggregation. A repeated page
    adds equally to all of its tokens.
    Classes hold two or more tokens that stand equally often on the same pages:
    at least half of a host's pages or, for tokens in articles, nine tenths of
    its pages with an article. Fewer than ``least_pages`` such pages have no
    template.
    """
    schema = pa.schema([("host", pa.string()), *((name, pa.int64()) for name in ("token", "pages", "vector"))])

    def rows(sums: dict[tuple[str, int], list[int]]) -> pa.RecordBatch:
        hosts, found = zip(*sums) if sums else ((), ())
        counts, vectors = zip(*sums.values()) if sums else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(
            (hosts, found, counts, vectors), schema.types, strict=True)], schema=schema)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, int], list[int]] = {}
            for host, page, html in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = page_tokens(html)
                marks = {n: xxhash.xxh64_intdigest(f"{page} {n}") >> 1 for n in {1, *found.values()}}
                found[ANY_PAGE] = 1
                if any(token > 0 and token % 2 for token in found):
                    found[ARTICLE_PAGE] = 1
                for token, n in found.items():
                    own = sums.setdefault((host, token), [0, 0])
                    own[0] += 1
                    own[1] = (own[1] + marks[n]) % VECTORS
                if len(sums) > MOST_SUMS:
                    yield rows(sums)
                    sums = {}
            yield rows(sums)

    counts = (pages.select("host", "page", "html")
              .mapInArrow(tokens, "host string, token long, pages long, vector long")
              .groupBy("host", "token").agg(F.sum("pages").alias("pages"), F.pmod(F.sum(F.col("vector").cast("decimal(20,0)")), F.lit(VECTORS)).alias("vector"))
              .where((F.col("token") < 0) | (2 * F.col("pages") >= least_pages)).checkpoint())
    sizes = (counts.where("token < 0").withColumn("in_article", F.col("token") == ARTICLE_PAGE)
             .where(F.col("pages") >= least_pages).select("host", "in_article", F.col("pages").alias("all_pages")))
    classes = (counts.where("token >= 0").withColumn("in_article", F.col("token") % 2 == 1).join(sizes, ["host", "in_article"])
               .where(F.when(F.col("in_article"), F.expr("10 * pages >= 9 * all_pages")).otherwise(F.expr("2 * pages >= all_pages")))
               .groupBy("host", "vector").agg(F.collect_set("token").alias("tokens")).where(F.size("tokens") > 1))
    return classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def article_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of a page's article.

    An article may stand in a wrapper whose name speaks of a sidebar or the
    like, but so do teasers of other articles. Those with the fewest such
    wrappers count, unless the main part around them holds more text.
    """
    inside = [block for block in blocks if block.in_article]
    least = min((block.wraps for block in inside if block.own_article), default=min((b.wraps for b in inside), default=0))
    around = [block for block in inside if block.wraps < least]
    if sum(len(b.text) for b in around) > sum(len(b.text) for b in inside if b.wraps == least):
        return around
    return [block for block in inside if block.wraps <= least]


def main_text(html: str | None, template: set[int]) -> str:
    """The text of a page's slots: those in its article, or else all outside of menus, adverts and the like.

    Articles of a host may share headings such as "Summary"; these are never template.
    """
    blocks = walk_page(html).blocks
    blocks = article_blocks(blocks) or blocks
    slots = [b.text for b in blocks if b.heading or token_hash(b.text, b.in_article) not in template]
    return " ".join(slots or [b.text for b in blocks])  # pages that are all alike have no slots


def url_host(url: Column) -> Column:
    """Host of a URL in lower case, without port; '' if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def extract_text(df: DataFrame, url: str = "url", html: str = "html", output: str = "text") -> DataFrame:
    """``df`` with the main text of each whole page: blocks in page order, joined by one space.

    White space inside a block becomes one space and character references are
    decoded. A null or empty page, and one without main text, gives ''. Pages
    without a host share one template.
    """
    templates = host_templates(df.select(url_host(F.col(url)).alias("host"), F.xxhash64(url, html).alias("page"),
                                         F.col(html).alias("html"))).checkpoint()
    few = templates.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST
    host, template, both = (free_name(name, df) for name in ("template_host", "template", "page_and_template"))
    templates = templates.select(F.col("host").alias(host), F.col("template").alias(template))
    joined = df.join(F.broadcast(templates) if few else templates, url_host(F.col(url)) == F.col(host), "left")
    kept = [name for name in df.columns if name.lower() != output.lower()]
    return with_python_columns(
        joined.select(*kept, F.struct(F.col(html).alias("html"), F.col(template).alias("template")).alias(both)), both, [(output, "string")],
        lambda: lambda rows: [[main_text(row["html"], set(row["template"] or ())) for row in rows]],
    ).select(*kept, output)
