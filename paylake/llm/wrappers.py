"""Main text of web pages, by wrappers inferred from pages of the same host.

A wrapper is a regular expression without unions over page structure: elements in
order, each of which may be optional or repeated, and texts. It starts as
the structure of one page and is aligned with that of the others; where they
differ, elements become optional or repeated and texts become slots. What every
page says at the same place belongs to the host's template and not to an
article. The wrapper also sums up how much text its slots hold, which shows what can
be left out without losing any.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.tables import own_columns
from paylake.sources.shared import stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<[a-zA-Z/!?](?:\"[^\"<>]*\"|'[^'<>]*'|[^<>])*>|<[a-zA-Z/!?][^<>]*\Z",
    re.DOTALL | re.IGNORECASE,
)
_NAME = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that ends when one of these begins beside it.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option"},
    "p": set(
        "p div ul ol dl table article section aside nav header footer main form h1 h2 h3 h4 h5 h6 pre blockquote hr figure".split()
    ),
}
FURNITURE = frozenset("head nav footer aside form button select option dialog menu iframe object".split())
_KINDS = (
    r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|menu|nav(?:igation|bar)?|side-?bar|footer|masthead"
    r"|cookies?|consent|notices?|alert|popup|modal|comments?|replies|respond|share|social|related|newsletter|subscribe"
    r"|breadcrumbs?|pagination|login|search|contentinfo|complementary)"
)
#: Whole class names, with what sites commonly put before and after them.
FURNITURE_MARKS = re.compile(
    r"(?<!\S)(?:(?:site|page|post|entry|article|blog|main|primary|secondary|global|top|bottom|left|right|header|google|js)[_-]+)*"
    + _KINDS
    + rf"(?:[_-]+(?:{_KINDS}|area|bar|block|box|button|buttons|container|form|icons|inner|items?|left|right|links?|list|posts?|section"
    r"|slot|top|bottom|unit|widget|wrap|wrapper|\d+))*(?!\S)",
    re.IGNORECASE,
)
COMMENTS = re.compile(r"(?<![^\s_-])(?:comments?|replies|respond)(?![^\s_-])", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT = "#"
#: Elements nested deeper become children of the one at this depth, as browsers do it too.
MAX_DEPTH = 200
#: Texts are template only if they stand on so many pages that differ otherwise.
TEMPLATE_PAGES = 3
#: A page is told from others by its longest texts; a place remembers some of the pages that have it.
LONGEST_TEXTS, REMEMBERED_PAGES = 4, 8


@dataclass
class Node:
    """An element of a page or a wrapper, or a text (named #).

    In a wrapper, shared holds the digests of what all pages so far say at this place, pages the
    digests of the longest texts of some of these pages, and template what is known to be template.
    """

    name: str
    children: list[Node] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    optional: bool = False
    repeated: bool = False
    skipped: bool = False
    shared: frozenset[str] = frozenset()
    pages: frozenset[str] = frozenset()
    template: frozenset[str] = frozenset()

    @property
    def furniture(self) -> bool:
        tag, _, marks = self.name.partition(" ")
        return tag in FURNITURE or bool(marks and tag not in ("html", "body", "article", "main") and FURNITURE_MARKS.search(marks))


def digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=6).hexdigest()


def _name(tag: str, token: str) -> str:
    """Name of an element: its tag, its first class, and every class, id or role that tells furniture.

    Other ids and classes often belong to one page only; numbers count as alike.
    """
    marks = []
    for found in _MARKS.finditer(token):
        values = " ".join(filter(None, found.groups())).split()
        first = values[:1] if found[0][:5].lower() == "class" else []
        marks += first + [v for v in values[len(first) :] if FURNITURE_MARKS.search(v) or COMMENTS.search(v)]
    return " ".join([tag, *(re.sub(r"\d+", "0", mark) for mark in marks)])


def parse(html: str) -> Node:
    """Elements and text blocks of a page; unclosed and misplaced tags are mended, inline ones dropped."""
    root = Node("")
    stack, buffer, links, linked, at = [root], [], 0, 0, 0

    def holder() -> Node:
        return stack[min(len(stack), MAX_DEPTH) - 1]

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(buffer)).split())
        if text:
            holder().children.append(Node(TEXT, text=text, chars=max(len(text) - linked, 0)))
        buffer.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            buffer.append(html[at : token.start()])
            linked += (token.start() - at) * bool(links)
        at = token.end()
        tag = _NAME.match(token[0])
        if tag is None or token[1]:
            continue
        closing, name = tag[1], tag[2].lower()
        if name in INLINE:
            if name == "br":
                buffer.append(" ")
            elif name == "a":
                links = 0 if closing else 1
            continue
        close_block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name.partition(" ")[0] == name), None)
            del stack[depth or len(stack) :]
            continue
        while len(stack) > 1 and name in ENDED_BY.get(stack[-1].name.partition(" ")[0], ()):
            stack.pop()
        node = Node(_name(name, token[0]))
        holder().children.append(node)
        if name not in VOID and not token[0].endswith("/>"):
            stack.append(node)
    buffer.append(html[at:])
    close_block()
    return root


def align(left: list[Node], right: list[Node], same_page: bool = False) -> list[Node]:
    """Children of two alike elements as one sequence; what only one side has becomes optional."""
    out: list[Node] = []
    matcher = SequenceMatcher(None, [n.name for n in left], [n.name for n in right], autojunk=False)
    for same, a, b, c, d in matcher.get_opcodes():
        if same == "equal":
            out += [merge(x, y, same_page) for x, y in zip(left[a:b], right[c:d])]
        else:
            for node in left[a:b] + right[c:d]:
                node.optional = True
                out.append(node)
    return fold(out)


def merge(left: Node, right: Node, same_page: bool = False) -> Node:
    """Two alike elements as one. Of their texts stay those that all pages share; one page shares all of its own."""
    return Node(
        left.name, align(left.children, right.children, same_page), "", left.chars + right.chars,
        left.optional or right.optional, left.repeated or right.repeated,
        shared=left.shared | right.shared if same_page else left.shared & right.shared,
        pages=frozenset(sorted(left.pages | right.pages)[:REMEMBERED_PAGES]),
    )


def fold(nodes: list[Node]) -> list[Node]:
    """Neighbours of the same name as one repeated element."""
    out: list[Node] = []
    for node in nodes:
        if out and out[-1].name == node.name:
            optional = out[-1].optional and node.optional
            out[-1] = merge(out[-1], node, same_page=True)
            out[-1].repeated, out[-1].optional = True, optional
        else:
            out.append(node)
    return out


def _texts(node: Node) -> Iterator[Node]:
    """Text nodes of a page or wrapper in order."""
    if node.name == TEXT:
        yield node
    for child in node.children:
        yield from _texts(child)


def generalised(page: Node) -> Node:
    """The structure of one page as a wrapper: repeated elements become one."""
    longest = sorted({n.text for n in _texts(page)}, key=lambda text: (-len(text), text))[:LONGEST_TEXTS]
    pages = frozenset([" ".join(map(digest, longest))])

    def general(node: Node) -> Node:
        if node.name == TEXT:
            return Node(TEXT, chars=node.chars, shared=frozenset([digest(node.text)]), pages=pages)
        return Node(node.name, fold([general(c) for c in node.children]), "", node.chars)

    return general(page)


def finished(wrapper: Node) -> Node:
    """wrapper with its template texts told from those that only copies of one page share."""
    shared = frozenset().union(*(n.shared for n in _texts(wrapper)))
    for node in _texts(wrapper):
        own = {next((text for text in page.split() if text not in shared), None) for page in node.pages} - {None}
        node.template = node.shared if len(own) >= TEMPLATE_PAGES else frozenset()
        node.shared = node.pages = frozenset()
    return wrapper


def to_json(node: Node) -> str:
    def plain(n: Node) -> list:
        texts = [sorted(n.shared), sorted(n.pages), sorted(n.template)] if n.name == TEXT else []
        return [n.name, n.chars, int(n.optional) + 2 * int(n.repeated), [plain(c) for c in n.children], *texts]

    return json.dumps(plain(node), separators=(",", ":"), ensure_ascii=False)


def from_json(text: str) -> Node:
    def node(n: list) -> Node:
        return Node(n[0], [node(c) for c in n[3]], "", n[1], bool(n[2] & 1), bool(n[2] & 2), False, *map(frozenset, n[4:]))

    return node(json.loads(text))


def _has_h1(node: Node) -> bool:
    return node.name.partition(" ")[0] == "h1" or any(map(_has_h1, node.children))


def mark_furniture(root: Node) -> Node:
    """root with its furniture marked as skipped.

    A header of the body is that of the site, unless it has the page's heading.
    What holds the largest article or main element is no furniture whatever its
    name. On a page without one, nor is a form or a marked element with most of
    the unlinked text, unless that is its readers' comments.
    """
    nodes = [(root, -1)]
    for at, (node, _) in enumerate(nodes):
        nodes += [(child, at) for child in node.children]
    held, article = [node.chars for node, _ in nodes], -1
    for at in range(len(nodes) - 1, 0, -1):
        node, parent = nodes[at]
        tag = node.name.partition(" ")[0]
        if tag in ("article", "main") and held[at] >= max(held[article] if article > 0 else 1, 1):
            article = at
        held[parent] += 0 if tag in FURNITURE - {"form"} else held[at]
    around = set()
    while article >= 0:
        around.add(article)
        article = nodes[article][1]
    for at, (node, parent) in enumerate(nodes):
        tag, _, marks = node.name.partition(" ")
        site_header = tag == "header" and nodes[parent][0].name.partition(" ")[0] == "body" and not _has_h1(node)
        wraps = not around and 2 * held[at] > held[0] and (tag == "form" or tag not in FURNITURE) and not COMMENTS.search(marks)
        node.skipped = at not in around and (site_header or (node.furniture and not wraps))
    return root


def _mass(node: Node) -> int:
    """Unlinked characters below a node, outside of furniture."""
    return 0 if node.skipped else node.chars + sum(map(_mass, node.children))


def _headed(node: Node) -> bool:
    """Whether a node has a heading outside of furniture."""
    return not node.skipped and (node.name[:2] in HEADINGS or any(map(_headed, node.children)))


@lru_cache(4096)
def template_texts(wrapper: str) -> frozenset[tuple[str, str]]:
    """(place, digest) of each text of the host's template; a place is the names from the root down."""
    found = set()

    def visit(node: Node, place: str) -> None:
        found.update((place, text) for text in node.template)
        for child in node.children:
            visit(child, f"{place}/{child.name}")

    visit(from_json(wrapper), "")
    return frozenset(found)


def mark_template(page: Node, template: frozenset[tuple[str, str]]) -> Node:
    """page with the texts of its host's template marked as skipped, unless it says nothing else."""
    same: list[Node] = []

    def visit(node: Node, place: str) -> None:
        if node.name == TEXT and (place, digest(node.text)) in template:
            same.append(node)
        for child in node.children:
            visit(child, f"{place}/{child.name}")

    if template:
        visit(page, "")
        for node in same:
            node.skipped = True
        if not _mass(page):
            for node in same:
                node.skipped = False
    return page


@lru_cache(4096)
def article_path(wrapper: str) -> tuple[str, ...]:
    """Names from the root to the element that holds a host's articles.

    Goes down while all that is left behind is furniture or links without a
    heading. Stops at an article or main element, above text blocks, and above
    repeated elements, which are parts of an article.
    """
    node, path = mark_furniture(from_json(wrapper)), []
    while node.name.partition(" ")[0] not in ("article", "main"):
        best = max((c for c in node.children if c.name != TEXT), key=_mass, default=None)
        if best is None or not _mass(best) or any(c is not best and (_mass(c) or _headed(c)) for c in node.children):
            break
        if best.name.partition(" ")[0] not in ("article", "main") and (
            best.repeated or all(c.name == TEXT for c in best.children)
        ):
            break
        path.append(best.name)
        node = best
    return tuple(path)


def _blocks(node: Node) -> Iterator[str]:
    if node.skipped:
        return
    if node.name == TEXT:
        yield node.text
    else:
        for child in node.children:
            yield from _blocks(child)


def _at(nodes: list[Node], path: tuple[str, ...]) -> list[Node]:
    for name in path:
        nodes = [c for n in nodes for c in n.children if c.name == name]
    return nodes


def extract(html: str, wrapper: str) -> str:
    """Text blocks of the page's article, in page order; of the whole page where the wrapper's article lacks some of its text."""
    page = mark_template(mark_furniture(parse(html)), template_texts(wrapper))
    regions = _at([page], article_path(wrapper))
    if not regions or sum(map(_mass, regions)) < _mass(page):
        regions = [page]
    return "\n\n".join(block for region in regions for block in _blocks(region))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host of pages (host, html).

    Pages with the same structure are first summed up where they are read. The
    different structures of a host are then aligned in up to 64 groups and the
    results once more, so that one task never has all structures of a large host.
    """

    def structures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made: dict[tuple[str, str], Node] = {}
            for host, html in zip(batch["host"], batch["html"]):
                page = generalised(parse(html))
                key = (host, _outline(page))
                made[key] = merge(made[key], page) if key in made else page
            rows = [(host, outline, to_json(node)) for (host, outline), node in made.items()]
            yield pd.DataFrame(rows, columns=["host", "outline", "wrapper"])

    def one(group: pd.DataFrame) -> pd.DataFrame:
        return group.head(1).assign(wrapper=to_json(reduce(merge, map(from_json, sorted(group["wrapper"])))))

    def last(group: pd.DataFrame) -> pd.DataFrame:
        return group.head(1).assign(wrapper=to_json(finished(reduce(merge, map(from_json, sorted(group["wrapper"]))))))

    schema = "host string, outline string, wrapper string"
    found = pages.mapInPandas(structures, schema)
    partial = found.groupBy("host", F.pmod(F.hash("outline"), F.lit(64))).applyInPandas(one, schema)
    return partial.groupBy("host").applyInPandas(last, schema).select("host", "wrapper")


def _outline(node: Node) -> str:
    return f"{node.name}{'+' * node.repeated}({','.join(map(_outline, node.children))})"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """pages (url, html and more) with text: the main text of each page.

    Text blocks are joined by an empty line, white space inside a block is one
    space, and character references are decoded. Texts that all pages of a host have at the
    same place are left out where at least three of them differ otherwise. NULL or empty html gives an
    empty text; pages without a url share one wrapper. Every row is kept, and
    an input column text is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    html = F.coalesce("html", F.lit(""))
    wrappers = stored(infer_wrappers(pages.select(host.alias("host"), html.alias("html"))), "wrappers")

    @F.pandas_udf("string")
    def texts(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        return pd.Series([extract(h, w) for h, w in zip(html, wrapper)], dtype=object)

    rows = own_columns(pages, "text").select(F.struct("*").alias("page"), host.alias("host"), html.alias("html"))
    return rows.join(wrappers, "host").select("page.*", texts("html", "wrapper").alias("text"))
