"""Extract the main text of web pages by containers that the pages of a host agree on.

Every page scores its containers by the text in them that is no boilerplate. The scores are added up
per host and container path, a path being the tags and classes from the root with numbers taken out.
Each page is then read again, and the text of the container with its host's winning path is kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_within, materialize
from .expressions import parts
from .url_filter import host_and_path

_TAG_NAME = re.compile(r"/?([a-zA-Z][\w:-]*)")
# The rest of a tag, with signs inside quotes belonging to values.
_REST_OF_TAG = re.compile(r"""(?:[^'">]++|"[^"]*+"|'[^']*+')*+>""")
# The content of these is no markup; unclosed, they reach to the end of the page.
_RAW_END = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE)
    for tag in "script style noscript template svg iframe textarea title object canvas".split()
}
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot "
    "th thead tr ul".split()
)
# Opening one of these ends an open element of the same group.
_SIBLINGS = [frozenset({"li"}), frozenset({"dt", "dd"}), frozenset({"td", "th"}), frozenset({"tr"}), frozenset({"option"})]
# Elements that never hold the main text, and those that sometimes stand around all of a page.
_NEVER_TEXT = frozenset("head nav button select menu dialog".split())
_SELDOM_TEXT = frozenset("aside footer form".split())
_COMMENT_WORDS = frozenset("comment comments disqus replies".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies footer gdpr menu modal nav "
    "navbar navigation newsletter notice notices pagination popup promo promoted recommended related share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget complementary contentinfo search".split()
)
# These mark page furniture, but a heading when inside an article.
_HEADER_WORDS = frozenset({"header", "masthead"})
# Names that tell of what stands beside an element or around it, not of the element.
_LAYOUT_WORDS = frozenset("has with no without is not".split())
_PROSE = frozenset("h1 h2 h3 h4 h5 h6 p".split())
# Elements deeper than this lie beside each other, as in browsers, whose limit is somewhat higher.
_DEEPEST = 128
# A container is widened to one around it if that adds this share of the text or more.
_WORTH_WIDENING = 0.02


@dataclass(eq=False)
class _Element:
    tag: str
    path: str
    parent: _Element | None
    hidden: bool  # with all that it holds
    doubtful: bool  # boilerplate by its name, unless it holds the article
    comments: bool
    in_article: bool
    depth: int


@dataclass(eq=False)
class _Block:
    text: str
    element: _Element | None

    def around(self) -> Iterator[_Element]:
        """The elements around the text, innermost first."""
        element = self.element
        while element:
            yield element
            element = element.parent


def _named_words(names: str) -> set[str]:
    """The words by which class names tell what an element is: the first and the last of each name."""
    words = set()
    for name in names.split():
        parts = [part for part in re.split(r"[^a-z]+", name) if part]
        if parts and parts[0] not in _LAYOUT_WORDS:
            words.update({parts[0]} if parts[-1] == "widget" else {parts[0], parts[-1]})
    return words


@dataclass
class _Start:
    """What a start tag tells of its element, wherever it stands."""

    name: str  # tag and classes
    hidden: bool
    comments: bool
    furniture: bool
    boilerplate: bool


@lru_cache(maxsize=1 << 14)
def _read_start(tag: str, attributes: str) -> _Start:
    found = {name.lower(): value.strip("\"'").lower() for name, value in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
    is_page = tag in ("html", "body")
    words = set() if is_page else _named_words(f"{found.get('class', '')} {found.get('id', '')} {found.get('role', '')}")
    hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "")
    # An article element is no boilerplate for its class alone, unless readers wrote it.
    boilerplate = tag in _SELDOM_TEXT or bool(words & (_COMMENT_WORDS if tag in ("article", "main") else _BOILERPLATE_WORDS))
    classes = "".join(sorted(f".{name}" for name in set(re.sub(r"\d+", "", found.get("class", "")).split())))
    return _Start(f"/{tag}{classes}", hidden or tag in _NEVER_TEXT, bool(words & _COMMENT_WORDS), tag == "header" or bool(words & _HEADER_WORDS), boilerplate)


def _open(tag: str, attributes: str, parent: _Element | None) -> _Element:
    start = _read_start(tag, attributes)
    comments = start.comments or bool(parent and parent.comments)
    in_article = bool(parent and parent.in_article) or (tag == "article" and not comments)
    doubtful = start.boilerplate or (start.furniture and not in_article)
    # Inside a line, a name is all there is to go by.
    hidden = start.hidden or bool(parent and parent.hidden) or (doubtful and tag not in _BLOCKS and "-" not in tag)
    return _Element(tag, f"{parent.path if parent else ''}{start.name}", parent, hidden, doubtful, comments, in_article, parent.depth + 1 if parent else 0)


def _markup(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, tag name, whether it closes, and attributes of all markup, in one pass over the page.

    Comments and declarations have no name. A comment that never ends reaches to the end of the page;
    a tag that never ends is text, with all that follows.
    """
    at, quoted = page.find("<"), True
    while at >= 0:
        name = _TAG_NAME.match(page, at + 1)
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4) + 3
            yield at, end if end > 2 else len(page), "", False, ""
        elif name or page[at + 1 : at + 2] in ("!", "?"):
            # Where quotes don't close, signs inside them can't be told from the end of a tag any more.
            rest = _REST_OF_TAG.match(page, name.end() if name else at + 1) if quoted else None
            quoted = rest is not None
            end = rest.end() if rest else page.find(">", at) + 1
            if not end:
                return
            tag, closes = (name[1].lower(), page[at + 1] == "/") if name else ("", False)
            attributes = page[name.end() : end - 1] if name else ""
            if tag in _RAW_END and not closes and not (tag == "svg" and attributes.endswith("/")):
                close = _RAW_END[tag].search(page, end)
                end = (page.find(">", close.start()) + 1 or len(page)) if close else len(page)
                tag = ""
            yield at, end, tag, closes, attributes
        else:
            end = at + 1
        at = page.find("<", end if end > at else len(page))


def _all_blocks(page: str) -> Iterator[_Block]:
    """The text blocks of a page outside hidden elements."""
    stack: list[_Element] = []
    open_tags: Counter[str] = Counter()
    parts: list[str] = []

    def block() -> Iterator[_Block]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield _Block(text, next((element for element in reversed(stack) if element.tag in _BLOCKS), None))

    def close(place: int) -> None:
        open_tags.subtract(element.tag for element in stack[place:])
        del stack[place:]

    at = 0
    for start, end, tag, closes, attributes in _markup(page):
        if not (stack and stack[-1].hidden):
            parts.append(page[at:start])
        at = end
        if not tag:
            continue
        if tag in _BLOCKS:
            yield from block()
        elif tag == "br":
            parts.append(" ")
        if closes:
            if open_tags[tag] > 0:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag))
            continue
        if tag in _VOID:
            continue
        if tag in _BLOCKS:
            # A paragraph ends where the next block starts, with whatever it left open.
            if open_tags["p"] > 0:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == "p"))
            group = next((group for group in _SIBLINGS if tag in group), ())
            if any(open_tags[one] > 0 for one in group):
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i].tag in group:
                        close(i)
                        break
                    if stack[i].tag in ("ul", "ol", "dl", "table", "select"):
                        break
        if not attributes.rstrip().endswith("/") or tag in _BLOCKS:
            close(_DEEPEST)
            stack.append(_open(tag, attributes, stack[-1] if stack else None))
            open_tags[tag] += 1
    if not (stack and stack[-1].hidden):
        parts.append(page[at:])
    yield from block()


def _sizes(blocks: list[_Block]) -> dict[_Element, int]:
    """Length of the text inside each element, outer elements first."""
    sizes: Counter[_Element] = Counter()
    for block in blocks:
        for element in block.around():
            if element in sizes:
                break
            sizes[element] = 0
        if block.element:
            sizes[block.element] += len(block.text)
    inner_first = sorted(sizes, key=lambda element: -element.depth)
    for element in inner_first:
        if element.parent:
            sizes[element.parent] += sizes[element]
    return {element: sizes[element] for element in reversed(inner_first)}


def _inside(blocks: list[_Block], outer_first: Iterable[_Element], chosen: Callable[[_Element], bool]) -> set[_Block]:
    """The blocks inside any chosen element."""
    inside: set[_Element] = set()
    for element in outer_first:
        if element.parent in inside or chosen(element):
            inside.add(element)
    return {block for block in blocks if block.element in inside}


def read_blocks(page: str) -> list[_Block]:
    """The text blocks of a page outside boilerplate.

    An element that is boilerplate by its name stays if it holds the page's longest article, or, in a
    page without article element, half of the text. Comments of readers never stay.
    """
    blocks = list(_all_blocks(page))
    sizes = _sizes(blocks)
    articles = [element for element in sizes if element.tag == "article" and not element.comments]
    if articles:
        article = max(articles, key=sizes.get)
        holds = {article, *_Block("", article.parent).around()}
    else:
        total = sum(len(block.text) for block in blocks)
        holds = {element for element, size in sizes.items() if 2 * size >= total}
    dropped = _inside(blocks, sizes, lambda element: element.comments or (element.doubtful and element not in holds))
    return [block for block in blocks if block not in dropped]


@dataclass
class _Score:
    vote: float = 0.0  # share of the text in the container's blocks, and half of those one level deeper
    share: float = 0.0  # share of all text inside
    prose: float = 0.0  # 1 if headings or paragraphs lie right inside


def score_containers(blocks: list[_Block]) -> dict[str, _Score]:
    """How well each container path holds the text of a page, or of several on average."""
    scores: defaultdict[str, _Score] = defaultdict(_Score)
    total = sum(len(block.text) for block in blocks)
    articles: dict[_Element, _Element] = {}
    for element, size in _sizes(blocks).items():
        scores[element.path].share += size / total
        if element.parent in articles or element.tag == "article":
            articles[element] = articles.get(element.parent, element)
    for block in blocks:
        around = list(islice((element for element in block.around() if element.tag in _BLOCKS), 3))
        size = len(block.text) / total
        article = articles.get(block.element)
        for levels, weight in ((1, 2 / 3), (2, 1 / 3)):
            container = article or (around[min(levels, len(around) - 1)] if around else None)
            scores[container.path if container else ""].vote += weight * size
        if len(around) > 1 and around[0].tag in _PROSE:
            scores[around[1].path].prose = 1.0
    return dict(scores)


def widen(winner: str, scores: dict[str, _Score]) -> str:
    """The outermost container around ``winner`` that adds a part of the article, or ``winner`` itself.

    Headings and paragraphs beside the winner belong to the article, and so does a good share of the
    text, but for text beside it in the body.
    """
    path, chosen = winner, winner
    while winner.rpartition("/")[2].partition(".")[0] != "article" and (outer := path.rpartition("/")[0]):
        found, inner = scores.get(outer, _Score()), scores.get(path, _Score())
        in_body = outer.rpartition("/")[2].partition(".")[0] in ("body", "html")
        if found.prose >= 0.5 or (found.share - inner.share >= _WORTH_WIDENING and not in_body):
            chosen = outer
        path = outer
    return chosen


def best_container(scores: dict[str, _Score]) -> str:
    return widen(max(scores, key=lambda path: (round(scores[path].vote, 6), path)), scores) if scores else ""


def main_text(page: str | None, path: str | None) -> str:
    """The text inside the containers with the given path, or in the page's best one if it has none of those."""
    blocks = read_blocks(page or "")
    elements = _sizes(blocks)
    inside = _inside(blocks, elements, lambda element: element.path == path)
    if not inside and (best := best_container(score_containers(blocks))):
        inside = _inside(blocks, elements, lambda element: element.path == best)
    return " ".join(block.text for block in blocks if block in inside or not inside)


_VOTES = pa.list_(pa.struct([("path", pa.string()), ("vote", pa.float64()), ("share", pa.float64()), ("prose", pa.float64())]))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", output: str = "main_text") -> DataFrame:
    """``pages`` with a column ``output``: the main text, empty if there is none.

    Blocks are joined in page order by one space, with white space inside them reduced to one space.
    A null page is empty. Pages without a host vote together, as one host. Of equally good containers
    the last by name wins. A column already named ``output`` is replaced.
    """

    @F.arrow_udf("array<struct<path:string,vote:double,share:double,prose:double>>")
    def score(found: pa.Array) -> pa.Array:
        votes = []
        for page in (page for part in parts(found) for page in part):
            votes.append([{"path": path, **vars(one)} for path, one in score_containers(read_blocks(page or "")).items()])
        return pa.array(votes, _VOTES)

    @F.arrow_udf("string")
    def extract(found: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([main_text(*pair) for pages, paths in zip(parts(found), parts(paths)) for pair in zip(pages, paths)], pa.string())

    @F.arrow_udf("string")
    def widened(winners: pa.Array, around: pa.Array) -> pa.Array:
        known = ({one.pop("path"): _Score(**one) for one in scores} for scores in around.to_pylist())
        return pa.array([widen(*pair) for pair in zip(winners.to_pylist(), known)], pa.string())

    votes = materialize(
        pages.select(host_and_path(F.col(url_col))[0].alias("__host"), F.explode(score(F.col(html_col))).alias("vote"))
        .groupBy("__host", "vote.path")
        .agg(F.sum("vote.vote").alias("vote"), F.avg("vote.share").alias("share"), F.avg("vote.prose").alias("prose"))
    )
    winners = votes.groupBy("__host").agg(F.max_by("path", F.struct(F.round("vote", 6), "path")).alias("winner"))
    # The winner and the containers around it, whose paths it starts with.
    levels = F.split("winner", "/")
    outer = F.explode(F.transform(levels, lambda _, i: F.array_join(F.slice(levels, F.lit(1), i + 1), "/"))).alias("path")
    around = winners.select("__host", "winner", outer).join(votes, ["__host", "path"])
    around = around.groupBy("__host", "winner").agg(F.collect_list(F.struct("path", "vote", "share", "prose")).alias("around"))
    paths = materialize(around.select("__host", widened("winner", "around").alias("__path")))
    hosted = pages.withColumn("__host", host_and_path(F.col(url_col))[0])
    return (
        hosted.join(broadcast_within(paths, paths.count()), "__host", "left")
        .withColumn(output, extract(F.col(html_col), F.col("__path")))
        .drop("__host", "__path")
    )
