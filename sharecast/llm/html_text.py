"""Main text of web pages by tree scoring.

Every paragraph earns points for its length and its commas, less the share of its text that lies
in links, and passes them on to its ancestors, halved at every further level. The container with
most points is the article, and what lies beside it or beside its ancestors belongs to it unless it
is mostly links or follows the page's footer.

Menus, adverts, forms, comments and the like are left out before scoring, by element, role, class
name or id. A name counts if it says furniture and nothing else. With other words in it, as in
share-price or related-work, it counts only outside an article and where most text is linked; on a
heading it never counts. A form or a name does not count either where it surrounds the article itself.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sharecast.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Blocks that hold one paragraph each; their points go to the element around them.
PARAGRAPHS = set("p pre li dd dt td th h1 h2 h3 h4 h5 h6 blockquote figcaption caption summary".split())
# Elements that end an open one of the same group when they start.
SIBLING_GROUPS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
ENDED_BY_SIBLINGS = {"p", *SIBLING_GROUPS}
SCOPES = set("ul ol menu dl table article section div".split())
NEVER_TEXT = set(
    "head script style noscript template nav footer aside button select textarea iframe object svg canvas "
    "audio video menu dialog search".split()
)
NOISE_ROLES = set("navigation banner complementary contentinfo search dialog alertdialog alert menu menubar toolbar".split())
# Words in class names and ids that mark page furniture.
FURNITURE = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promos promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs cookie cookies consent notice alert popup modal overlay newsletter subscribe subscription signup "
    "share sharing social related recommended widget pagination pager footer masthead disqus comment comments commentlist respond replies".split()
)
# Words that say nothing about the content when they stand beside those.
PLAIN_WORDS = set(
    "a and area articles bar block body bottom box btn button buttons center col column container content div footer form group head header "
    "icon icons inner item items js left link links list main media message middle module more news of outer page panel post posts primary right row "
    "secondary section side site slot stories sub text thread title toolbar tools top ui unit us wrap wrapper".split()
)
# First words of layout names that tell what stands beside the text, or does not: has-sidebar, no-nav.
LAYOUT_WORDS = {"has", "no", "with", "without"}
WORDS = re.compile(r"[^\W\d_]+")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
COMMENT_NAMES = re.compile(r"comment|disqus|repl(?:y|ies)", re.IGNORECASE)
HEADINGS = set("h1 h2 h3 h4 h5 h6 hgroup".split())
# Furniture that can hold more text than the article.
WORDY_NAMES = re.compile(r"\bads?\b|comment|disqus|repl(?:y|ies)|respond|cookie|consent|related|recommended|promo|advert|sponsor", re.IGNORECASE)
SENTENCE = 40  # characters from which text outside a paragraph is more than a label
MOST_LINKS = 0.5  # share of linked text from which a block beside the article is a list of links


def _furniture(names: str) -> str | None:
    """``plain`` if a name says furniture and nothing else, ``mixed`` if it has other words too, like share-price."""
    found = None
    for name in names.split():
        words = {w.lower() for part in WORDS.findall(name) for w in CAMEL.split(part)}
        if words & FURNITURE:
            if words <= FURNITURE | PLAIN_WORDS:
                return "plain"
            if name.lower().split("-")[0].split("_")[0] not in LAYOUT_WORDS:
                found = "mixed"
    return found


class _Wrapper:
    """An element left out for its name or as a form, and what that silences."""

    __slots__ = ("number", "outer", "wordy", "within", "doubtful", "size", "text", "linked", "articles", "mains")

    def __init__(self, number: int, outer: _Wrapper | None, wordy: bool, within: int, doubtful: bool):
        self.number, self.outer, self.wordy, self.within, self.doubtful = number, outer, wordy, within, doubtful
        self.size = self.text = self.linked = self.articles = self.mains = 0


class _Element:
    """``block`` is the innermost block around a text here, ``near`` the open elements that a new sibling would end."""

    __slots__ = ("tag", "parent", "noise", "wrapper", "points", "block", "near", "part")

    def __init__(self, tag: str, parent: _Element | None, noise: bool, wrapper: _Wrapper | None = None):
        self.tag, self.parent, self.noise, self.wrapper, self.points, self.part = tag, parent, noise, wrapper, 0.0, None
        self.block = self if tag in BLOCKS or not parent else parent.block
        self.near = {} if tag in SCOPES or not parent else parent.near
        if tag in ENDED_BY_SIBLINGS:
            self.near = self.near | {tag: self}

    def ancestors(self):
        element = self
        while element is not None:
            yield element
            element = element.parent


class _Page(HTMLParser):
    """Collects the text blocks of a page, each with the element that holds it.

    ``opened`` holds the numbers of the wrappers whose form or name does not count.
    """

    def __init__(self, html: str, opened: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.opened, self.started = opened, 0
        self.wrappers: list[_Wrapper] = []
        self.size = self.articles = 0  # text outside wordy furniture, and <article> elements
        self.free = 0  # <article> and <main> elements outside all wrappers
        self.here = _Element("#page", None, False)
        self.elements = [self.here]  # every element after the one around it
        self.open: Counter = Counter()
        self.blocks: list[tuple[_Element, str, int]] = []
        self.text: list[str] = []
        self.linked = 0
        self.footers: list[int] = []  # number of blocks before each footer of the page itself
        cut = html.rfind("<")
        if cut > html.rfind(">") and re.match(r"<[a-zA-Z/!?]", html[cut:]):
            html = html[:cut]  # the page ends inside a tag
        self.feed(html)
        self.close()
        self._end_block()
        for w in reversed(self.wrappers):  # what an inner one holds, the outer ones hold too
            holder = w.outer or self
            if not w.wordy:
                holder.size += w.size
            if w.outer:
                w.outer.text += w.text
                w.outer.linked += w.linked
                w.outer.articles += w.articles
                w.outer.mains += w.mains

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.here.block, text, self.linked))
        self.text, self.linked = [], 0

    def _enter(self, element: _Element) -> None:
        self.here = element
        self.elements.append(element)

    def _leave(self, tag: str) -> None:
        """Close the innermost open element of this tag, and all that is open inside it."""
        if self.open[tag]:
            closed = None
            while closed != tag:
                closed, self.here = self.here.tag, self.here.parent
                self.open[closed] -= 1

    def _end_siblings(self, tags: tuple[str, ...]) -> None:
        for tag in tags:
            if tag in self.here.near:
                self._leave(tag)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._end_siblings(("p", *SIBLING_GROUPS.get(tag, ())))
            if tag == "footer" and self.here.tag in ("body", "html", "#page"):
                self.footers.append(len(self.blocks))
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            self._open(tag, dict(attrs))

    def _open(self, tag: str, attrs: dict[str, str | None]) -> None:
        self.started += 1
        self.open[tag] += 1
        outer = self.here.wrapper
        if (self.here.noise and not outer) or self._is_noise(tag, attrs):
            self._enter(_Element(tag, self.here, True))
            return
        inside = self.open["article"] + self.open["main"] - (tag in ("article", "main"))
        furniture = _furniture(self._names(attrs)) if tag not in HEADINGS else None
        if tag in ("article", "main"):
            self.articles += tag == "article"
            self.free += outer is None
            if outer:
                outer.articles += tag == "article"
                outer.mains += tag == "main"
        elif (
            tag not in ("html", "body", "header")
            and self.started not in self.opened
            and ((form := "form" in (tag, (attrs.get("role") or "").lower())) or furniture == "plain" or (furniture and not inside))
        ):
            outer = _Wrapper(self.started, outer, bool(WORDY_NAMES.search(self._names(attrs))), inside, not form and furniture == "mixed")
            self.wrappers.append(outer)
        self._enter(_Element(tag, self.here, outer is not None, outer))

    def around_article(self) -> frozenset[int]:
        """Wrappers that hold the page's <main>, its only <article> or most of its text, or are hardly furniture.

        A name with other words in it, like share-price, only counts where most text is linked.
        Most text is no sign if the page marks an article elsewhere. Wordy furniture may well hold
        the only <article> or most text, but hardly both.
        """
        found = []
        for w in self.wrappers:
            signs = (w.articles == self.articles == 1, 2 * w.size > self.size and self.free <= w.within)
            if w.mains or (w.doubtful and w.linked <= MOST_LINKS * w.text) or (all(signs) if w.wordy else any(signs)):
                found.append(w.number)
        return frozenset(found)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # "/>" closes nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._leave(tag)

    def handle_data(self, data: str) -> None:
        wrapper = self.here.wrapper
        if wrapper or not self.here.noise:
            size = len(data.strip())
            if wrapper:
                wrapper.text += size
                wrapper.linked += size if self.open["a"] else 0
            if not self.open["a"] and (self.open["p"] or size >= SENTENCE):
                (wrapper or self).size += size
        if not self.here.noise:
            self.text.append(data)
            if self.open["a"]:
                self.linked += len(data.strip())

    @staticmethod
    def _names(attrs: dict[str, str | None]) -> str:
        return f"{attrs.get('class') or ''} {attrs.get('id') or ''}"

    def _is_noise(self, tag: str, attrs: dict[str, str | None]) -> bool:
        """Whether an element is left out whatever it holds."""
        if tag in ("html", "body", "main"):
            return False
        if tag == "article":
            return bool(COMMENT_NAMES.search(self._names(attrs)))
        if tag == "header":  # a page's header, not the heading of an article
            return not self.open["article"]
        return (
            tag in NEVER_TEXT
            or (attrs.get("role") or "").lower() in NOISE_ROLES
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
        )


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, one per line, or an empty string."""
    page = _Page(html or "")
    opened = page.around_article()
    if opened:
        page = _Page(html or "", opened)
    for element, text, linked in page.blocks:
        points = (1 + text.count(",") + len(text) / 100) * (1 - min(1.0, linked / len(text)))
        (element.parent if element.tag in PARAGRAPHS and element.parent else element).points += points
    for element in reversed(page.elements):  # inner elements come first
        if element.parent:
            element.parent.points += element.points / 2
    best = max(page.elements, key=lambda e: e.points)
    if best.points <= 0:
        return ""
    # An author's own mark of the article wins over a part of it.
    best = next((e for tag in ("article", "main") for e in best.ancestors() if e.tag == tag), best)
    around = set(map(id, best.ancestors())) - {id(best)}
    for element in page.elements:  # the largest element around each that does not hold the article too
        if id(element) not in around:
            element.part = element.parent.part if element.parent and element.parent.part else element
    if best.tag in ("article", "main"):
        return "\n".join(text for element, text, _ in page.blocks if element.part is best)
    # Text beside the article is judged by that element; text of its own in an element around the article by itself.
    parts, sizes = [], {}
    for i, (element, text, linked) in enumerate(page.blocks):
        parts.append(element.part or i)
        size, links = sizes.get(parts[-1], (0, 0))
        sizes[parts[-1]] = size + len(text), links + linked
    kept = {part for part, (size, links) in sizes.items() if links <= MOST_LINKS * size}
    kept |= {e for e, _, _ in page.blocks if e.tag in ("h1", "h2") and e.parent is best.parent}
    last = max(i for i, part in enumerate(parts) if part is best)
    end = next((n for n in page.footers if n > last), len(parts))
    return "\n".join(text for i, (_, text, _) in enumerate(page.blocks) if parts[i] is best or (parts[i] in kept and i < end))


@F.pandas_udf(StringType())
def _main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extract_text(html: Column | str) -> Column:
    """Main text of an HTML column; empty for null, empty and text-free pages."""
    return _main_texts(html)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, base_dir, "pages")
    rows = pages.select("page_id", "url", extract_text("html").alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))
