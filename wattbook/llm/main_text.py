"""Main text of web pages by a graphical model on the tree of page elements.

Sections of a page, and the text that stands directly in each of them, are nodes that are either
content or not. A section's tag and its class and id words speak for one or the other. All text of
a section shares one piece of evidence, whether it is long or mostly links, so that a long sidebar
is no more of an article than a short one; in a part whose name says what it is, length and links
say nothing. Potentials between parent and child say how seldom the answer changes from one level
to the next. Messages sent up and then down the tree (sum-product) give each node's exact marginal
probability. All probabilities are counted on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.llm.labelled_pages import PAGES
from wattbook.llm.words import utf8

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of a page.
HIDDEN = frozenset("script style head title noscript template svg iframe object textarea select datalist button".split())
#: Elements that may stand in the head; any other one ends a head that was left open.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Start tags that end an open element of the given kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Parts of class, id and role names, by what they say about an element.
CUES = {
    "advert": r"\bads?\b|advert|banner|sponsor|promo",
    "comment": r"comment|disqus|discussion|repl(y|ies)\b",
    "notice": r"cookie|consent|notice|alert|popup|modal|newsletter|subscribe|signup",
    "navigation": r"\bnav|menu|breadcrumb|pagination|sidebar|side-bar|widget|related|recommend|share|social|toolbar|complementary",
    "frame": r"header|footer|masthead|copyright|imprint",
    "body": r"article|content|post|entry|story|main|text",
}
CUE_PATTERNS = {name: re.compile(pattern) for name, pattern in CUES.items()}
#: Names that say what else is on the page, such as ``has-sidebar``.
ASIDE_NAMES = re.compile(r"\b(?:has|with|without|no)-[\w-]+")
#: Elements that may hold whole parts of a page.
SECTIONS = frozenset("article aside div fieldset footer form header main nav section table td".split())
#: Elements and cues that name a part which is not the article, and those that name the article.
UNWANTED_TAGS, UNWANTED_CUES = frozenset("aside footer form header nav".split()), frozenset(CUES) - {"body"}
WANTED_TAGS = frozenset(["article", "main"])
LONG_TEXT = 60
SMOOTHING = 0.1


class Node:
    """A section of the page or, with kind ``text``, the text that stands directly in one."""

    __slots__ = ("parent", "kind", "evidence", "label", "role", "own_text", "length", "linked", "longest")

    def __init__(self, parent: int, kind: str, evidence: tuple[str, ...], label: int, role: str):
        self.parent, self.kind, self.evidence, self.label, self.role = parent, kind, evidence, label, role
        self.own_text = self.length = self.linked = self.longest = 0


class PageTree(HTMLParser):
    """Nodes of a page, parents before children, and its ``texts`` in page order with their nodes."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "section", (), 0, "page")]
        self.texts: list[tuple[str, int]] = []
        self.open: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, node and label of its text
        self.count: Counter[str] = Counter()
        self.hidden = self.links = self.linked = 0
        self.run: list[str] = []
        self.feed(html)
        self.close()
        self._end_run()
        for node in self.nodes:
            if node.kind == "text" and self.nodes[node.parent].role != "unwanted":
                node.evidence = ("linked",) if 2 * node.linked > node.length else ("long",) if node.longest > LONG_TEXT else ()

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            _, at, label = self.open[-1]
            section = self.nodes[at]
            if not section.own_text:
                section.own_text = len(self.nodes)
                self.nodes.append(Node(at, "text", (), label, "text"))
            node = self.nodes[section.own_text]
            node.length += len(text)
            node.linked += min(self.linked, len(text))
            node.longest = max(node.longest, len(text))
            self.texts.append((text, section.own_text))
        self.run, self.linked = [], 0

    def _pop(self) -> str:
        tag = self.open.pop()[0]
        self.count[tag] -= 1
        self.hidden -= tag in HIDDEN
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._pop()
        if tag in INLINE or tag in VOID and tag != "hr":
            self.links += tag == "a"
            if tag == "br":
                self.run.append(" ")
            return
        _, at, label = self.open[-1]
        if tag not in HIDDEN:
            self._end_run()
            self.links = 0
            while self.open[-1][0] == "p" or self.open[-1][0] in CLOSES.get(tag, ()):
                self._pop()
            _, at, label = self.open[-1]
            if tag in VOID or tag in ("html", "body"):
                return
            if not self.hidden:
                at, label = self._section(tag, dict(attrs), at, label)
        self.open.append((tag, at, label))
        self.count[tag] += 1
        self.hidden += tag in HIDDEN

    def _section(self, tag: str, names: dict[str, str | None], at: int, label: int) -> tuple[int, int]:
        """The node that an element's text belongs to, a new one if the element is a part of its own."""
        main = names.get("data-main")
        label = label if main is None else int(main == "1")
        words = ASIDE_NAMES.sub(" ", " ".join(names.get(k) or "" for k in ("class", "id", "role")).lower()) if names else ""
        cue = next((n for n, p in CUE_PATTERNS.items() if p.search(words)), "none") if words.strip() else "none"
        if tag in WANTED_TAGS and cue != "comment":
            role = "wanted"
        elif tag in UNWANTED_TAGS or cue in UNWANTED_CUES:
            role = "unwanted"
        else:
            role = "wanted" if cue == "body" and tag in SECTIONS else "unknown"
        around = self.nodes[at]
        if tag == "h1" and around.evidence[:1] == ("tag header",) and self.nodes[around.parent].role == "wanted":
            return around.parent, self.nodes[around.parent].label  # an article's title may stand in a header of its own
        if around.role == "unwanted":
            # A form may go round a whole page; elsewhere only the main element is more than its surroundings.
            form = around.kind == "section" and around.evidence == ("tag form", "cue none")
            apart = tag == "main" or tag == "article" and form
        elif around.role == "wanted":
            apart = role == "unwanted"
        else:
            apart = role == "unwanted" or tag in SECTIONS
        if apart:
            self.nodes.append(Node(at, "part" if around.role == "wanted" else "section", (f"tag {tag}", f"cue {cue}"), label, role))
            at = len(self.nodes) - 1
        return at, label

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        elif self.count[tag] > 0:
            if tag not in HIDDEN:
                self._end_run()
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_run()

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._pop()
        if not self.hidden:
            self.run.append(data)
            if self.links:
                self.linked += len(data)


class ContentModel:
    """Potentials of the tree model, counted on labelled pages."""

    def __init__(self, pages: list[str]):
        seen, labels, steps = Counter(), Counter(), Counter()
        for page in pages:
            nodes = PageTree(page).nodes
            for node in nodes[1:]:
                labels[node.label] += 1
                steps[node.kind, nodes[node.parent].label, node.label] += 1
                seen.update((e, node.label) for e in node.evidence)
        self.step = {kind: [(steps[kind, p, c] + SMOOTHING) / (steps[kind, p, 0] + steps[kind, p, 1] + 2 * SMOOTHING)
                            for p in (0, 1) for c in (0, 1)] for kind in ("section", "part", "text")}
        self.odds = {e: ((seen[e, 1] + SMOOTHING) / (labels[1] + 2 * SMOOTHING)) / ((seen[e, 0] + SMOOTHING) / (labels[0] + 2 * SMOOTHING))
                     for e, _ in seen}

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of being content for every node, by one pass up and one pass down."""
        odds = self.odds
        up = [1.0] * len(nodes)  # odds of content from the node's own evidence and all below it
        for i, node in enumerate(nodes):
            up[i] = math.prod([odds.get(e, 1.0) for e in node.evidence])
        sent = [1.0] * len(nodes)  # odds that a node's message gives its parent
        for i in range(len(nodes) - 1, 0, -1):
            s00, s01, s10, s11 = self.step[nodes[i].kind]
            own = min(up[i], 1e150)
            sent[i] = (s10 + s11 * own) / (s00 + s01 * own)
            up[nodes[i].parent] *= sent[i]
        up[0] = 0.0  # the page as a whole is not content
        full, result = [0.0] * len(nodes), [0.0] * len(nodes)
        for i in range(1, len(nodes)):
            s00, s01, s10, s11 = self.step[nodes[i].kind]
            above = full[nodes[i].parent] / sent[i]  # the parent's belief without this child
            full[i] = up[i] * (s01 + s11 * above) / (s00 + s10 * above)
            full[i] = min(full[i], 1e150)
            result[i] = full[i] / (1 + full[i])
        return result


def main_text(html: str, model: ContentModel) -> str:
    """Texts whose node is more likely content than not, one per line in page order."""
    tree = PageTree(html)
    likely = model.marginals(tree.nodes)
    return "\n".join(text for text, node in tree.texts if likely[node] > 0.5)


def with_main_text(pages: DataFrame, html: str = "html", labelled: list[str] | None = None) -> DataFrame:
    """Add the ``text`` of every page's article and its length ``n_chars``.

    White space inside a block becomes one space and blocks are joined by line ends. NULL and
    empty pages have an empty text; repeated rows are each read; ``text`` and ``n_chars`` columns
    that the input already has are replaced. ``labelled`` pages replace the built-in ones.
    """
    model = ContentModel(PAGES if labelled is None else labelled)

    def extract(sources: pa.Array) -> pa.Array:
        return pa.array([main_text(s.decode(), model) for s in utf8(sources)], pa.string())

    return pages.withColumn("text", F.arrow_udf(extract, "string")(html)).withColumn("n_chars", F.length("text").cast("bigint"))
