"""The article of a web page by minimum cut.

A page is cut into blocks of text. What a block looks like (its elements and their names, links,
length, punctuation) gives it a cost for being called boilerplate or content. Blocks that follow
each other or share a parent element cost something to part, the less the more they differ in
links: a "read more" says nothing about the paragraph above it. The cheapest labelling of all blocks
together is a minimum cut: blocks are nodes between a source (content) and a sink (boilerplate),
costs are capacities, and the maximum flow finds the cut.

Forms and elements named like a sidebar or header cost their blocks a lot, unless they wrap the
page: one that leaves next to no text outside such elements can't be what surrounds the article."""

from __future__ import annotations

import heapq
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.sources.tables import read_table

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

# Elements whose content is no text of the page.
SILENT = {"script", "style", "noscript", "template", "iframe", "svg", "math", "object", "canvas", "title", "textarea", "select", "button", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that end where another of the same kind begins.
CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "div", "section", "article", "body"}
AROUND = {"nav", "footer", "aside", "menu", "dialog", "head"}
FORMS = {"form", "fieldset"}
OUTSIDE = 0.1  # least share of a page's text outside all surroundings
# Words in class, id and role that name what surrounds an article, and the article. An element
# that has a sidebar, or has none, is no sidebar.
SURROUNDING = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|side-?bar|menu|nav\w*|foot(?:er)?|masthead|header|top-?bar|cookies?\w*|consent|gdpr|notice|alert|"
    r"pop-?up|modal|overlay|comments?|comment-?list|respond|repl(?:y|ies)|disqus|discussion|shar(?:e|ing)|social|related|recommend\w*|more-?stories|breadcrumbs?|"
    r"newsletter|subscri\w*|sign-?up|log-?in|widget|pagination|pager|search|toolbar|copyright|legal|disclaimer|skip\w*|tags?|contentinfo|complementary|navigation)(?=$|[\s_-]|\d)", re.I)
ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|post|entry|story|content|main|body|text)(?:$|[\s_-])", re.I)
OPENING = re.compile(r"<(?=[a-zA-Z/!?])")


class Cut:
    """Maximum flow by shortest augmenting levels; node 0 is the source, node 1 the sink."""

    def __init__(self, nodes: int):
        self.edges: list[list[int]] = [[] for _ in range(nodes + 2)]
        self.to: list[int] = []
        self.room: list[float] = []

    def join(self, a: int, b: int, there: float, back: float = 0.0) -> None:
        for x, y, room in ((a, b, there), (b, a, back)):
            self.edges[x].append(len(self.to))
            self.to.append(y)
            self.room.append(room)

    def levels(self) -> list[int]:
        level, queue = [-1] * len(self.edges), [0]
        level[0] = 0
        for x in queue:
            for e in self.edges[x]:
                if self.room[e] > 1e-9 and level[self.to[e]] < 0:
                    level[self.to[e]] = level[x] + 1
                    queue.append(self.to[e])
        return level

    def source_side(self) -> list[bool]:
        """Run the flow; the nodes that the source still reaches."""
        while (level := self.levels())[1] > 0:
            tried, path, x = [0] * len(self.edges), [], 0
            while True:
                if x == 1:
                    flow = min(self.room[e] for e in path)
                    for e in path:
                        self.room[e] -= flow
                        self.room[e ^ 1] += flow
                    stop = next(i for i, e in enumerate(path) if self.room[e] <= 1e-9)
                    x = self.to[path[stop] ^ 1]
                    del path[stop:]
                elif tried[x] < len(self.edges[x]):
                    e = self.edges[x][tried[x]]
                    if self.room[e] > 1e-9 and level[self.to[e]] == level[x] + 1:
                        path.append(e)
                        x = self.to[e]
                    else:
                        tried[x] += 1
                elif path:
                    x = self.to[path.pop() ^ 1]
                    tried[x] += 1
                else:
                    break
        return [x >= 0 for x in level[2:]]


def surrounding_costs(around: list[tuple[int, float]], words: list[float]) -> list[float]:
    """What each surrounding takes from the odds of its blocks, with those around it. ``around``
    has the next outer one and the cost of each, ``words`` the text that is in no inner one; the
    first is the page. From outside in, the largest costs nothing while too little text is left."""
    held, inner = list(words), [[] for _ in around]
    for i in range(len(around) - 1, 0, -1):
        held[around[i][0]] += held[i]
        inner[around[i][0]].append(i)
    wraps, outside, largest, within = {0}, words[0], 0, []
    while outside < OUTSIDE * held[0]:
        for i in inner[largest]:
            heapq.heappush(within, (-held[i], i))
        if not within or -within[0][0] < held[0] / 2:
            break
        largest = heapq.heappop(within)[1]
        wraps.add(largest)
        outside += words[largest]
    costs = [0.0] * len(around)
    for i in range(1, len(around)):
        costs[i] = costs[around[i][0]] + around[i][1] * (i not in wraps)
    return costs


def blocks(page: str) -> list[tuple[str, float, int, float]]:
    """Text, log-odds of being content, the number of the parent element and the share of linked
    text of each block."""
    found: list[tuple[str, float, int, float, int]] = []
    # Tag, odds of its place, inside an article, number, and the innermost surrounding.
    stack: list[tuple[str, float, bool, int, int]] = [("", 0.0, False, 0, 0)]
    around, prose = [(0, 0.0)], [0.0]
    parts: list[str] = []
    linked, number, at = 0, 0, 0
    opened, endless = Counter(), set()  # elements in the stack by name, and silent ones that end nowhere

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tag, place, _, parent, inside = next(x for x in reversed(stack) if x[0] not in INLINE)
            words, share = text.count(" ") + 1, min(1.0, linked / len(text))
            odds = place - 0.5 + min(words, 40) / 15 - 4 * share + 0.7 * (text[-1] in ".!?…:;\"»”") + (tag[:1] == "h" and tag[1:].isdigit())
            found.append((text, odds, stack[-2][3] if tag in CLOSING or tag[1:].isdigit() else parent, share, inside))
            prose[inside] += words * (1 - share) * (place > -5)
        parts.clear()
        linked = 0

    while token := TOKEN.search(page, at):
        if token.start() > at:
            parts.append(page[at : token.start()])
            linked += (token.start() - at) * (opened["a"] > 0)
        at, name = token.end(), (token[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            flush()
        elif name == "br":
            parts.append(" ")
        if token[1]:
            while opened[name]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
            continue
        if name in SILENT:
            end = None if name in endless else re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            if not end:
                endless.add(name)
            at = end.end() if end else len(page) if name in ("script", "style", "textarea", "title") else at
            continue
        if name in VOID:
            continue
        for i in range(len(stack) - 1, 0, -1) if any(opened[x] for x in CLOSING.get(name, ())) else ():
            if stack[i][0] in CLOSING[name]:
                opened.subtract(x[0] for x in stack[i:])
                del stack[i:]
                break
            if stack[i][0] in SCOPES:
                break
        if name not in INLINE and name not in CLOSING and stack[-1][0] == "p":
            opened[stack.pop()[0]] -= 1
        _, place, article, _, inside = stack[-1]
        said = " ".join(x.strip("\"'") for x in NAMES.findall(token[3])) if token[3] else ""
        if name in AROUND or name == "header" and not article or HIDDEN.search(token[3] or ""):
            place -= 10
        elif name in FORMS or said and name not in ("html", "body", "main", "article") and SURROUNDING.search(said):
            around.append((inside, 10.0 if name in FORMS else 8.0))
            prose.append(0.0)
            inside = len(around) - 1
        elif name in ("article", "main") or said and not article and ARTICLE.search(said):
            place, article = place + 3 * (not article), True
        number += 1
        opened[name] += 1
        stack.append((name, place, article, number, inside))
    parts.append(OPENING.split(page[at:], maxsplit=1)[0])
    flush()
    costs = surrounding_costs(around, prose)
    return [(text, odds - costs[inside], parent, share) for text, odds, parent, share, inside in found]


def main_text(page: str | None) -> str:
    """The blocks of the article, a line each. Null, empty or unmarked text: what it says, if anything."""
    found = blocks(page or "")
    odds = [x[1] for x in found]
    if odds and min(odds) < 0 < max(odds):
        cut, last = Cut(len(found)), {}
        for i, (_, odd, parent, share) in enumerate(found):
            cut.join(0, i + 2, max(odd, 0.0))
            cut.join(i + 2, 1, max(-odd, 0.0))
            if i:
                near = (1.0 if found[i - 1][2] == parent else 0.3) * (1 - abs(found[i - 1][3] - share))
                cut.join(i + 1, i + 2, near, near)
            kin = parent, share > 0.5
            if last.get(kin, i) < i - 1:
                cut.join(last[kin] + 2, i + 2, 0.6, 0.6)
            last[kin] = i
        found = [x for x, content in zip(found, cut.source_side()) if content]
    elif odds and max(odds) <= 0:
        found = []
    return "\n".join(x[0] for x in found)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [main_text(x.as_py()) for x in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], names=["page_id", "url", "text"])


def extracted_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    A page without an article, and null or empty html, has an empty text. Null ids and addresses
    stay null; repeated rows get equal answers. Other columns are ignored."""
    found = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(_extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of the whole table of pages."""
    return extracted_text(read_table(spark, base_dir, "pages"))
