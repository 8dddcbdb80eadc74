"""Main text of web pages by minimum-cut labelling.

A page becomes a row of text blocks. A classifier gives each block a cost for
being called content and one for being called boilerplate: these are the
capacities to the two terminals. Blocks that follow each other, and blocks
with the same parent element, are tied by smoothness edges. The minimum cut is
the cheapest labelling of the page as a whole.

The classifier is trained on the pages themselves: blocks inside elements
that say what they are (``article``, ``nav``, ``class="comments"`` and so on)
are its examples, and it learns to tell the others by their form.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style noscript template svg iframe object canvas audio video select "
                   "textarea button datalist annotation annotation-xml".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr br "
                   # Formulas; an annotation is their source, which isn't shown.
                   "math annotation annotation-xml maction menclose merror mfenced mfrac mglyph mi mmultiscripts mn mo mover "
                   "mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr "
                   "munder munderover semantics".split())
LISTS = frozenset("ul ol table dl".split())
SIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
MAIN_TAGS = frozenset("article main".split())
# Words in class, id and role that name parts around an article, and the article itself.
SIDE_WORDS = frozenset("nav navbar navigation menu header masthead footer sidebar aside banner ad ads advert adverts "
                       "advertisement advertising sponsor sponsored promo cookie cookies consent notice notices alert "
                       "popup modal overlay comment comments disqus reply replies related recommended share sharing "
                       "social breadcrumb breadcrumbs newsletter subscribe subscription signup login search pagination "
                       "pager toolbar widget copyright".split())
MAIN_WORDS = frozenset("article content post entry story main body text".split())
# Words that only place or shape a part: a name of these and side words alone is plain. Any other word, as in
# "related-work" or "menu-price", can make it a subject of the article.
PLACE_WORDS = frozenset("area bar block bottom box btn button buttons card center column container cta fixed floating form global "
                        "grid group icon icons image inner item items js layout left link links list lower mobile module "
                        "network outer page panel placeholder posts primary right row secondary section site slot small "
                        "sticky tab tabs thread title top unit upper wrap wrapper".split())
WORD = re.compile(r"[a-z]+")
# What an element calls itself: boilerplate, both that and content, content, or a header of what is around it.
SIDE, MIXED, MAIN, HEADER = -1, 0, 1, 2
FEATURES = 8
# Log odds from the form of a block at most, those from a name around it, and the smoothness of the two kinds of edges.
# Form and edges together outweigh a name.
FORM, NAMED, FOLLOWS, SIBLINGS = 4.0, 6.0, 1.0, 0.5
# Weights until there are examples of both kinds: long texts with sentences are content, links aren't.
PRIOR = np.array([-1.0, 0.5, 0.0, -4.0, 1.0, 0.5, -0.5, 0.5])


def own_name(tag: str, names: str, inside: bool) -> int | None:
    """What an element calls itself by its tag and its class, id and role; None if it doesn't say.

    ``inside`` an article or main element, a header is part of the article.
    """
    if tag in ("html", "body"):  # their names tell the layout of the whole page
        return None
    if tag in SIDE_TAGS:
        return SIDE
    words = set(WORD.findall(names))
    side, main = words & SIDE_WORDS, words & MAIN_WORDS
    if inside and side and words - SIDE_WORDS - MAIN_WORDS - PLACE_WORDS:
        return MIXED
    if inside:
        side -= {"header", "masthead"}
    if tag == "main" or (tag == "article" and not side):
        return MAIN
    if tag == "article":  # topics such as "category-social" often stand beside a plain "post"
        plain = any(part & MAIN_WORDS and not part & SIDE_WORDS for part in map(set, map(WORD.findall, names.split())))
        return MAIN if plain else MIXED
    if main:
        return MIXED if side or (tag == "header" and not inside) else MAIN
    return SIDE if side else HEADER if tag == "header" else None


class Blocks(HTMLParser):
    """Text blocks of a page, each with its form and the sign of the nearest element that names itself.

    What is inside boilerplate is boilerplate too, except where the name can
    only tell the layout (``class="right-sidebar"`` around a whole page): on
    elements around a main element, and around a part named as content that
    is longer than all text outside boilerplate.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]  # tag, in an article, unseen, number
        self.tags = Counter()  # how many of each are open
        self.names: list[int | None] = [None]  # of each element by number, as are the elements around them
        self.around: list[int] = [0]
        self.places: list[int] = []
        self.texts: list[str] = []
        self.signs: list[int] = []
        self.parents: list[int] = []
        self.forms: list[tuple[str, int]] = []
        self.held: list[str] = []
        self.linked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.held).split())
        if text:
            block = len(self.open) - 1
            while self.open[block][0] in INLINE:
                block -= 1
            self.texts.append(text)
            self.places.append(self.open[-1][3])
            self.parents.append(self.open[max(0, block - 1)][3])
            self.forms.append((self.open[block][0], self.linked))
        self.held, self.linked = [], 0

    def _close(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Ends the innermost open element of this tag and all in it, unless one of ``within`` is among them."""
        place = len(self.open) - 1
        while self.tags[tag] and self.open[place][0] not in within:
            if self.open[place][0] == tag:
                self.tags.subtract(e[0] for e in self.open[place:])
                del self.open[place:]
                return
            place -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.held.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self._end_block()
            # A new block ends an open paragraph; a new item ends the item before it.
            if self.tags["p"]:
                self._close("p", LISTS)
            elif tag in ("li", "td", "th", "tr", "dt", "dd", "option"):
                self._close(tag, LISTS)
        _, inside, unseen, around = self.open[-1]
        named = {k: v or "" for k, v in attrs}
        if tag == "main":
            self._clear(around)
        self.names.append(own_name(tag, " ".join(named.get(k, "") for k in ("class", "id", "role")).lower(), inside))
        self.around.append(around)
        # KaTeX writes each formula twice, the first time for screen readers only. Outside an article, hidden parts are dialogs.
        hidden = "katex-mathml" in named.get("class", "") or (not inside and (
            "hidden" in named or re.search(r"display\s*:\s*none", named.get("style", "")) is not None))
        self.open.append((tag, inside or tag in MAIN_TAGS, unseen or hidden or tag in UNSEEN, len(self.names) - 1))
        self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.held.append(data)
            if self.tags["a"]:
                self.linked += len(data)

    def _clear(self, element: int) -> None:
        """Forgets that an element and those around it call themselves boilerplate."""
        while element:
            if self.names[element] in (SIDE, HEADER):
                self.names[element] = None
            element = self.around[element]

    def _element_signs(self) -> list[int | None]:
        """1 for content, -1 for boilerplate, 0 for mixed names, None where no name is around."""
        signs: list[int | None] = [None]
        for name, around in zip(self.names[1:], self.around[1:], strict=True):
            above = signs[around]
            if above == -1 or name is None:
                signs.append(above)
            elif name == HEADER:
                signs.append(-1 if above is None else above)
            else:
                signs.append(name)
        return signs

    def close(self) -> None:
        super().close()
        self._end_block()
        while True:
            signs = self._element_signs()
            lost = [i for i, (name, sign) in enumerate(zip(self.names, signs, strict=True)) if name == MAIN and sign == -1]
            if not lost:
                break
            sizes, outside = [0] * len(signs), 0
            for text, place in zip(self.texts, self.places, strict=True):
                sizes[place] += len(text)
                outside += len(text) if signs[place] != -1 else 0
            for i in range(len(sizes) - 1, 0, -1):
                sizes[self.around[i]] += sizes[i]
            longest = max(lost, key=sizes.__getitem__)
            if sizes[longest] <= outside:
                break
            self._clear(longest)
        self.signs = [signs[place] or 0 for place in self.places]

    def features(self) -> np.ndarray:
        """How each block looks, whatever the elements around it are called."""
        rows = np.zeros((len(self.texts), FEATURES))
        for i, (text, (tag, linked)) in enumerate(zip(self.texts, self.forms, strict=True)):
            words = text.count(" ") + 1
            rows[i] = (1, np.log1p(words), i / len(self.texts), min(1.0, linked / len(text)),
                       text[-1] in ".!?:;\"'", tag in ("p", "pre", "blockquote") or re.fullmatch("h[1-6]", tag) is not None,
                       tag in ("li", "td", "dd"), min(3, len(re.findall(r"[.!?] ", text))))
        return rows


def parsed(html: str | None) -> Blocks:
    page = Blocks()
    page.feed(html or "")
    page.close()
    return page


def minimum_cut(gains: np.ndarray, edges: list[tuple[int, int, float]]) -> np.ndarray:
    """The labelling that maximises the gains of chosen nodes less the weights of edges it cuts.

    Nodes whose gain outweighs all their edges are settled at once. The rest
    is a maximum flow from the terminals, along shortest augmenting paths.
    """
    around: list[dict[int, float]] = [{} for _ in gains]
    for a, b, weight in edges:
        around[a][b] = around[a].get(b, 0) + weight
        around[b][a] = around[b].get(a, 0) + weight
    gains, chosen = gains.astype(float).copy(), np.zeros(len(gains), dtype=bool)
    open_, queue = set(range(len(gains))), deque(range(len(gains)))
    while queue:
        node = queue.popleft()
        if node in open_ and abs(gains[node]) > sum(around[node].values()):
            open_.discard(node)
            chosen[node] = gains[node] > 0
            for other, weight in around[node].items():
                del around[other][node]
                gains[other] += weight if chosen[node] else -weight
                queue.append(other)
            around[node] = {}
    flow = {node: dict(around[node]) for node in open_}
    source, sink = {n: gains[n] for n in open_ if gains[n] > 0}, {n: -gains[n] for n in open_ if gains[n] < 0}
    while True:
        before: dict[int, int | None] = {n: None for n, left in source.items() if left > 1e-12}
        queue, end = deque(before), None
        while queue and end is None:
            node = queue.popleft()
            if sink.get(node, 0) > 1e-12:
                end = node
                break
            for other, left in flow[node].items():
                if left > 1e-12 and other not in before:
                    before[other] = node
                    queue.append(other)
        if end is None:
            chosen[list(before)] = True
            return chosen
        path = [end]
        while before[path[-1]] is not None:
            path.append(before[path[-1]])
        least = min(sink[end], source[path[-1]], *(flow[a][b] for b, a in zip(path, path[1:])))
        sink[end] -= least
        source[path[-1]] -= least
        for b, a in zip(path, path[1:]):
            flow[a][b] -= least
            flow[b][a] += least


def content(page: Blocks, weights: np.ndarray) -> list[str]:
    """The blocks of a page that the minimum cut calls content, in page order."""
    if not page.texts:
        return []
    gains = np.clip(page.features() @ weights, -FORM, FORM) + NAMED * np.array(page.signs)
    edges, last = [(i, i + 1, FOLLOWS) for i in range(len(gains) - 1)], {}
    for i, parent in enumerate(page.parents):
        if parent in last:
            edges.append((last[parent], i, SIBLINGS))
        last[parent] = i
    return [text for text, keep in zip(page.texts, minimum_cut(gains, edges), strict=True) if keep]


def train_blocks(pages: DataFrame, sample: int = 2_000, id_column: str = "page_id", html_column: str = "html",
                 rounds: int = 200) -> np.ndarray:
    """Weights of a logistic classifier of blocks, from at most about ``sample`` pages drawn by a hash of their id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch["html"].to_pylist():
                page = parsed(html)
                # Sums per page and sign keep the sample small, however long a page is.
                rows, signs = page.features(), np.array(page.signs, dtype=int)
                for sign in (-1, 1):
                    some = rows[signs == sign]
                    if len(some):
                        picked = some[np.linspace(0, len(some) - 1, min(20, len(some))).astype(int)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([sign]), pa.array([picked.tobytes()], pa.binary())], ["sign", "rows"])

    share = min(1.0, sample / max(pages.count(), 1))
    drawn = pages.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < 1e6 * share)
    found = drawn.select(F.col(html_column).alias("html")).mapInArrow(run, "sign long, rows binary").toArrow()
    sides = {sign: [np.frombuffer(r, dtype=float).reshape(-1, FEATURES) for s, r in zip(
        found["sign"].to_pylist(), found["rows"].to_pylist(), strict=True) if s == sign] for sign in (-1, 1)}
    if min(sum(map(len, side)) for side in sides.values()) < 20:
        return PRIOR
    rows = np.concatenate(sides[-1] + sides[1])
    labels = np.repeat([0.0, 1.0], [sum(map(len, sides[-1])), sum(map(len, sides[1]))])
    weights = PRIOR.copy()
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (balance * (chance - labels)) / len(rows) + 1e-3 * weights
        curve = (rows * (balance * chance * (1 - chance))[:, None]).T @ rows / len(rows) + 1e-3 * np.eye(FEATURES)
        step = np.linalg.solve(curve, slope)
        weights = weights - np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def main_text(pages: DataFrame, weights: np.ndarray, html_column: str = "html", out: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each page in column ``out``.

    White space within a block is one space; blocks stand in page order, one
    to a line. Null, empty and text-free pages give an empty text. Rows are
    neither dropped nor merged; broken and cut-off markup is read as far as
    it goes.
    """
    rows = pages.select(F.struct(*[pages[f"`{c}`"] for c in pages.columns]).alias("page"),
                        pages[f"`{html_column}`"].alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(content(parsed(html), weights)) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page"], pa.array(texts, pa.string())], ["page", "text"])

    found = rows.mapInArrow(run, f"page {rows.schema['page'].dataType.simpleString()}, text string")
    return found.select(*[F.col(f"page.`{c}`") for c in pages.columns if c != out], F.col("text").alias(out))
