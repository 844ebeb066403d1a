"""Main text of web pages by a tree-structured graphical model.

The block elements of a page form a tree. Each is main text or not, depending on its
tag, the words in its class, id and role, how much of it is links, and its parent. The
sum-product algorithm, one pass up the tree and one down, gives each block's exact
probability of being main text; the text of the blocks above one half is the result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore.llm.labelled_pages import PAGES
from encore.llm.texts import slices

#: Elements that don't break the text around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter nobr output progress q rp rt"
    " ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without a page's readable text.
HIDDEN = frozenset("head title script style noscript template iframe object svg math canvas audio video select textarea button".split())
#: Elements that a page's head may hold; any other ends a head that was left open.
IN_HEAD = frozenset("title script style noscript template".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed frame hr img input link meta param source track".split())
#: An element of these kinds ends an open one of the same group within the same parent.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LISTS = {"ul", "ol", "dl", "table"}
_SPACE = re.compile(r"\s+")
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    parent: int
    features: list[str]
    main: bool | None
    size: int = 0
    linked: int = 0


class Page(HTMLParser):
    """Blocks in page order, a parent before its children, and the texts between them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block(-1, [], None)]
        self.texts: list[tuple[int, str]] = []  #: block, text; a run of one block's texts is one block of text
        self.open: list[tuple[str, int]] = [("", 0)]  #: tag, and the block its text belongs to
        self.hidden = self.links = 0
        self.feed(html)
        self.close()
        for block in self.blocks:
            if block.linked > block.size / 2:
                block.features.append("links")

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip sections like ``<![if ...]>``, whatever they say."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            if tag in ("br", "hr"):
                self.texts.append((self.open[-1][1], " "))
            return
        head = next((k for k, (name, _) in enumerate(self.open) if name == "head"), None)
        if head is not None and tag not in IN_HEAD:
            self._end(head)
        if tag not in INLINE:
            self._end_siblings(tag)
            marks = dict(attrs)
            words = _WORD.findall(" ".join(marks.get(k) or "" for k in ("class", "id", "role")).lower())
            above = self.open[-1][1]
            main = {"1": True, "0": False}.get(marks.get("data-main") or "", self.blocks[above].main)
            self.blocks.append(Block(above, [f"<{tag}>", *dict.fromkeys(words)], main))
            self.open.append((tag, len(self.blocks) - 1))
            self.texts.append((-1, ""))
        else:
            self.open.append((tag, self.open[-1][1]))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def _end_siblings(self, tag: str) -> None:
        """A block ends an open paragraph; a list item or cell ends the one before it."""
        ends = SIBLINGS.get(tag, set()) | {"p"}
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in ends:
                self._end(k)
                if self.open and tag not in SIBLINGS:
                    return
            elif self.open[k][0] not in INLINE and (self.open[k][0] in _LISTS or tag not in SIBLINGS):
                return

    def _end(self, k: int) -> None:
        for tag, _ in self.open[k:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
            if tag not in INLINE:
                self.texts.append((-1, ""))
        del self.open[k:]

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                return self._end(k)
            if tag in INLINE and self.open[k][0] not in INLINE:
                return  # a stray end tag doesn't reach out of its block

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            block = self.open[-1][1]
            self.texts.append((block, data))
            self.blocks[block].size += len(data)
            self.blocks[block].linked += len(data) * (self.links > 0)


@dataclass
class MainText:
    """Potentials learned from labelled pages."""

    smoothing: float = 0.01
    pairs: Counter = field(default_factory=Counter)
    seen: dict[bool, Counter] = field(default_factory=lambda: {False: Counter(), True: Counter()})

    def learn(self, pages: Iterable[str]) -> MainText:
        for html in pages:
            page = Page(html)
            for block in page.blocks[1:]:
                self.pairs[bool(page.blocks[block.parent].main), bool(block.main)] += 1
                self.seen[bool(block.main)].update([*block.features, ""])
        self.follows = [
            [(self.pairs[a, b] + self.smoothing) / (self.pairs[a, True] + self.pairs[a, False] + 2 * self.smoothing) for b in (False, True)]
            for a in (False, True)
        ]
        n = {y: self.seen[y][""] + 2 * self.smoothing for y in (False, True)}
        self.odds = {
            f: math.exp(math.log((self.seen[True][f] + self.smoothing) / n[True]) - math.log((self.seen[False][f] + self.smoothing) / n[False]))
            for f in {*self.seen[True], *self.seen[False]} - {""}
        }
        return self

    def marginals(self, blocks: list[Block]) -> list[float]:
        """Each block's probability of being main text. The root is not."""
        (stay, enter), (leave, remain) = self.follows
        below = [[1.0, 1.0] for _ in blocks]  # product of the potential and the children's messages
        up = [[1.0, 1.0] for _ in blocks]
        for i in range(len(blocks) - 1, 0, -1):
            no, yes = below[i]
            for f in blocks[i].features:
                yes *= self.odds.get(f, 1.0)
            no, yes = below[i] = [no / (no + yes), yes / (no + yes)]
            up[i] = [stay * no + enter * yes, leave * no + remain * yes]
            above = below[blocks[i].parent]
            above[0] *= up[i][0]
            above[1] *= up[i][1]
            total = above[0] + above[1]
            above[0] /= total
            above[1] /= total
        out = [0.0] * len(blocks)
        for i in range(1, len(blocks)):
            p = blocks[i].parent
            # the parent's belief without what this block told it
            no, yes = (1 - out[p]) / up[i][0], out[p] / up[i][1]
            a, b = (no * stay + yes * leave) * below[i][0], (no * enter + yes * remain) * below[i][1]
            out[i] = b / (a + b)
        return out

    def text(self, html: str) -> str:
        """The main text: white space within a block is one space, and so is a block's end."""
        page = Page(html)
        main = [p > 0.5 for p in self.marginals(page.blocks)]
        parts = (" " if block < 0 else data if main[block] else "" for block, data in page.texts)
        return _SPACE.sub(" ", "".join(parts)).strip()


def extract_main_text(pages: DataFrame, model: MainText, html: str = "html") -> DataFrame:
    """Add ``text`` with each page's main text, replacing a column of that name.

    A null or empty page, and one without main text, gives empty text.
    """
    pages = pages.drop("text")
    schema = T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, html, 8 << 20)):
            texts = pa.array([model.text(h or "") for h in part.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "text"])

    return pages.mapInArrow(extract, schema)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, MainText().learn(PAGES)).selectExpr("page_id", "url", "text", "cast(char_length(text) as long) n_chars")
