"""The main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections.abc import Container, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.tables import read_table

#: Elements whose text never belongs to an article.
SKIPPED = frozenset("""head script style noscript template nav footer aside button select textarea iframe object
    svg canvas audio video dialog menu""".split())
#: Words in class, id or role that mark such elements. See ``_mark`` for when they count.
MARKS = frozenset("""ad ads advert adverts advertisement banner sponsor sponsored promo promotion cookie cookies consent
    notice notices alert popup modal newsletter subscribe comment comments respond disqus sidebar menu nav navbar
    navigation breadcrumb breadcrumbs toolbar share sharing social related recommended footer pagination contentinfo
    complementary search""".split())
#: The same for a page's head, unless they stand inside the article.
HEAD_MARKS = frozenset("header masthead".split())
#: Words that say something about an element's state or surroundings, as in "has-sidebar" or "no-comments".
STATES = frozenset("""has have no not non without with is are show shows hide hides hidden open opened closed enabled
    disabled on off toggled""".split())
#: Words that only say what kind of part a marked element is, as in "comment-list".
PARTS = frozenset("""area bar block bottom box button buttons container form global inner left links list main page
    primary right secondary section site top widget wrap wrapper""".split())
#: What readers add can be longer than the article.
BY_READERS = frozenset("comment comments respond disqus".split())
#: Elements inside a line of text; all others start a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr td th input""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an element of the same group ends, and those that limit how far it looks.
CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"),
             "th": ("td", "th"), "option": ("option",)}
LIMITS = frozenset("ul ol dl table article section div main body".split())
_MARK = re.compile(r"[a-z]+")


class Block:
    """A block element: its parts in order, each a text or a block."""

    __slots__ = ("tag", "mark", "parts", "chars", "link_chars", "tags", "density")

    def __init__(self, tag: str = "", mark: str = "") -> None:
        self.tag, self.mark = tag, mark
        self.parts: list[str | Block] = []
        self.chars = self.link_chars = self.tags = 0
        self.density = 0.0


def _mark(tag: str, attrs: list[tuple[str, str | None]], around: Container[str]) -> str:
    """The word that says that an element isn't part of the article, or "".

    Each name in class, id or role counts for itself, unless it speaks of the
    element's state. Headings and program code have no marks. Ids are often made
    from titles ("related-work"), so they count only without such other words,
    and never on sections of an article. A form is always marked: most are for
    search or comments, but some pages stand in one as a whole.
    """
    if tag == "form":
        return tag
    if tag in ("html", "body", "article", "main", "pre", "code") or tag in HEADINGS or "pre" in around or "code" in around:
        return ""
    inside = "article" in around or "main" in around
    marks = MARKS if inside else MARKS | HEAD_MARKS
    values = {name: (value or "").lower() for name, value in attrs if name in ("class", "id", "role")}
    section = tag == "section" or "section" in values.get("class", "").split()
    for kind, value in values.items():
        for name in value.split():
            words = _MARK.findall(name)
            found = [word for word in words if word in marks]
            if found and STATES.isdisjoint(words) and (
                    kind != "id" or (not (inside and section) and all(word in marks or word in PARTS for word in words))):
                return found[0]
    return ""


class _Tree(HTMLParser):
    """Builds the tree of blocks, without skipped elements. Missing end tags
    are supplied as browsers do; stray ones are ignored."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Block()
        self.open: list[tuple[str, Block | None]] = [("", self.root)]  # None: skipped
        self.places: dict[str, list[int]] = {}  # where open elements of each name stand
        self.limits: list[int] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Unknown declarations such as ``<![x[y]]>`` count as comments."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._end_of("head")
        if tag not in INLINE:
            self._end_of("p")
        if tag in CLOSED_BY:
            for other in CLOSED_BY[tag]:
                self._end_of(other)
        block = self.open[-1][1]
        if tag in EMPTY:
            if block is not None:
                block.tags += 1
                block.parts.append(" " if tag in INLINE else Block())
            return
        if block is not None:
            around = self.places
            if tag in SKIPPED or (tag == "header" and "article" not in around and "main" not in around):
                block.parts.append(Block())
                block = None
            elif mark := _mark(tag, attrs, around) if attrs or tag == "form" else "":
                block.parts.append(inner := Block(tag, mark))
                block = inner
            elif tag in INLINE:
                block.tags += 1
                if tag in ("td", "th"):
                    block.parts.append(" ")
            else:
                block.parts.append(inner := Block(tag))
                block = inner
        self.places.setdefault(tag, []).append(len(self.open))
        if tag in LIMITS:
            self.limits.append(len(self.open))
        self.open.append((tag, block))

    def handle_endtag(self, tag: str) -> None:
        self._end_of(tag, everywhere=tag not in INLINE and tag != "p")

    def _end_of(self, tag: str, everywhere: bool = False) -> None:
        """Ends the innermost element of a name with all that is open in it,
        unless an element that limits its reach stands between."""
        if tag not in self.places or (not everywhere and self.limits and self.limits[-1] > self.places[tag][-1]):
            return
        first = self.places[tag][-1]
        while len(self.open) > first:
            name, _ = self.open.pop()
            self.places[name].pop()
            if not self.places[name]:
                del self.places[name]
            if name in LIMITS:
                self.limits.pop()

    def handle_data(self, data: str) -> None:
        block = self.open[-1][1]
        if block is not None:
            block.parts.append(data)
            size = len(data) - data.count(" ")
            block.chars += size
            block.link_chars += size if "a" in self.places else 0


def _drop_marked(root: Block) -> None:
    """Empties marked blocks, unless the page's article is in them: they hold an
    article or main element or more than half of the text, and no other article
    stands beside them. Comments need both to stay. Articles inside an article,
    such as teasers, don't count."""
    order = [root]
    for block in order:
        order += [part for part in block.parts if isinstance(part, Block)]
    if not any(block.mark for block in order):
        return
    chars, articles = {}, {}
    for block in reversed(order):
        inner = [part for part in block.parts if isinstance(part, Block)]
        chars[id(block)] = block.chars + sum(chars[id(part)] for part in inner)
        articles[id(block)] = (block.tag in ("article", "main")) + sum(articles[id(part)] for part in inner)
    todo = [(root, 0, False)]  # with the number of article and main elements around it, and whether an article is
    while todo:
        block, around, nested = todo.pop()
        if block.mark:
            holds = articles[id(block)] > 0 and not nested
            large = 2 * chars[id(block)] > chars[id(root)]
            beside = articles[id(root)] - articles[id(block)] - around
            if beside or not (holds and large if block.mark in BY_READERS else holds or large):
                block.parts, block.chars, block.link_chars, block.tags = [], 0, 0, 0
        around += block.tag in ("article", "main")
        nested = nested or block.tag == "article"
        todo += [(part, around, nested) for part in block.parts if isinstance(part, Block)]


def _measured(root: Block) -> list[tuple[Block, Block | None]]:
    """All blocks with their parents, parents first; sets their densities: the
    characters outside links for each tag."""
    order: list[tuple[Block, Block | None]] = [(root, None)]
    for block, _ in order:
        order += [(part, block) for part in block.parts if isinstance(part, Block)]
    for block, parent in reversed(order):
        block.density = max(0, block.chars - 2 * block.link_chars) / (block.tags + 1)
        if parent is not None:
            parent.chars += block.chars
            parent.link_chars += block.link_chars
            parent.tags += block.tags + 1
    return order


def main_text(html: str) -> str:
    """The article's blocks, each with single spaces, joined by blank lines.

    The block whose children have the largest densities together is the
    article's core. The outermost article or main element around it is kept
    whole, however short or sparse its other parts are. Outside, blocks belong
    to the article if they are at least as dense as the sparsest block on the
    core's path to the page's root, such as the second half of an article in
    two columns. On pages without such an element around the core, everything
    stays but blocks beside its path that are mostly links.
    """
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _drop_marked(tree.root)
    order = _measured(tree.root)
    total = {}
    for block, _ in order:
        inner = [part for part in block.parts if isinstance(part, Block)]
        # The text directly in a block counts as one more child.
        chars = block.chars - sum(part.chars for part in inner)
        chars -= 2 * (block.link_chars - sum(part.link_chars for part in inner))
        tags = block.tags - sum(part.tags + 1 for part in inner)
        total[id(block)] = max(0, chars) / (tags + 1) + sum(part.density for part in inner)
    core = max(order, key=lambda pair: total[id(pair[0])])[0]
    parents = {id(block): parent for block, parent in order}
    path, above = {id(core)}, parents[id(core)]
    threshold = core.density
    article = core if core.tag in ("article", "main") else None
    while above is not None:
        path.add(id(above))
        threshold = min(threshold, above.density)
        article = above if above.tag in ("article", "main") else article
        above = parents[id(above)]

    def belongs(block: Block) -> bool:
        if block is core or block is article:
            return True
        if id(block) in path or not block.chars:
            return False
        if article is None:
            return block.density > 0 or block.tag in HEADINGS
        return block.density >= threshold

    blocks: list[str] = []
    line: list[str] = []
    todo: list[tuple[str | Block | None, bool]] = [(tree.root, False)]  # None: a block ends
    while todo:
        part, taken = todo.pop()
        if isinstance(part, str):
            if taken:
                line.append(part)
            continue
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()
        if part is not None:
            taken = taken or belongs(part)
            todo.append((None, False))
            direct = taken or (article is None and id(part) in path)
            todo += [(inner, direct if isinstance(inner, str) else taken) for inner in reversed(part.parts)]
    return "\n\n".join(blocks)


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (page_id, url, html);
    other columns are ignored. Null and empty pages, and pages without an
    article, have an empty text. Repeated rows stay repeated."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"),
                                              pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
            .mapInArrow(extracted, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return (main_texts(read_table(spark, folder, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))
