"""Main text of web pages: flat text blocks, chosen by a small decision tree.

A page is cut into text blocks at its block-level tags.  A tree fitted on a
small labelled table decides about each block by its words and share of linked
words, those of the blocks before and after it, and the kind of element that
holds it.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable
from html import unescape

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: Labelled blocks of made-up pages with common layouts, in page order.
LABELLED_BLOCKS = os.path.join(os.path.dirname(__file__), "labelled_blocks.csv")
BLOCK = StructType([StructField("text", StringType()), *[
    StructField(name, IntegerType()) for name in ("words", "linked", "place", "heading")]])

#: Where a block lies: in an element for something else, in none that tells, in the article.
ELSEWHERE, UNKNOWN, ARTICLE = -1, 0, 1
_FORM = -2

# comments; elements whose content is no markup; tags; what is left of broken tags
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe)(?![\w-])[^>]*+>.*?(?:</\1(?![\w-])[^>]*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*+(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark
    nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that hold no part of an article.
UNWANTED = frozenset("nav footer aside menu dialog noscript template select button svg object audio video canvas".split())
#: A new one of these ends an open one of its kind that was never closed.
_SIBLINGS = frozenset("p li dt dd tr td th option".split())

#: Class names, ids and roles of such elements; whole words, then beginnings of words.
_UNWANTED_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|adv|banner|menu|nav|navbar|navigation|breadcrumbs?|pager|pagination|footer|contentinfo|colophon"
    r"|aside|complementary|sidebar|widgets?|related|recommended|teasers?|share|sharing|social|toolbar|login|signup|search"
    r"|popup|modal|overlay|dialog|alert|notice|gdpr|consent|promo|repl(?:y|ies))(?![a-z])"
    r"|(?<![a-z])(?:advert|sponsor|cookie|newsletter|subscri|comment(?!ary)|disqus|copyright)")
_HEADER_NAMES = re.compile(r"(?<![a-z])(?:header|masthead|topbar)(?![a-z])")
#: An article of these names isn't the page's own.
_MINOR_NAMES = re.compile(r"(?<![a-z])(?:comment|repl(?:y|ies)|related|teaser|promo|card)")


def _names(attributes: str) -> str:
    """Class names, id and role in lower case, without those that only say what a page has, such as has-sidebar."""
    found = re.sub(r"([a-z])([A-Z])", r"\1-\2", " ".join(_NAMES.findall(attributes))).lower()
    return re.sub(r"(?<![a-z])(?:has|no|with|without)[-_][\w-]*", "", found)


class _Reader:
    """Collects the text blocks of one page while its markup is read."""

    def __init__(self):
        self.blocks: list[list] = []
        self.open: list[tuple[str, int]] = []
        self.tags, self.marks = Counter(), Counter()  # of what is open
        self.parts: list[str] = []
        self.linked = self.heading = 0
        self.in_link = self.seen_article = False

    def say(self, text: str) -> None:
        self.parts.append(text)
        if self.in_link:
            self.linked += len(text.split())

    def end_block(self) -> None:
        if self.parts:
            words = unescape("".join(self.parts)).split()
            if words:
                place = next((m for m in (ELSEWHERE, _FORM, ARTICLE) if self.marks[m]), UNKNOWN)
                self.blocks.append([" ".join(words), len(words), min(self.linked, len(words)), place, self.heading])
        self.parts, self.linked = [], 0

    def push(self, tag: str, mark: int) -> None:
        self.open.append((tag, mark))
        self.tags[tag] += 1
        self.marks[mark] += 1

    def pop(self) -> str:
        tag, mark = self.open.pop()
        self.tags[tag] -= 1
        self.marks[mark] -= 1
        return tag

    def mark(self, tag: str, attributes: str) -> int:
        """What the element says about the text in it."""
        names = _names(attributes) if attributes else ""
        if attributes and tag not in ("html", "body") and _HIDDEN.search(attributes):
            return ELSEWHERE
        if tag in ("article", "main") or "articlebody" in attributes.lower():
            if _MINOR_NAMES.search(names):
                return ELSEWHERE
            if not self.seen_article:  # whatever holds the article isn't unwanted as a whole
                self.seen_article = True
                self.open, self.marks = [(t, UNKNOWN) for t, _ in self.open], Counter({UNKNOWN: len(self.open)})
            return ARTICLE
        if tag in ("html", "body"):
            return UNKNOWN
        if tag == "form":
            return _FORM
        if tag in UNWANTED or _UNWANTED_NAMES.search(names):
            return ELSEWHERE
        if tag == "header" or _HEADER_NAMES.search(names):  # within an article it holds the title
            return UNKNOWN if self.marks[ARTICLE] else ELSEWHERE
        return UNKNOWN

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            self.in_link = False
            self.heading = int(tag in HEADINGS)
            if tag in _SIBLINGS and self.open and self.open[-1][0] == tag:
                self.pop()
        elif tag == "a":
            self.in_link = True
        if tag not in VOID:
            mark = self.mark(tag, attributes)
            if mark != UNKNOWN or tag not in INLINE and tag != "p":
                if tag in INLINE:
                    self.end_block()
                self.push(tag, mark)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        on_top = bool(self.open) and self.open[-1][0] == tag
        if tag not in INLINE or on_top:
            self.end_block()
            self.heading = 0
        # the end of a paragraph or of inline text never closes what lies around it
        if on_top or self.tags[tag] and tag not in INLINE and tag != "p":
            while self.pop() != tag:
                pass


def page_blocks(html: str) -> list[list]:
    """``[text, words, linked words, place, heading]`` of every text block of a page, in order.

    A form that holds most of the page's words is taken for a frame around it.
    """
    reader, at = _Reader(), 0
    for found in _MARKUP.finditer(html):
        if found.start() > at:
            reader.say(html[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.group(2, 3, 4)
        if tag:
            (reader.end(tag.lower()) if closing else reader.start(tag.lower(), attributes))
    reader.say(html[at:])
    reader.end_block()
    blocks = reader.blocks
    in_forms = sum(b[1] for b in blocks if b[3] == _FORM)
    form = UNKNOWN if 2 * in_forms > sum(b[1] for b in blocks if b[3] != ELSEWHERE) else ELSEWHERE
    for block in blocks:
        if block[3] == _FORM:
            block[3] = form
    return blocks


@F.arrow_udf(ArrayType(BLOCK))
def text_blocks(html: pa.Array) -> pa.Array:
    """Array of the text blocks of a page; empty for NULL."""
    pages = [page_blocks(h) if h else [] for h in html.to_pylist()]
    columns = list(zip(*[b for blocks in pages for b in blocks])) or [()] * 5
    ends = [0]
    for blocks in pages:
        ends.append(ends[-1] + len(blocks))
    kinds = [pa.string()] + [pa.int32()] * 4
    fields = [pa.field(n, k) for n, k in zip(BLOCK.names, kinds)]
    flat = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], fields=fields)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)


def block_features(before: Column, block: Column, after: Column) -> list[Column]:
    """What the tree sees of a block and of its neighbours; a page's ends have neighbours without words."""
    words = lambda b: F.coalesce(b["words"], F.lit(0)).cast("double")
    links = lambda b: F.coalesce(b["linked"] / b["words"], F.lit(0.0))
    return [words(block), links(block), words(before), links(before), words(after), links(after),
            block["place"].cast("double"), block["heading"].cast("double")]


def fit_block_tree(labelled: DataFrame, depth: int = 6) -> DecisionTreeClassificationModel:
    """Fit the tree on blocks with columns ``page``, ``position``, ``words``, ``linked``, ``place``, ``heading``, ``main``.

    The table should be small (some thousand rows): the tree is one for all pages.
    """
    block = F.struct("words", "linked", "place", "heading")
    order = Window.partitionBy("page").orderBy("position")
    rows = labelled.select(F.col("main").cast("double").alias("main"), F.lag(block).over(order).alias("before"),
                           block.alias("block"), F.lead(block).over(order).alias("after"))
    features = block_features(F.col("before"), F.col("block"), F.col("after"))
    names = [f"f{n}" for n in range(len(features))]
    # blocks whose element tells what they are weigh more, so that the tree asks for that first
    weight = F.when(F.col("block.place") == UNKNOWN, 1.0).otherwise(10.0).alias("weight")
    rows = rows.select("main", weight, *[f.alias(n) for f, n in zip(features, names)]).coalesce(1)
    tree = DecisionTreeClassifier(labelCol="main", weightCol="weight", maxDepth=depth, seed=1)
    return tree.fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))


def default_tree(spark: SparkSession) -> DecisionTreeClassificationModel:
    """The tree for the labelled blocks that come with the library."""
    with open(LABELLED_BLOCKS, encoding="utf-8") as file:
        names, *rows = [line.strip().split(",") for line in file]
    rows = [(n, *map(int, row)) for n, row in enumerate(rows)]
    return fit_block_tree(spark.createDataFrame(rows, "position int, " + ", ".join(f"{n} int" for n in names)))


def decision(tree: DecisionTreeClassificationModel, features: list[Column]) -> Column:
    """The class that a fitted tree gives, as a column expression."""
    lines = iter(tree.toDebugString.splitlines()[1:])

    def read() -> Column:
        line = next(lines).strip()
        if line.startswith("Predict"):
            return F.lit(float(line.split()[-1]))
        feature, bound = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = read()
        next(lines)
        return F.when(features[int(feature)] <= float(bound), low).otherwise(read())

    return read()


def joined_main_blocks(tree: DecisionTreeClassificationModel) -> Callable[[Column], Column]:
    """Turns an array of text blocks into the text of those that the tree takes for the article's."""
    def chosen(blocks: Column) -> Column:
        keep = lambda b, n: decision(tree, block_features(F.get(blocks, n - 1), b, F.get(blocks, n + 1))) == 1.0
        return F.array_join(F.transform(F.filter(blocks, keep), lambda b: b["text"]), "\n\n")
    return chosen


def extract_main_text(pages: DataFrame, tree: DecisionTreeClassificationModel | None = None) -> DataFrame:
    """All columns of ``pages`` with the article's text as ``text``; a column of that name is replaced.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line.  Pages that are NULL, empty
    or without an article have an empty text.  Repeated pages are treated alike.
    """
    found = pages.withColumn("text", text_blocks(F.col("html").cast("string")))
    return found.withColumn("text", joined_main_blocks(tree or default_tree(pages.sparkSession))(F.col("text")))
