"""Extract the main text of web pages by classifying flat text blocks.

A page is cut into text blocks at its block-level tags.  Each block is described
by its words, its share of linked words, the same of the blocks before and
after it, and whether it stands inside an article or inside page furniture.  A
form or a name such as ``has-sidebar`` may as well wrap the whole page: it counts
for the text next to it only, and as a hint that long text outweighs.  A small
decision tree, trained on the labelled blocks below, decides which to keep.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
            "in_article", "in_furniture", "in_wrapper")

# Blocks labelled by hand (1: main text), with the features above in order.
LABELLED_BLOCKS = """
6 1.00 0 0.00 5 1.00 0 1 0 0
5 1.00 6 1.00 40 0.00 0 1 0 0
12 0.00 5 1.00 9 0.00 0 1 0 0
60 0.00 8 0.00 70 0.00 0 1 0 0
25 0.10 90 0.00 0 0.00 0 1 0 0
9 0.00 70 0.00 0 0.00 0 1 0 0
60 0.00 60 0.00 60 0.00 0 1 0 0
90 0.00 4 0.00 60 0.00 0 1 0 0
30 0.00 60 0.00 90 0.00 0 1 0 0
60 0.00 60 0.00 3 0.00 0 1 0 0
45 0.00 3 0.00 50 0.00 0 1 0 0
5 0.00 40 0.00 60 0.00 0 1 0 0
3 0.30 40 0.00 2 0.00 1 1 0 0
45 0.00 60 0.00 30 0.00 1 1 0 0
80 0.02 30 0.00 50 0.00 1 1 0 0
7 0.00 12 0.00 60 0.00 1 0 0 1
1 0.00 80 0.00 90 0.00 1 0 0 1
2 0.00 3 0.00 1 0.00 1 0 0 1
14 0.00 2 0.00 0 0.00 1 0 0 1
5 1.00 60 0.00 60 0.00 1 0 0 1
20 0.60 9 0.00 12 0.00 1 0 0 1
75 0.00 7 0.00 110 0.05 1 0 0 1
120 0.10 75 0.00 8 1.00 1 0 0 1
3 0.00 5 1.00 6 1.00 1 0 0 1
6 0.00 0 0.00 3 0.00 1 0 0 1
4 0.00 0 0.00 60 0.00 1 0 0 1
2 0.00 0 0.00 0 0.00 1 0 0 1
9 1.00 0 0.00 4 1.00 1 0 0 1
3 1.00 9 1.00 5 1.00 1 0 0 1
8 0.00 6 1.00 4 0.00 1 0 0 1
5 0.00 4 0.00 7 0.00 1 0 0 1
2 1.00 5 1.00 90 0.00 1 0 0 1
12 0.50 3 1.00 2 1.00 1 0 0 1
90 0.00 11 0.00 60 0.00 0 0 0 1
60 0.05 90 0.00 40 0.10 0 0 0 1
35 0.00 4 1.00 50 0.00 0 0 0 1
30 0.15 60 0.00 5 1.00 0 0 0 1
22 0.00 3 0.00 2 1.00 0 0 0 1
8 0.00 2 1.00 70 0.00 0 0 0 1
3 0.00 1 1.00 60 0.00 0 0 0 1
5 0.00 4 1.00 45 0.00 0 0 0 1
5 0.00 60 0.00 80 0.00 0 0 0 1
11 0.00 45 0.00 55 0.00 0 0 0 1
4 1.00 3 1.00 5 1.00 0 0 0 0
2 1.00 4 1.00 3 1.00 0 0 0 0
25 0.90 4 1.00 6 1.00 0 0 0 0
40 0.70 8 1.00 3 0.00 0 0 0 0
3 0.00 4 1.00 5 1.00 0 0 0 0
6 0.00 3 1.00 2 0.00 0 0 0 0
7 0.00 5 0.00 0 0.00 0 0 0 0
4 0.50 6 0.00 3 0.00 0 0 0 0
9 0.80 80 0.00 4 1.00 0 0 0 0
4 1.00 5 1.00 60 0.00 0 0 0 0
2 1.00 0 0.00 40 0.00 0 0 0 0
12 0.90 4 1.00 90 0.00 0 0 0 0
2 0.00 15 0.00 3 0.00 1 0 0 1
3 0.00 2 0.00 1 0.00 1 0 0 1
1 0.00 3 0.00 2 0.00 1 0 0 1
12 0.00 40 0.00 2 0.00 1 0 0 1
40 0.00 2 0.00 1 0.00 1 0 0 1
2 0.00 70 0.00 3 0.00 1 0 0 1
6 0.50 30 0.00 2 0.00 1 0 0 1
60 0.00 8 0.00 70 0.00 0 0 1 1
90 0.05 60 0.00 3 0.00 0 0 1 1
30 0.00 3 0.00 5 1.00 0 0 1 1
45 0.00 2 1.00 50 0.00 0 0 1 1
6 0.00 2 1.00 60 0.00 0 0 1 1
3 0.00 4 1.00 45 0.00 0 0 1 1
8 0.00 60 0.00 50 0.00 0 0 1 1
70 0.00 5 0.00 60 0.00 1 0 1 1
35 0.10 60 0.00 4 0.00 1 0 1 1
5 0.00 60 0.00 70 0.00 1 0 1 1
4 0.00 2 1.00 60 0.00 1 0 1 1
60 0.05 60 0.00 70 0.00 0 0 0 1
40 0.20 5 0.00 90 0.05 0 0 0 1
80 0.10 50 0.05 60 0.02 0 0 1 1
25 0.15 3 0.00 60 0.02 0 0 1 1
18 0.00 3 0.00 2 0.00 0 0 1 0
3 0.00 8 0.00 9 0.00 0 0 0 0
10 0.00 5 0.00 12 0.00 0 0 0 0
8 0.00 12 0.00 15 0.00 0 0 0 0
12 0.00 9 0.00 8 0.00 0 0 1 0
6 0.00 4 0.00 16 0.00 0 0 1 0
4 0.00 16 0.00 11 0.00 0 0 1 0
15 0.00 2 1.00 2 0.00 0 0 1 0
3 0.00 4 0.00 2 0.00 0 0 1 0
4 0.00 60 0.00 2 0.00 0 0 1 0
5 1.00 60 0.00 60 0.00 0 0 1 0
30 0.90 4 1.00 50 0.00 0 0 1 0
2 0.00 9 0.00 2 0.00 1 0 1 0
2 0.00 60 0.00 3 0.00 1 0 1 0
6 1.00 5 1.00 4 1.00 1 0 1 0
"""

# Elements whose content is never text of the page.
SILENT = "script|style|title|noscript|template|textarea|select|iframe|object|svg|math"
# Elements inside a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split())
# Elements that hold page furniture, and words that say so in a class or an id, alone or as part of a name.
FURNITURE = frozenset("nav footer aside button dialog menu".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|header|login|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
# Elements that are often left open, and those that never close.
LEFT_OPEN = frozenset("p li dt dd tr td th thead tbody tfoot option h1 h2 h3 h4 h5 h6 html head body".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|"
    r"</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass
class Block:
    """One text block with what the tree needs to know of it."""

    text: str
    link_density: float
    in_article: bool
    in_furniture: bool
    in_wrapper: bool

    @property
    def words(self) -> int:
        return self.text.count(" ") + 1


def furniture_names(attributes: str) -> tuple[bool, bool]:
    """Whether a class, id or role is a word for furniture, and whether one has such a word in it."""
    names = " ".join("".join(found) for found in NAMED.findall(attributes)) if "=" in attributes else ""
    parts = [match for name in names.split() for match in FURNITURE_NAMES.finditer(name)]
    return any(match[1] == match.string for match in parts), bool(parts)


def text_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space collapsed."""
    page = page or ""
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    # Element, inside an article, inside furniture, named as furniture, a form or a name with furniture in it.
    outside = ("", False, False, False, False)
    opened: list[tuple[str, bool, bool, bool, bool]] = []
    in_link = False
    own: tuple[bool, bool] | None = None  # the last two for a block's own element, where that is often left open

    def close_block() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            links = len(html.unescape(" ".join(linked)).split())
            _, article, furniture, named, wrapper = opened[-1] if opened else outside
            named, own_wrapper = own or (named, wrapper)
            blocks.append(Block(text, links / (text.count(" ") + 1), article, furniture or named, wrapper or own_wrapper))
        parts.clear()
        linked.clear()

    end = 0
    for mark in MARKUP.finditer(page):
        if mark.start() > end:
            parts.append(text := page[end:mark.start()])
            if in_link:
                linked.append(text)
        end = mark.end()
        if not mark[3]:
            continue
        name, closing = mark[3].lower(), bool(mark[2])
        if name in INLINE:
            in_link = not closing if name == "a" else in_link
            if name == "br":
                parts.append(" ")
            continue
        close_block()
        own = None
        if closing:
            if any(name == element for element, *_ in opened):
                while opened.pop()[0] != name:
                    pass
            continue
        _, article, furniture, *_ = opened[-1] if opened else outside
        article = article or name in ("article", "main")
        named, wrapper = furniture_names(mark[4])
        if name in LEFT_OPEN:
            own = (named, wrapper) if name not in ("html", "body") else None
        elif name not in VOID:
            furniture = furniture or name in FURNITURE or (name == "header" and not article)
            opened.append((name, article, furniture, named, wrapper or name == "form"))
    parts.append(page[end:])
    close_block()
    return blocks


@dataclass(frozen=True)
class Split:
    """A node of the tree: blocks up to ``threshold`` go ``low``, the others ``high``; leaves are True or False."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


def train_tree(spark: SparkSession, labelled: str = LABELLED_BLOCKS) -> Split | bool:
    """Train the tree on labelled blocks, a line of numbers for each."""
    rows = [tuple(map(float, line.split())) for line in labelled.strip().splitlines()]
    table = spark.createDataFrame(rows, [*FEATURES, "label"])
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table)
    model = DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=1, seed=1).fit(table)

    def read(node) -> Split | bool:
        if node.getClass().getSimpleName() == "LeafNode":
            return node.prediction() > 0.5
        split = node.split()
        return Split(split.featureIndex(), split.threshold(), read(node.leftChild()), read(node.rightChild()))

    return read(model._java_obj.rootNode())


def main_text(page: str | None, tree: Split | bool) -> str:
    """The main text of one page: kept blocks joined by newlines."""
    blocks = text_blocks(page)
    kept = []
    sizes = [(0, 0.0), *((b.words, b.link_density) for b in blocks), (0, 0.0)]
    for i, block in enumerate(blocks):
        features = (*sizes[i + 1], *sizes[i], *sizes[i + 2], block.in_article, block.in_furniture,
                    block.in_wrapper)
        node = tree
        while isinstance(node, Split):
            node = node.low if features[node.feature] <= node.threshold else node.high
        if node:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each of ``pages`` (page_id, url, html; other columns are ignored).

    Returns page_id, url, text (empty if there is none, as for a null page) and n_chars.
    """
    tree = train_tree(pages.sparkSession)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), "url", "html")
            .mapInArrow(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
