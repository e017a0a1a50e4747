"""Main text of web pages: a conditional random field over the leaf blocks of the DOM.

A page is cut into blocks of text that no block-level tag divides.  Each block has
features from its ancestors (tags, words of class and id) and its text (length, links,
punctuation).  A linear chain links the labels "article" and "other" of neighbouring
blocks; the best chain for a page is found with the Viterbi algorithm.

The model learns from pages that name their own article with ``<article>`` or
``<main>``, once as they are and once with those tags hidden, so that it also reads
pages without them; and from a few short labelled pages below that show what such
pages seldom have: comments, forms, notices and sidebars next to or inside an article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.llm.session import prepare_text_session
from connlens.llm.training import Adam, drawn
from connlens.sources.tables import read_table

#: Pages of the table that the model learns from, at most about this many.
MAX_TRAINING_PAGES = 300
ROUNDS = 80

_BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup
option p pre section select summary table tbody td tfoot th thead title tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
                  "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("article aside body div footer form header main nav ol section table td ul".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[/!?a-z][^<>]*+\Z", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Words in class, id and role that mark parts outside an article.
_ASIDE = re.compile(r"\b(?:ad|ads|advert\w*|banner|breadcrumb\w*|comment\w*|consent|cookie\w*|dialog|discussion\w*|disqus|feedback|"
                    r"footer|form|gdpr|guestbook|header|login|masthead|menu\w*|modal|nav\w*|newsletter|notice\w*|pager|"
                    r"pagination|popup|privacy|promo\w*|reader\w*|recommend\w*|related|repl(?:y|ies)|responses?|search|"
                    r"share|sharing|sidebar|signup|social|sponsor\w*|subscribe|talkback|toolbar|widget)\b", re.I)
_ASIDE_TAGS = frozenset("aside button dialog footer form head header menu nav option select".split())
_MAIN_TAGS = frozenset(["article", "main"])
_TAG_START = re.compile(r"<[/!?a-z]", re.I)
_PART = re.compile(r"\bpart=([01])")

#: Made-up pages whose parts say what they are in ``part``.
LABELLED_PAGES = (
    """<body><header part=0><p>Daily paper<ul><li><a>Home</a><li><a>World</a></ul></header><div id=cookie-notice part=0>
    <p>We use cookies to improve this site. By staying you accept them.</div><article part=1><h1>Rain ends a long dry
    summer</h1><p>Farmers in the valley welcomed the first rain in months.<p>It fell all night.<div class=share part=0>
    <a>Share this</a></div><p>Rivers rose by a hand.<form part=0><p>Get our letter every week, free of charge.</form>
    <section class=comments part=0><h3>Comments</h3><p>I live there and it was a wonderful night for all of us.<p>Same.
    </section></article><aside part=0><p>Most read stories of the week, chosen by our editors.</aside>
    <footer part=0><p>&copy; Daily paper</footer></body>""",
    """<body><div class=menu part=0><a>Start</a> <a>News</a></div><div class=content part=1><h2>A new bridge</h2><p>The town
    council approved the bridge on Monday, after years of debate.<ul><li>It will be built of steel.<li>Work starts in
    spring.</ul><blockquote>We have waited long enough, said the mayor.</blockquote><div class=comment-list part=0><p>Who
    will pay for this bridge? Nobody has told us so far.</div></div><div class=sidebar part=0><p>Weather: the week stays
    dry and warm, with light wind from the west.</div><div class=footer part=0>All rights reserved.</div></body>""",
)


class Element:
    """An open or closed element: what blocks below it need to know, and how much text it holds."""

    __slots__ = ("tag", "names", "part", "above", "tags", "main", "linked", "size", "_aside")

    def __init__(self, tag: str, names: str, part: str, above: Element | None):
        self.tag, self.names, self.above = tag, names, above
        self.part = part or (above.part if above else "")
        tags = above.tags if above else frozenset()
        self.tags = tags if tag in tags or tag not in _BLOCKS else tags | {tag}
        self.main = tag in _MAIN_TAGS or bool(above and above.main)
        self.linked = tag == "a" or bool(above and above.linked)
        self.size, self._aside = 0, None

    def aside(self, whole: int) -> bool:
        """Whether this or an element above marks a part outside the article, on a page of so much text.

        A form around most of the page is only its wrapper.
        """
        chain, element = [], self
        while element is not None and element._aside is None:
            chain.append(element)
            element = element.above
        known = element is not None and element._aside
        for element in reversed(chain):
            tag = element.tag in _ASIDE_TAGS and not (element.tag == "form" and 2 * element.size > whole)
            known = known or tag or bool(element.names and _ASIDE.search(element.names.replace("_", " ")))
            element._aside = known
        return known


@dataclass
class Block:
    """A leaf block: its text, the element around it, and how much of it is links."""

    text: str
    element: Element | None
    links: float
    aside: bool = False


def leaf_blocks(page: str | None, labelled: bool = False) -> list[Block]:
    """Blocks of text in page order: references decoded, white space collapsed.

    Takes time linear in the page, however it is nested or broken off.  Only in ``labelled``
    pages does the attribute ``part`` mean anything.
    """
    page = page or ""
    # A tag that the page breaks off in is no text; without a ">" after it, none can be complete.
    end = page.rfind(">") + 1
    broken = _TAG_START.search(page, end)
    blocks: list[Block] = []
    stack: list[Element] = []
    open_tags: Counter[str] = Counter()
    pieces: list[str] = []
    around: Element | None = None
    linked = whole = 0

    def flush() -> None:
        nonlocal linked, whole
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, around, min(1.0, linked / len(text))))
            whole += len(text)
            if around:
                around.size += len(text)
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal around, linked
        if text.strip():
            if not linked and not any(map(str.strip, pieces)):
                around = stack[-1] if stack else None
            if stack and stack[-1].linked:
                linked += len(text.strip())
        if text:
            pieces.append(text)

    def close(size: int) -> None:
        while len(stack) > size:
            open_tags[stack.pop().tag] -= 1

    elements: list[Element] = []
    at = 0
    for match in _TOKEN.finditer(page, 0, end):
        add(page[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            flush()
        elif tag == "br":
            pieces.append(" ")
        if match[2]:
            if open_tags[tag] > 0:
                size = len(stack) - 1
                while stack[size].tag != tag:
                    size -= 1
                close(size)
            continue
        closes = _CLOSES_ITSELF.get(tag, ())
        if any(open_tags[other] > 0 for other in closes):
            for k in range(len(stack) - 1, -1, -1):
                if stack[k].tag in closes:
                    close(k)
                    break
                if stack[k].tag in _SCOPES:
                    break
        if tag not in _VOID and not match[4].endswith("/"):
            names = " ".join(_NAMES.findall(match[4])) if match[4] else ""
            part = _PART.search(match[4]) if labelled else None
            stack.append(Element(tag, names, part[1] if part else "", stack[-1] if stack else None))
            open_tags[tag] += 1
            elements.append(stack[-1])
    if at <= end:
        add(page[at:broken.start() if broken else len(page)])
    flush()
    for element in reversed(elements):
        if element.above:
            element.above.size += element.size
    for block in blocks:
        block.aside = bool(block.element and block.element.aside(whole))
    return blocks


def block_features(block: Block, hide_main: bool = False) -> list[str]:
    """Names of the features that a block has."""
    tags = block.element.tags if block.element else frozenset()
    main = bool(block.element and block.element.main) and not hide_main
    out = ["bias", f"aside={block.aside}", f"place={main},{block.aside}", f"length={min(len(block.text) // 40, 5)}",
           f"links={int(block.links * 4)}", f"stop={block.text[-1] in '.!?…:;'}"]
    return out + [f"in={tag}" for tag in tags - _MAIN_TAGS] + ["copyright"] * (block.text[0] == "©")


def own_labels(blocks: list[Block]) -> list[int]:
    """What a page says itself: the nearest ``part``, or an article tag and nothing set aside."""
    return [int(block.element.part) if block.element and block.element.part
            else int(bool(block.element and block.element.main) and not block.aside) for block in blocks]


class ChainModel:
    """A two-label linear chain: weights of features, and of neighbouring labels."""

    def __init__(self, names: list[str]):
        self.index = {name: k for k, name in enumerate(names)}
        self.weights = np.zeros((len(names) + 2, 2))  # the last two rows link labels

    def scores(self, features: list[list[str]]) -> np.ndarray:
        rows = [[self.index[name] for name in names if name in self.index] for names in features]
        return np.array([self.weights[row].sum(axis=0) for row in rows]).reshape(-1, 2)

    def decode(self, features: list[list[str]]) -> list[int]:
        """The best chain of labels (Viterbi)."""
        if not features:
            return []
        scores, ((stay0, to1), (to0, stay1)) = self.scores(features).tolist(), self.weights[-2:].tolist()
        a, b = scores[0]
        back = []
        for zero, one in scores[1:]:
            from0, from1 = b + to0 > a + stay0, b + stay1 > a + to1
            back.append((int(from0), int(from1)))
            a, b = (max(a + stay0, b + to0) + zero, max(a + to1, b + stay1) + one)
        labels = [int(b > a)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def fit_chain(pages: list[tuple[list[list[str]], list[int]]], rounds: int = ROUNDS) -> ChainModel:
    """Maximum likelihood from labelled pages, all pages side by side."""
    pages = [page for page in pages if page[0]]
    model = ChainModel(sorted({name for features, _ in pages for block in features for name in block}))
    length = max(len(labels) for _, labels in pages)
    table = np.zeros((len(pages), length, len(model.index)), dtype=np.float32)
    truth = np.zeros((len(pages), length, 2))
    for p, (features, labels) in enumerate(pages):
        for k, names in enumerate(features):
            table[p, k, [model.index[name] for name in names]] = 1
            truth[p, k, labels[k]] = 1
    real = truth.sum(axis=2, keepdims=True)
    pairs = (real[:, :-1] * real[:, 1:])[..., None]
    told = truth[:, :-1, :, None] * truth[:, 1:, None, :]
    adam = Adam(model.weights, 0.2)
    for _ in range(rounds):
        link = np.exp(model.weights[-2:])
        force = np.where(real > 0, np.exp(np.clip(table @ model.weights[:-2], -30, 30)), 1.0)
        ahead, behind = np.ones_like(force), np.ones_like(force)
        ahead[:, 0] = force[:, 0]
        for k in range(1, length):
            step = ahead[:, k - 1] @ link * force[:, k]
            ahead[:, k] = step / step.sum(axis=1, keepdims=True)
        for k in range(length - 2, -1, -1):
            step = np.where(real[:, k + 1] > 0, (force[:, k + 1] * behind[:, k + 1]) @ link.T, 1.0)
            behind[:, k] = step / step.sum(axis=1, keepdims=True)
        single = ahead * behind
        single /= single.sum(axis=2, keepdims=True)
        joint = ahead[:, :-1, :, None] * link * (force * behind)[:, 1:, None, :]
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        gradient = 0.01 * model.weights
        gradient[:-2] += np.einsum("plf,ply->fy", table, (single - truth) * real)
        gradient[-2:] += ((joint - told) * pairs).sum(axis=(0, 1))
        adam.step(gradient)
    return model


def learn(pages: list[str | None], max_blocks: int = 400) -> ChainModel:
    """Fit the chain on pages that name their article, and on the labelled pages.

    Pages of more than ``max_blocks`` blocks are not learnt from.
    """
    samples = []
    for page in LABELLED_PAGES:
        blocks = leaf_blocks(page, labelled=True)
        for hide in (False, True):
            samples += [([block_features(b, hide) for b in blocks], own_labels(blocks))] * 10
    for page in pages:
        blocks = leaf_blocks(page)
        labels = own_labels(blocks)
        if any(labels) and len(blocks) <= max_blocks:
            samples += [([block_features(b, hide) for b in blocks], labels) for hide in (False, True)]
    return fit_chain(samples)


def main_text(page: str | None, model: ChainModel) -> str:
    """The article's blocks in page order, a blank line between them; empty if there is none."""
    blocks = leaf_blocks(page)
    labels = model.decode([block_features(block) for block in blocks])
    return "\n\n".join(block.text for block, label in zip(blocks, labels) if label)


def training_pages(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> list[str | None]:
    """A bounded sample of pages, drawn by a hash of their content."""
    share = min(1.0, max_pages / max(1, pages.count()))
    return [row[0] for row in pages.where(drawn("html", share)).select("html").limit(2 * max_pages).collect()]


def article_text(pages: DataFrame, html_col: str = "html") -> Column:
    """A column with the main text of each page of ``pages``; null pages have none."""
    sample = training_pages(pages.select(F.col(html_col).alias("html")))
    model = pages.sparkSession.sparkContext.broadcast(learn(sample))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py(), model.value) for page in batch], pa.string())

    return F.arrow_udf(run, "string")(F.col(html_col))


def extraction_report(pages: DataFrame) -> DataFrame:
    """Per page: its main text and the number of its code points."""
    return (pages.select("page_id", "url", article_text(pages).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    prepare_text_session(spark)
    return extraction_report(read_table(spark, data_dir, "pages"))
