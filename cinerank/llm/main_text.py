"""Extract the main text of web pages with a linear-chain conditional random field.

A page becomes a sequence of leaf blocks: stretches of text between block-level tags. Each
block is described by its ancestors (their tags, and what their class and id names
suggest) and by its text. The field scores each block and each pair of neighbours;
Viterbi decoding then labels the whole sequence at once.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import labelled_pages
from cinerank.llm.text import read_table
from cinerank.sinks.workspace import pickle_package_by_value

SKIPPED = frozenset("head script style noscript template svg iframe object canvas".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup"
    " time tt u var wbr"
    # Formulas stand within their sentence.
    " math annotation annotation-xml maction menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover"
    " mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder"
    " munderover none semantics".split()
)
# An opening tag of the second kind ends an open element of the first.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol"
    " p pre section table ul".split()
)
ENDS_SAME = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}

TAGS = ("article", "main", "nav", "header", "footer", "aside", "form", "button", "section", "li", "td", "p", "h1", "h2")
NAMES = (
    r"\b(nav|navbar|menu|breadcrumbs?|toolbar|pagination)\b",
    r"\b(ad|ads|advert|adverts|advertisement|promo|promotion|sponsor|sponsored|banner)\b",
    r"\b(comment|comments|reply|replies|review|reviews|disqus|respond)\b",
    r"\b(cookie|cookies|consent|notice|alert|popup|modal|gdpr|newsletter|subscribe|login|signup)\b",
    r"\b(sidebar|related|widget|share|social|recommended|trending)\b",
    r"\b(footer|copyright|legal|header|masthead)\b",
    r"\b(content|article|post|entry|story|main|body)\b",
)
_NAMES = tuple(re.compile(n) for n in NAMES)
_CUT_OFF = re.compile(r"<[a-zA-Z/!?]")
STEPS = 400
PENALTY = 1e-3


@lru_cache(maxsize=100_000)
def _element(tag: str, named: str) -> int:
    """The ancestor features of one element, as bits."""
    plain = re.sub(r"[^a-z]+", " ", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower())
    bits = [tag == t for t in TAGS] + [bool(n.search(plain)) for n in _NAMES]
    return sum(1 << i for i, b in enumerate(bits) if b)


class _Blocks(HTMLParser):
    """Collects ``(ancestor bits, text, characters in links)`` for every leaf block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.skipping = self.linked = 0
        self.pieces: list[str] = []
        self.link_chars = 0
        self.blocks: list[tuple[int, str, int]] = []

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.open[-1][1] if self.open else 0, text, self.link_chars))
        self.pieces, self.link_chars = [], 0

    def pop(self) -> str:
        tag, _ = self.open.pop()
        self.skipping -= tag in SKIPPED
        self.linked -= tag == "a"
        return tag

    def close_open(self, tags, within: str) -> None:
        """End the innermost open element among ``tags``, unless ``within`` starts later."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                while len(self.open) > i:
                    self.pop()
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag == "br":
            self.pieces.append(" ")
        elif tag not in INLINE:
            self.flush()
        if tag == "body":
            while self.open and self.open[-1][0] != "html":
                self.pop()
        if tag in ENDS_PARAGRAPH:
            self.close_open(("p",), "td th li table button")
        if tag in ENDS_SAME:
            self.close_open(ENDS_SAME[tag].split(), "table ul ol dl select")
        if tag in VOID:
            return
        above = self.open[-1][1] if self.open else 0
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self.open.append((tag, above | _element(tag, named)))
        self.skipping += tag in SKIPPED
        self.linked += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if any(tag == t for t, _ in self.open):
            while self.pop() != tag:
                pass

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` up to its end, whatever stands in it."""
        return self.parse_bogus_comment(i, 0)

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.pieces.append(data)
            if self.linked:
                self.link_chars += len(data)


def leaf_blocks(html: str | None) -> list[tuple[int, str, int]]:
    """The leaf blocks of a page in order; broken markup ends elements as browsers do.

    A tag or comment that the end of the page cuts off is dropped.
    """
    parser = _Blocks()
    parser.feed(html or "")
    if not _CUT_OFF.match(parser.rawdata):
        parser.close()
    parser.flush()
    return parser.blocks


def describe(blocks: list[tuple[int, str, int]]) -> np.ndarray:
    """One row of zeros and ones per block: ancestors, then what the text is like."""
    ancestors = np.array([b for b, _, _ in blocks], dtype=np.int64)
    length = np.array([len(t) for _, t, _ in blocks])
    links = np.array([n for _, _, n in blocks]) / np.maximum(length, 1)
    text = [
        length < 20,
        length >= 80,
        length >= 250,
        links > 0.5,
        np.array([t[-1] in ".!?:;\"'" for _, t, _ in blocks], dtype=bool),
        np.array([t[0] == "©" for _, t, _ in blocks], dtype=bool),
        np.ones(len(blocks), dtype=bool),
    ]
    bits = ancestors[:, None] >> np.arange(len(TAGS) + len(NAMES)) & 1
    return np.column_stack([bits, *text]).astype(float)


def viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best labels for scores of shape (blocks, 2) and neighbour scores (2, 2)."""
    best, back = scores[0], []
    for row in scores[1:]:
        paths = best[:, None] + moves
        back.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + row
    labels = [int(best.argmax())]
    for step in reversed(back):
        labels.append(int(step[labels[-1]]))
    return np.array(labels[::-1])


def train(pages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field to pages whose main blocks start with ``*``.

    Returns the weights of the block features for main text, and the scores of neighbours.
    The gradient is observed minus expected counts, from forward and backward sums over
    all pages at once.
    """
    pages = [leaf_blocks(p) for p in pages]
    marks = [np.array([t[0] == "*" for _, t, _ in p], dtype=int) for p in pages]
    inputs = [describe([(b, t.lstrip("*"), n) for b, t, n in p]) for p in pages]
    n, longest = len(pages), max(map(len, pages))
    x, y, real = np.zeros((n, longest, inputs[0].shape[1])), np.zeros((n, longest), int), np.zeros((n, longest))
    for i, (values, labels) in enumerate(zip(inputs, marks)):
        x[i, : len(values)], y[i, : len(values)], real[i, : len(values)] = values, labels, 1
    pairs = real[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & (pairs > 0)).sum() for b in (0, 1)] for a in (0, 1)])
    weights, moves = np.zeros(x.shape[2]), np.zeros((2, 2))
    sums = lambda z, axis: np.logaddexp.reduce(z, axis=axis)
    for _ in range(STEPS):
        scores = np.stack([np.zeros((n, longest)), x @ weights], axis=2)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            step = sums(forward[:, t - 1, :, None] + moves, 1) + scores[:, t]
            forward[:, t] = np.where(pairs[:, t - 1, None] > 0, step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = sums(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(pairs[:, t, None] > 0, step, 0.0)
        total = sums(forward[:, -1], 1)
        main = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]) * real
        joint = forward[:, :-1, :, None] + moves + (scores[:, 1:] + backward[:, 1:])[:, :, None, :]
        expected = (np.exp(joint - total[:, None, None, None]) * pairs[:, :, None, None]).sum(axis=(0, 1))
        weights += np.einsum("nt,ntf->f", (y * real - main), x) / n - PENALTY * weights
        moves += 0.1 * (seen - expected) / n - PENALTY * moves
    return weights, moves


def extract(html: str | None, weights: np.ndarray, moves: np.ndarray) -> str:
    """The main text of one page."""
    blocks = leaf_blocks(html)
    if not blocks:
        return ""
    main = describe(blocks) @ weights
    labels = viterbi(np.column_stack([np.zeros(len(blocks)), main]), moves)
    return " ".join(text for (_, text, _), label in zip(blocks, labels) if label)


def main_texts(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """The main text of every page.

    Takes ``html``; all other columns stay, and an input column ``text`` is replaced. Null
    or blank pages give an empty text. ``labelled`` pages (see :func:`train`) default to
    those of :mod:`labelled_pages`.
    """
    pickle_package_by_value()
    weights, moves = train(labelled or labelled_pages.pages())

    @F.pandas_udf("string")
    def of(html: pd.Series) -> pd.Series:
        return pd.Series([extract(page, weights, moves) for page in html], dtype=object)

    return pages.withColumn("text", of("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = main_texts(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
