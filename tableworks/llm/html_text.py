"""Main text of web pages by a recurrent labeller of text blocks.

A page becomes the sequence of its text blocks, each with the tags, classes and ids it lies in and
the words it holds. A bidirectional LSTM in numpy reads hashed vectors of both over the whole page
and says of every block whether it belongs to the article. It is trained on pages that a small
generator lays out in many ways, so it needs no labelled pages and no file of weights.
"""

from __future__ import annotations

import functools
import html
import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tableworks.llm.common import batches, table

#: Markup that never holds text for readers, then tags and comments. Quoted attributes may hold ">".
#: An svg tag that ends in "/>" is closed by that and stands alone.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg\b(?:[^<>"']|"[^"<]*"|'[^'<]*')*+(?<=/)>"""
    r"""|<(script|style|noscript|template|svg|iframe|object|textarea|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"<]*"|'[^'<]*'|["'])*+)>?|<[!?][^>]*>""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Tags that mark up words within a block, and those that never close.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that end an open one of their own kind.
SIBLINGS = {"li": {"li"}, "p": {"p"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}

PATH_SIZE, WORD_SIZE, HIDDEN = 160, 32, 20
#: Pages and passes of the training, its steps and the pages of each.
TRAINING_PAGES, PASSES, RATE, BATCH = 4_000, 11, 0.015, 50


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    link_share: float


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space joined."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    linked, in_link = 0, False

    def close() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            path = tuple(token for _, tokens in stack for token in tokens)
            found.append(Block(path, joined, min(1.0, linked / len(joined))))
        text.clear()
        linked = 0

    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            text.append(page[at : m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = not m[2] if tag == "a" else in_link
        elif tag == "br":
            text.append(" ")
        elif m[2]:
            close()
            if any(tag == name for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        else:
            close()
            in_link = False
            if stack and stack[-1][0] in SIBLINGS.get(tag, ()):
                stack.pop()
            if tag not in VOID:
                names = " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(m[4])) if m[4] else ""
                stack.append((tag, (tag, *re.findall(r"[a-z]+", names.lower()))))
    if at < len(page):
        text.append(page[at:])
    close()
    return found


@functools.lru_cache(50_000)
def _vector(token: str, size: int) -> np.ndarray:
    """A fixed pseudo-random direction for a token."""
    v = np.random.default_rng(zlib.crc32(token.encode())).standard_normal(size)
    return (v / np.linalg.norm(v)).astype(np.float32)


@functools.lru_cache(20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """The tags a block lies in, and the classes and ids among them that training pages use for a purpose.

    Any other name says nothing and leaves the vector as it is.
    """
    out = np.zeros(PATH_SIZE, np.float32)
    for token in set(path) & known_tokens():
        out += _vector(token, PATH_SIZE) * 2
    return out


#: A fixed pseudo-random direction for each value of a word's hash, and marks that separate words.
WORD_VECTORS = (np.random.default_rng(2).standard_normal((1 << 14, WORD_SIZE)) / np.sqrt(WORD_SIZE)).astype(np.float32)
MARKS = bytes(32 if chr(b) in ".,:;!?()[]\"'/|" else b for b in range(256))


def _word_vector(text: str) -> np.ndarray:
    """The mean direction of all words, drawn towards zero for few and bounded for repeated ones."""
    words = text.lower().encode().translate(MARKS).split()
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    mean = WORD_VECTORS.take(hashes % len(WORD_VECTORS), axis=0).sum(0) * (4 / (len(words) + 2))
    return mean / max(1.0, float(np.linalg.norm(mean)) / 2)


def vectors(page: list[Block]) -> np.ndarray:
    """One row of inputs for each block."""
    out = np.zeros((len(page), PATH_SIZE + WORD_SIZE + 4), np.float32)
    for row, b in zip(out, page, strict=True):
        row[:PATH_SIZE] = _path_vector(b.path)
        row[PATH_SIZE:-4] = _word_vector(b.text)
        row[-4:] = min(3.0, np.log1p(len(b.text)) / 3), b.link_share, b.text[-1] in ".!?\"”»", 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Direction:
    """One LSTM over padded sequences of shape (time, page, input)."""

    def __init__(self, rng: np.random.Generator, size: int) -> None:
        self.w = (rng.standard_normal((size + HIDDEN, 4 * HIDDEN)) / np.sqrt(size + HIDDEN)).astype(np.float32)
        self.b = np.zeros(4 * HIDDEN, np.float32)
        self.b[HIDDEN : 2 * HIDDEN] = 1  # remember at first

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> np.ndarray:
        steps, pages, size = x.shape
        h = c = np.zeros((pages, HIDDEN), np.float32)
        out = np.zeros((steps, pages, HIDDEN), np.float32)
        fed = x @ self.w[:size] + self.b
        self.kept = []
        for t in range(steps):
            gates = fed[t] + h @ self.w[size:]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            m = mask[t][:, None]
            new = (f * c + i * g) * m
            if keep:
                self.kept.append((h, c, i, f, o, g, new, m))
            c = new
            h = out[t] = o * np.tanh(c) * m
        return out

    def backward(self, x: np.ndarray, grad: np.ndarray) -> list[np.ndarray]:
        size = x.shape[2]
        dw, db = np.zeros_like(self.w), np.zeros_like(self.b)
        dh = dc = np.zeros_like(grad[0])
        for t in reversed(range(len(x))):
            h, c, i, f, o, g, new, m = self.kept[t]
            dh = (dh + grad[t]) * m
            tanh = np.tanh(new)
            dc = (dc + dh * o * (1 - tanh**2)) * m
            d = np.hstack([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2)])
            dw[:size] += x[t].T @ d
            dw[size:] += h.T @ d
            db += d.sum(0)
            dh, dc = d @ self.w[size:].T, dc * f
        return [dw, db]


class Labeller:
    """A bidirectional LSTM with a logistic output for every block."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + 4
        self.ahead, self.back = Direction(rng, size), Direction(rng, size)
        self.v = (rng.standard_normal(2 * HIDDEN + size) * 0.1).astype(np.float32)

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        steps = max(map(len, pages))
        x = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
        mask = np.zeros((steps, len(pages)), np.float32)
        for n, p in enumerate(pages):
            x[: len(p), n], mask[: len(p), n] = p, 1
        return x, mask

    def _states(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> np.ndarray:
        # Backwards the padding comes first; the mask keeps the state at zero until a page begins.
        back = self.back.forward(x[::-1], mask[::-1], keep)[::-1]
        return np.concatenate([self.ahead.forward(x, mask, keep), back, x], axis=2)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page which of its blocks are article; pages of like length run together."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((n for n, p in enumerate(pages) if len(p)), key=lambda n: len(pages[n]))
        while order:
            # Padding and states stay within a bounded size, however long a page is.
            some = order[-max(1, min(256, 20_000 // len(pages[order[-1]]))) :]
            del order[-len(some) :]
            x, mask = self._padded([pages[n] for n in some])
            yes = self._states(x, mask) @ self.v > 0
            for k, n in enumerate(some):
                out[n] = yes[: len(pages[n]), k]
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> None:
        """Minimise the logistic loss of all blocks with Adam."""
        parts = [self.ahead.w, self.ahead.b, self.back.w, self.back.b, self.v]
        first, second, turn = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
        rng = np.random.default_rng(3)
        for done in range(PASSES):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), BATCH):
                some = order[at : at + BATCH]
                x, mask = self._padded([pages[n] for n in some])
                y = np.zeros_like(mask)
                for k, n in enumerate(some):
                    y[: len(labels[n]), k] = labels[n]
                states = self._states(x, mask, keep=True)
                error = (_sigmoid(states @ self.v) - y) * mask / mask.sum()
                back = error[..., None] * self.v
                grads = [
                    *self.ahead.backward(x, back[..., :HIDDEN]),
                    *self.back.backward(x[::-1], back[::-1, :, HIDDEN : 2 * HIDDEN]),
                    np.einsum("tp,tpd->d", error, states),
                ]
                turn += 1
                rate = RATE * (1 - done / PASSES)
                for p, g, a, b in zip(parts, grads, first, second, strict=True):
                    a += 0.1 * (g - a)
                    b += 0.01 * (g * g - b)
                    p -= rate * (a / (1 - 0.9**turn)) / (np.sqrt(b / (1 - 0.99**turn)) + 1e-8)


#: How sites name what is no article, and the tags they use for it.
BOILERPLATE = {
    "nav": (["nav", "div", "ul"], "menu nav navbar navigation breadcrumb topbar"),
    "header": (["header", "div"], "header masthead site-header branding top"),
    "footer": (["footer", "div"], "footer site-footer bottom copyright"),
    "sidebar": (["aside", "div", "section"], "sidebar related widget recommended popular more-stories"),
    "notice": (["div", "section"], "cookie notice banner consent alert gdpr popup"),
    "advert": (["div", "aside", "section", "p"], "ad ad ad ads advert advertisement sponsored promo banner-ad"),
    "form": (["form"], "search login newsletter subscribe signup"),
    "comments": (["section", "div", "ol"], "comments comment-list replies discussion reader-comments responses"),
}
#: Words that menus, notices, adverts and comments are made of, in the languages of the web's larger part.
TELLING = (
    "home menu about contact login search sitemap archive categories next previous accueil startseite inicio "
    "cookie cookies privacy accept consent terms policy © © copyright reserved datenschutz confidentialité privacidad "
    "advertisement sponsored promoted anzeige publicité publicidad subscribe newsletter sign register "
    "comment comments reply replies commented kommentare commentaires comentarios share like related"
).split()
GENERIC = {"div", "section", "td", "p", "ul", "ol"}
ARTICLES = (["article", "main", "div", "section", "article", "td"], "content post entry article article-body story post-content text main-content")


@functools.cache
def known_tokens() -> frozenset[str]:
    """Tags and name parts that occur in the training pages' layouts."""
    parts = [*BOILERPLATE.values(), ARTICLES, ("title h1 h2 h3 h4 h5 h6 p li ul ol table tr td th dl dt dd pre blockquote figure figcaption".split(), "")]
    return frozenset(t for tags, names in parts for t in (*tags, *re.findall("[a-z]+", names)))


def training_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A made-up page in a random layout, and for each of its blocks whether it is article."""
    labels: list[bool] = []
    # Sites name their parts as they like: half of the names say nothing, in all parts of a page.
    made_up = lambda: rng.choice(["", "", "c-", "u-"]) + "".join(rng.choices("abcdefghilmnoprstuvwxz", k=rng.randrange(2, 10)))

    def prose(least: int, most: int, words: float = 0.0) -> str:
        made = ["".join(rng.choices("aeinorst", k=rng.randrange(1, 9))) for _ in range(rng.randrange(least, most))]
        return " ".join(rng.choice(TELLING) if rng.random() < words else w for w in made)

    def block(tag: str, text: str, article: bool) -> str:
        labels.append(article)
        return f"<{tag}>{text}</{tag}>" if tag else text

    def wrapped(tag: str, names: str, inner: str, plain: bool) -> str:
        name = " ".join(made_up() for _ in range(rng.randrange(1, 4))) if plain else rng.choice(names.split())
        how = rng.choice(["", f' class="{name}"', f' id="{name}"', f' class="{made_up()} {name}"'])
        if tag in GENERIC and not how and not plain:
            how = f' class="{name}"'
        return f"<{tag}{how}>{inner}</{tag}>"

    def part(kind: str) -> str:
        tags, names = BOILERPLATE[kind]
        tag, plain = rng.choice(tags), rng.random() < 0.5
        # What neither tag nor name gives away, the words must.
        telling = 0.4 if plain and tag in GENERIC else 0.05
        items = []
        single = kind == "advert" or (kind in ("footer", "notice") and rng.random() < 0.5)
        for _ in range(1 if single else rng.randrange(1, 7)):
            if kind in ("nav", "sidebar") and rng.random() < 0.8:
                items.append(block(rng.choice(["li", "li", "div"]), f"<a href='/'>{prose(1, 5, 0.3)}</a>", False))
            elif single and rng.random() < 0.7:
                items.append(block("", prose(3, 60, telling) + rng.choice([".", ""]), False))
            else:
                items.append(block(rng.choice(["p", "div", "h3", "li"]), prose(1, 40, max(0.2, telling)), False))
        return wrapped(tag, names, "".join(items), plain)

    out = [f"<title>{prose(2, 9)}</title></head><body>"]
    labels.append(False)
    out += [part(k) for k in ("notice", "header", "nav", "advert", "sidebar", "form") if rng.random() < 0.5]
    body = [block(rng.choice(["h1", "h1", "h2"]), prose(2, 12), True)] if rng.random() < 0.85 else []
    for _ in range(rng.choice([1, 1, 2, 3, rng.randrange(4, 14), rng.randrange(4, 14)])):
        tag = rng.choice(["p"] * 12 + ["h2", "h3", "blockquote", "li", "pre", "td"])
        body.append(block(tag, prose(1, 9 if rng.random() < 0.3 else 120, 0.02) + rng.choice([".", ".", ""]), True))
        if rng.random() < 0.06:
            body.append(part(rng.choice(["advert", "form", "notice", "sidebar"])))
    if rng.random() < 0.2:
        body.append(part("comments"))
    out.append(wrapped(rng.choice(ARTICLES[0]), ARTICLES[1], "".join(body), rng.random() < 0.5))
    out += [part(k) for k in ("comments", "sidebar", "advert", "form", "nav", "footer", "notice") if rng.random() < 0.45]
    for _ in range(rng.choice([0, 0, 1, 2])):  # around everything on the page
        out[1:] = [f'<div class="{made_up()}">', *out[1:], "</div>"]
    return "<html><head>" + "".join(out) + "</body></html>", labels


@functools.cache
def trained_labeller() -> Labeller:
    """The labeller, fitted on generated pages; the same for every call."""
    rng = random.Random(11)
    pages, labels = [], []
    for _ in range(TRAINING_PAGES):
        page, wanted = training_page(rng)
        found = blocks(page)
        if len(found) == len(wanted):
            pages.append(vectors(found))
            labels.append(np.array(wanted, np.float32))
    model = Labeller()
    model.fit(pages, labels)
    return model


def extract(pages: list[str], model: Labeller) -> list[str]:
    """The article of each page, its blocks joined by line breaks."""
    found = [blocks(p) for p in pages]
    kept = model.label([vectors(b) for b in found])
    return ["\n".join(b.text for b, yes in zip(f, k, strict=True) if yes) for f, k in zip(found, kept, strict=True)]


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Columns: ``page_id``, ``url``, ``text`` (empty if the page has none, or is null) and ``n_chars``.
    One row for each input row; a block is a run of text between tags that break lines.
    """
    model = trained_labeller()
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    schema = pa.schema(
        [("page_id", to_arrow_type(rows.schema["page_id"].dataType)), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())]
    )

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = extract(part["html"].to_pylist(), model)
                ids, urls = part["page_id"].to_pylist(), part["url"].to_pylist()
                yield from batches(zip(ids, urls, texts, map(len, texts), strict=True), schema)

    return rows.mapInArrow(read, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")


def articles_report(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract_articles(table(spark, folder, "pages"))
