"""Main text of web pages: a recurrent network reads a page's blocks in both directions and labels each one.

Every block is described by the tags and class names around it, its words and
its shape.  A bidirectional LSTM in numpy passes what it has read on to the
next block, so that a block is judged within its whole page.  The network is
trained on made-up pages with known labels, composed of common layouts.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .html_blocks import Block, page_blocks
from .text_arrays import Memo

PATH_SIZE, WORD_SIZE, SHAPE_SIZE = 256, 64, 5
INPUTS = PATH_SIZE + WORD_SIZE + SHAPE_SIZE
HIDDEN = 12
#: Blocks, padding included, that the network reads at once.
BATCH_BLOCKS = 20_000

_WORD = re.compile(r"[^\W\d_]+")
#: Characters that end a sentence or quotation.
_STOPS = frozenset(".!?:;\"'»”…。")


_word_place = Memo(lambda word: zlib.crc32(word.encode("utf-8", "replace")) % WORD_SIZE)
_path_places = Memo(lambda path: [zlib.crc32(label.encode("utf-8", "replace")) % PATH_SIZE for label in path], memory=4 << 20)


def block_inputs(blocks: list[Block]) -> np.ndarray:
    """One row of numbers for each block of a page."""
    n = len(blocks)
    inputs = np.zeros((n, INPUTS), np.float32)
    paths = [_path_places[block.path] for block in blocks]
    inputs[np.repeat(np.arange(n), list(map(len, paths))), [place for path in paths for place in path]] = 1
    words = [_WORD.findall(block.text.lower()) for block in blocks]
    counts = np.array(list(map(len, words)), int)
    places = np.array([_word_place[word] for some in words for word in some], int)
    found = np.bincount(np.repeat(np.arange(n) * WORD_SIZE, counts) + places, minlength=n * WORD_SIZE)
    inputs[:, PATH_SIZE:-SHAPE_SIZE] = found.reshape(n, WORD_SIZE) / np.maximum(counts, 1)[:, None]
    inputs[:, -SHAPE_SIZE:] = [
        (math.log1p(len(block.text)) / 8, block.linked, block.text[-1] in _STOPS, i / n, i == 0) for i, block in enumerate(blocks)
    ] or np.zeros((0, SHAPE_SIZE))
    return inputs


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, time first, and which of the places hold a block."""
    longest = max(map(len, pages))
    x, there = np.zeros((longest, len(pages), INPUTS), np.float32), np.zeros((longest, len(pages), 1), np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i], there[: len(page), i] = page, 1
    return x, there


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Lstm:
    """One direction.  ``w``: inputs, state and one, to the gates in, forget, out and the candidate."""

    def __init__(self, w: np.ndarray, backward: bool):
        self.w, self.backward = w, backward

    def _times(self, n: int) -> range:
        return range(n - 1, -1, -1) if self.backward else range(n)

    def forward(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        self.x, self.there = x, there
        n, pages, _ = x.shape
        drive = x.reshape(-1, INPUTS) @ self.w[:INPUTS] + self.w[-1]
        drive, state = drive.reshape(n, pages, -1), self.w[INPUTS:-1]
        h = c = np.zeros((pages, HIDDEN), np.float32)
        self.steps, out = {}, np.zeros((n, pages, HIDDEN), np.float32)
        for t in self._times(n):
            gates = drive[t] + h @ state
            i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN :])
            new = (f * c + i * g) * there[t]
            self.steps[t] = i, f, o, g, c, h, squashed = i, f, o, g, c, h, np.tanh(new)
            c, h = new, o * squashed * there[t]
            out[t] = h
        return out

    def gradient(self, out: np.ndarray) -> np.ndarray:
        """Gradient of ``w``, given that of the outputs."""
        n, pages, _ = out.shape
        dh = dc = np.zeros((pages, HIDDEN), np.float32)
        dgates, states = np.zeros((n, pages, 4 * HIDDEN), np.float32), np.zeros((n, pages, HIDDEN), np.float32)
        for t in reversed(self._times(n)):
            i, f, o, g, c, states[t], squashed = self.steps[t]
            dh = (dh + out[t]) * self.there[t]
            dc = (dc + dh * o * (1 - squashed**2)) * self.there[t]
            dgates[t] = np.hstack([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)])
            dh, dc = dgates[t] @ self.w[INPUTS:-1].T, dc * f
        flat = dgates.reshape(-1, 4 * HIDDEN)
        return np.vstack([self.x.reshape(-1, INPUTS).T @ flat, states.reshape(-1, HIDDEN).T @ flat, flat.sum(0)])


class BlockLabeller:
    """Scores every block of a page above zero if it belongs to the main text."""

    def __init__(self, weights: list[np.ndarray]):
        self.weights = weights
        self.readers = [Lstm(weights[0], False), Lstm(weights[1], True)]

    @classmethod
    def untrained(cls, seed: int) -> BlockLabeller:
        draw = np.random.default_rng(seed)
        gates = [draw.normal(0, 0.1, (INPUTS + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        for w in gates:
            w[-1, HIDDEN : 2 * HIDDEN] = 1  # remember at first
        return cls([*gates, draw.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)])

    def scores(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        self.read = np.concatenate([reader.forward(x, there) for reader in self.readers], axis=2)
        return self.read @ self.weights[2][:-1] + self.weights[2][-1]

    def gradients(self, x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        error = (_sigmoid(self.scores(x, there)) - labels) * there[..., 0] / there.sum()
        top = np.append(np.tensordot(error, self.read, 2), error.sum())
        below = error[..., None] * self.weights[2][:-1]
        return [self.readers[0].gradient(below[..., :HIDDEN]), self.readers[1].gradient(below[..., HIDDEN:]), top]

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text.  Pages of like length are read together."""
        labels: list = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            n = max(1, BATCH_BLOCKS // len(pages[order[-1]]))
            some, order = order[-n:], order[:-n]
            scores = self.scores(*_padded([pages[i] for i in some]))
            for column, i in enumerate(some):
                labels[i] = scores[: len(pages[i]), column] > 0
        return labels


#: Words that class names and texts of each kind of page furniture tend to have, and the elements that hold it.
FURNITURE = {
    "notice": ("cookie consent notice alert banner popup gdpr message", "div section aside dialog p", "accept cookies privacy settings agree"),
    "menu": ("nav menu navbar navigation breadcrumb topbar links", "nav ul div header", "home news about contact login menu search"),
    "header": ("header masthead site top logo branding", "header div", "welcome official site daily"),
    "advert": ("ad ads advert advertisement sponsor sponsored promo", "div aside section p", "advertisement sponsored offer buy now"),
    "sidebar": ("sidebar side widget related recommended popular trending", "aside div section", "related popular latest more read"),
    "comments": ("comments comment discussion respond replies reader thread", "section div ol", "reply says comment posted ago"),
    "form": ("form newsletter signup subscribe search login", "form div section", "email subscribe name submit password"),
    "share": ("share social tools buttons meta tags", "div ul p", "share tweet print follow"),
    "footer": ("footer bottom legal copyright colophon", "footer div", "copyright rights reserved terms imprint ©"),
}
CONTENT = ("article content main post entry story body text page", "article main div section")


class _PageMaker:
    """Composes pages of invented text whose main text is known."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.syllables = ["".join(self.draw.choice(s) for s in ("bcdfglmnprstvwz", "aeiouéäó", "nrstl ")).strip() for _ in range(200)]

    def prose(self, words: int) -> str:
        said = ["".join(self.draw.choices(self.syllables, k=self.draw.randint(1, 4))) for _ in range(words)]
        return " ".join(said).capitalize() + self.draw.choice([".", ".", ".", "!", "?", ""])

    def inside(self, tags: str, names: str, named: float, parts: list[str]) -> str:
        tag, names = self.draw.choice(tags.split()), self.draw.sample(names.split(), self.draw.randint(1, 2))
        mark = f' {self.draw.choice(["class", "class", "id"])}="{self.draw.choice("- _").join(names)}"' if self.draw.random() < named else ""
        return f"<{tag}{mark}>{''.join(parts)}</{tag}>"

    def furniture(self, kind: str) -> tuple[str, list[bool]]:
        names, tags, words = FURNITURE[kind]
        tag = self.draw.choice(["li", "p", "div", "p", "h3"])
        parts = []
        for _ in range(self.draw.choice([1, 1, 2, 3, 6])):
            short = " ".join(self.draw.sample(words.split(), 2)) if self.draw.random() < 0.4 else self.prose(self.draw.randint(1, 4))
            text = self.prose(self.draw.randint(5, 60)) if self.draw.random() < 0.4 else short
            link = self.draw.random() < (0.8 if kind in ("menu", "sidebar", "share") else 0.2)
            parts.append(f'<{tag}>{f"<a href=x>{text}</a>" if link else text}</{tag}>')
        if len(parts) == 1 and self.draw.random() < 0.5:
            parts = [re.sub(r"^<\w+>|</\w+>$", "", parts[0])]
        plain = self.draw.choice(tags.split()[:1]) if self.draw.random() < 0.3 and kind in ("menu", "header", "footer", "sidebar", "form") else ""
        return self.inside(plain or tags, names, 0.4 if plain else 1.0, parts), [False] * len(parts)

    def page(self) -> tuple[str, list[bool]]:
        """A page and, for each of its blocks, whether it is main text."""
        pick = lambda kinds, chance: [self.furniture(kind) for kind in kinds.split() if self.draw.random() < chance]
        body = [(f"<h1>{self.prose(self.draw.randint(3, 12))}</h1>", [True])] if self.draw.random() < 0.8 else []
        for _ in range(self.draw.choice([1, 2, 3, 5, 8, 15])):
            tag = self.draw.choices(["p", "h2", "li", "blockquote", "div", "pre"], [30, 2, 2, 1, 2, 1])[0]
            words = self.draw.randint(2, 8) if tag == "h2" else self.draw.choice([1, 3, 10, 30, 80])
            body.append((f"<{tag}>{self.prose(words)}</{tag}>", [True]))
            if self.draw.random() < 0.06:
                body += pick("advert share sidebar form notice", 0.3)
        if self.draw.random() < 0.2:
            body += pick("comments share", 0.5)
        main = self.inside(CONTENT[1], CONTENT[0], 0.6, [text for text, _ in body]), [x for _, labels in body for x in labels]
        before, after = pick("notice header menu advert", 0.5), pick("share comments sidebar form advert footer", 0.45)
        if self.draw.random() < 0.2:
            before += pick("sidebar", 1)
        parts = [(f"<html><head><title>{self.prose(5)}</title></head><body>", [False]), *before, main, *after, ("</body></html>", [])]
        return "".join(text for text, _ in parts), [x for _, labels in parts for x in labels]


def made_pages(n: int, seed: int) -> list[tuple[str, list[bool]]]:
    """Invented pages with the label of each block."""
    maker = _PageMaker(seed)
    return [maker.page() for _ in range(n)]


@lru_cache(maxsize=1)
def train(pages: int = 2000, epochs: int = 10, batch: int = 50, rate: float = 0.01, seed: int = 7) -> BlockLabeller:
    """Fit the network to made-up pages; the same arguments give the same network."""
    examples = []
    for page, labels in made_pages(pages, seed):
        x = block_inputs(page_blocks(page))
        examples.append((x, np.array(labels, np.float32)))
    model, order = BlockLabeller.untrained(seed), np.random.default_rng(seed)
    means, squares, step = [0.0] * 3, [0.0] * 3, 0
    examples.sort(key=lambda example: len(example[0]))
    batches = [examples[i : i + batch] for i in range(0, len(examples), batch)]
    for epoch in range(epochs):
        for k in order.permutation(len(batches)):
            x, there = _padded([x for x, _ in batches[k]])
            labels = np.zeros(there.shape[:2], np.float32)
            for i, (_, known) in enumerate(batches[k]):
                labels[: len(known), i] = known
            step += 1
            for i, slope in enumerate(model.gradients(x, there, labels)):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.99 * squares[i] + 0.01 * slope**2
                scale = rate * (1 - epoch / epochs) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                model.weights[i] -= (scale * means[i] / (np.sqrt(squares[i]) + 1e-8)).astype(np.float32)
    return model


def main_text(html: Column, model: BlockLabeller) -> Column:
    """The main text of each page, one line for each block; empty for null and for pages without any."""
    weights = model.weights

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        labeller, texts = BlockLabeller(weights), []
        for start in range(0, len(pages), 500):
            blocks = [page_blocks(page or "") for page in pages.slice(start, 500).to_pylist()]
            labels = labeller.label([block_inputs(page) for page in blocks])
            texts += ["\n".join(block.text for block, good in zip(page, keep) if good) for page, keep in zip(blocks, labels)]
        return pa.array(texts, pa.string())

    return extract(html)


def extract_pages(
    pages: DataFrame, model: BlockLabeller, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row for each row of ``pages``: id, URL, main text and its number of characters."""
    texts = pages.select(F.col(id_col), F.col(url_col), main_text(F.col(html_col), model).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
