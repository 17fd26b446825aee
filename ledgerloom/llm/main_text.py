"""Extract the main text of web pages by labelling their blocks with a recurrent network.

A page is a sequence of text blocks, each with the path of tags, classes and ids above
it.  A bidirectional LSTM reads a vector per block, made of hashed path names, hashed words
and a few counts, and tells for each block whether it is main text; what stands
before and after a block thus counts as much as the block itself.  The network is
trained on page layouts that are composed here with known labels.
"""

from __future__ import annotations

import random
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup "
                   "time tt u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style title noscript template svg math iframe object canvas audio video".split())
NAMES, WORDS, NAME_SIZE, WORD_SIZE, COUNTS, HIDDEN = 1024, 1024, 12, 4, 4, 16
STRETCH = 1000  # blocks of a page that are labelled at once
HELD_ELEMENTS = 50_000  # elements of parsed pages held at once; a longer page is held alone


class _Blocks(HTMLParser):
    """Text blocks of a page in order: element above, text, characters within links.

    Elements are numbered as they open, and each knows its parent, so a path costs one step however deep it is.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parents, self.names = [0], [[]]  # element 0 is the page itself
        self.path: list[tuple[str, int]] = []
        self.places: dict[str, list[int]] = defaultdict(list)  # where in the path a tag is open; "" for all but inline tags
        self.parts: list[str] = []
        self.linked = self.unseen = 0
        self.blocks: list[tuple[int, str, int]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.path[-1][1] if self.path else 0, text, self.linked))
        self.parts, self.linked = [], 0

    def _last(self, *tags: str) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def _close(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Close the innermost ``tag`` and all in it, unless one of ``within`` was opened in it."""
        k = self._last(tag)
        while self._last(*within) < k < len(self.path):
            closed, _ = self.path.pop()
            self.places[closed].pop()
            if closed not in INLINE:
                self.places[""].pop()
            self.unseen -= closed in UNSEEN

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE and tag not in VOID:
            self.end_block()
            self._close("p", ("div", "td", "li", "section", "article", "body", "blockquote", "button"))
            if tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
                self._close(tag, ("ul", "ol", "table", "dl", "select"))
        if tag not in VOID:
            names = [tag]
            for key, value in attrs:
                if key in ("class", "id", "role") and value:
                    names += re.findall(r"[a-z]+", value.lower())
            self.places[tag].append(len(self.path))
            if tag not in INLINE:
                self.places[""].append(len(self.path))
            self.parents.append(self.path[-1][1] if self.path else 0)
            self.names.append([zlib.crc32(n.encode()) % NAMES for n in names])
            self.path.append((tag, len(self.names) - 1))
            self.unseen += tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._close(tag, ("",))
        else:
            self.end_block()
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.places["a"]:
                self.linked += len(data)


def _read(html: str | None) -> _Blocks:
    reader = _Blocks()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader


def page_blocks(html: str | None) -> list[tuple[int, str, int]]:
    return _read(html).blocks


class Page:
    """What the labeller reads of a page: its elements and, for each block, the element above, words and counts."""

    def __init__(self, read: _Blocks):
        self.parents, self.names = read.parents, read.names
        self.above = np.array([element for element, _, _ in read.blocks], np.int64)
        words = [array("h", [zlib.crc32(w.encode()) % WORDS for w in sorted(set(re.findall(r"\w+", text.lower())))]) for _, text, _ in read.blocks]
        self.ends = np.cumsum([0, *map(len, words)])
        self.words = np.frombuffer(b"".join(words), np.int16)
        self.counts = np.minimum(np.array([(np.log1p(len(t)) / 5, linked / len(t), len(w) / 50, t[-1] in ".!?:;\"'")
                                           for (_, t, linked), w in zip(read.blocks, words)], float).reshape(-1, COUNTS), 3)

    def __len__(self) -> int:
        return len(self.above)

    @cached_property
    def paths(self) -> list[list[int]]:
        """Names above each block, written out; only for short pages."""
        above: list[list[int]] = []
        for parent, names in zip(self.parents, self.names):
            above.append((above[parent] if above else []) + names)
        return [above[element] for element in self.above]


class BlockLabeller:
    """Embeddings, one LSTM per direction and a logistic output."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        size = NAME_SIZE + WORD_SIZE + COUNTS
        self.w = {"names": rng.normal(0, 0.3, (NAMES, NAME_SIZE)), "words": rng.normal(0, 0.1, (WORDS, WORD_SIZE)),
                  "out": rng.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
        for way in ("right", "left"):
            self.w[way] = rng.normal(0, 0.25, (size + HIDDEN + 1, 4 * HIDDEN))
            self.w[way][-1, HIDDEN : 2 * HIDDEN] = 1  # remember by default

    def path_vectors(self, page: Page) -> np.ndarray:
        """Scaled sum of the vectors of all names above each block, each element adding its own to its parent's."""
        total, count = np.zeros((len(page.names), NAME_SIZE)), np.zeros(len(page.names))
        for k, (parent, names) in enumerate(zip(page.parents, page.names)):
            total[k], count[k] = total[parent], count[parent] + len(names)
            for name in names:
                total[k] += self.w["names"][name]
        return total[page.above] / np.sqrt(np.maximum(count[page.above], 1))[:, None]

    def inputs(self, pages: list[Page], paths: list[np.ndarray], start: int = 0, steps: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of ``steps`` blocks from ``start`` on (block, page, value), padded at the end, and which are real."""
        longest = max(map(len, pages)) - start
        x = np.zeros((min(longest, steps or longest), len(pages), NAME_SIZE + WORD_SIZE + COUNTS))
        real = np.zeros(x.shape[:2], bool)
        for k, page in enumerate(pages):
            ends = page.ends[start : start + len(x) + 1]
            n = len(ends) - 1
            if n < 1:
                continue
            real[:n, k] = True
            x[:n, k, :NAME_SIZE] = paths[k][start : start + n]
            total = np.zeros((n, WORD_SIZE))
            np.add.at(total, np.repeat(np.arange(n), np.diff(ends)), self.w["words"][page.words[ends[0] : ends[-1]]])
            x[:n, k, NAME_SIZE : NAME_SIZE + WORD_SIZE] = total / np.sqrt(np.maximum(np.diff(ends), 1))[:, None]
            x[:n, k, NAME_SIZE + WORD_SIZE :] = page.counts[start : start + n]
        return x, real

    def _run(self, x: np.ndarray, real: np.ndarray, way: str, state: tuple | None = None, tape: list | None = None) -> tuple[np.ndarray, tuple]:
        """Outputs of one direction and its state at the end; what training needs goes to ``tape``."""
        steps, pages = x.shape[:2]
        h, c = state or (np.zeros((pages, HIDDEN)), np.zeros((pages, HIDDEN)))
        out = np.zeros((steps, pages, HIDDEN))
        for t in range(steps) if way == "right" else range(steps - 1, -1, -1):
            z = np.concatenate([x[t], h, np.ones((pages, 1))], axis=1)
            a = z @ self.w[way]
            gates = 1 / (1 + np.exp(-a[:, : 3 * HIDDEN]))
            i, f, o, g = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :], np.tanh(a[:, 3 * HIDDEN :])
            on = real[t][:, None]
            if tape is not None:
                tape.append((t, z, i, f, o, g, c, on))
            c = np.where(on, f * c + i * g, c)
            h = np.where(on, o * np.tanh(c), h)
            out[t] = h
        return out, (h, c)

    def main_blocks(self, pages: list[Page]) -> np.ndarray:
        """Whether each block (block, page) is main text.

        Both directions go through the pages in stretches and keep one number per block, so long pages need little memory.
        """
        paths = [self.path_vectors(page) for page in pages]
        score = np.full((max(map(len, pages)), len(pages)), self.w["bias"][0])
        stretch = lru_cache(1)(lambda start: self.inputs(pages, paths, start, STRETCH))
        starts = range(0, len(score), STRETCH)
        for part, (way, order) in enumerate((("right", starts), ("left", reversed(starts)))):
            state = None
            for start in order:
                out, state = self._run(*stretch(start), way, state)
                score[start : start + STRETCH] += out @ self.w["out"][part * HIDDEN : (part + 1) * HIDDEN]
        return score > 0

    def slopes(self, pages: list[Page], labels: list[list[int]]) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over all blocks, back through time."""
        x, real = self.inputs(pages, [self.path_vectors(page) for page in pages])
        tapes: tuple[list, list] = ([], [])
        both = np.concatenate([self._run(x, real, way, tape=tape)[0] for way, tape in zip(("right", "left"), tapes)], axis=2)
        p = 1 / (1 + np.exp(-(both @ self.w["out"] + self.w["bias"])))
        target = np.zeros(p.shape)
        for k, own in enumerate(labels):
            target[: len(own), k] = own
        error = np.where(real, p - target, 0) / real.sum()
        slope = {"out": np.einsum("tp,tph->h", error, both), "bias": np.array([error.sum()])}
        dx = np.zeros(x.shape)
        for part, (way, tape) in enumerate(zip(("right", "left"), tapes)):
            slope[way] = np.zeros(self.w[way].shape)
            dh = dc = np.zeros((x.shape[1], HIDDEN))
            for t, z, i, f, o, g, c, on in reversed(tape):
                dh = dh + error[t][:, None] * self.w["out"][part * HIDDEN : (part + 1) * HIDDEN]
                tanh = np.tanh(f * c + i * g)
                inner = dc + dh * o * (1 - tanh**2)
                da = np.where(on, np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), dh * tanh * o * (1 - o),
                                                  inner * i * (1 - g**2)], axis=1), 0)
                slope[way] += z.T @ da
                dz = da @ self.w[way].T
                dx[t] += dz[:, : x.shape[2]]
                dh, dc = np.where(on, dz[:, x.shape[2] : -1], dh), np.where(on, inner * f, dc)
        slope["names"], slope["words"] = np.zeros(self.w["names"].shape), np.zeros(self.w["words"].shape)
        for k, page in enumerate(pages):
            words = np.split(page.words, page.ends[1:-1])
            for column, lists, table in ((0, page.paths, "names"), (NAME_SIZE, words, "words")):
                for t, own in enumerate(lists):
                    if len(own):
                        np.add.at(slope[table], own, dx[t, k, column : column + slope[table].shape[1]] / np.sqrt(len(own)))
        return slope


# Class names by which sites mark what is not main text, and what such blocks say.
ASIDE_NAMES = ("ad ads advert banner promo sponsored sidebar widget related menu navbar breadcrumb cookie notice consent popup "
               "modal newsletter subscribe social share comments comment respond reply copyright login search masthead topbar "
               "toolbar pagination tags footer header nav").split()
MAIN_NAMES = "content main post entry story text article body prose".split()
PLAIN_NAMES = "row col wrap container inner box block grid item section page site clearfix".split()
ASIDE_WORDS = ("home about contact login subscribe cookies accept privacy terms share tweet follow menu search next previous "
               "sponsored advertisement reply comments posted copyright reserved newsletter read more").split()


def compose_page(rng: random.Random) -> tuple[str, list[int]]:
    """A page with random layout, and for each of its blocks whether it is main text."""
    labels: list[int] = []

    def text(low: int, high: int, main: bool) -> str:
        labels.append(int(main))
        words = ["".join(rng.choices("aeioutnrslhdcm", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
        if not main and rng.random() < 0.5:
            words[rng.randrange(len(words))] = rng.choice(ASIDE_WORDS)
        return " ".join(words).capitalize() + ("." if main or rng.random() < 0.6 else "")

    def aside() -> str:
        inner = rng.choice(("links", "text", "text", "form", "thread"))
        name = rng.choice(ASIDE_NAMES)
        tag = rng.choice(("div", "section", "ul", "p")) if rng.random() < 0.6 else rng.choice(("nav", "aside", "header", "footer"))
        named = f' {rng.choice(("class", "id"))}="{name}"' if tag in ("div", "section", "ul", "p") else ""
        if inner == "links":
            body = "<ul>" + "".join(f'<li><a href="/x">{text(1, 4, False)}</a></li>' for _ in range(rng.randint(2, 7))) + "</ul>"
        elif inner == "form":
            body = f"<form><label>{text(1, 4, False)}</label><input><button>{text(1, 2, False)}</button></form>"
        elif inner == "thread":
            named, tag = f' class="{rng.choice(("comments", "comment", "respond", "replies"))}"', "div"
            body = "".join(f"<p>{text(2, 40, False)}</p>" for _ in range(rng.randint(1, 5)))
        else:
            body = text(2, 30, False)
        return f"<{tag}{named}>{body}</{tag}>"

    def article() -> str:
        body = f"<h1>{text(2, 12, True)}</h1>" if rng.random() < 0.8 else ""
        for _ in range(rng.randint(1, 9)):
            kind = rng.random()
            if kind < 0.75:
                body += f"<p>{text(1, 90, True)}" + ("</p>" if rng.random() < 0.8 else "<br>")
            elif kind < 0.85:
                body += f"<h{rng.randint(2, 4)}>{text(1, 8, True)}</h2>"
            elif kind < 0.93:
                body += "<ul>" + "".join(f"<li>{text(1, 20, True)}</li>" for _ in range(rng.randint(1, 5))) + "</ul>"
            elif kind < 0.97:
                body += f"<blockquote>{text(3, 40, True)}</blockquote>"
            else:
                body += aside()
        tag = rng.choice(("article", "article", "main", "div", "section"))
        return f'<{tag} class="{rng.choice(MAIN_NAMES)}">{body}</{tag}>' if tag != "article" or rng.random() < 0.3 else f"<{tag}>{body}</{tag}>"

    page = "".join(aside() for _ in range(rng.randint(0, 4))) + article() + "".join(aside() for _ in range(rng.randint(0, 4)))
    if rng.random() < 0.5:
        page = f'<div class="{rng.choice(PLAIN_NAMES)}">{page}</div>'
    return f"<html><head><title>x</title></head><body>{page}</body></html>", labels


@cache
def train_labeller(pages: int = 1500, rounds: int = 4, seed: int = 3) -> BlockLabeller:
    """Fit a labeller on ``pages`` composed pages."""
    rng, model = random.Random(seed), BlockLabeller(seed)
    known = []
    for _ in range(pages):
        html, labels = compose_page(rng)
        page = Page(_read(html))
        if len(page) == len(labels):
            known.append((page, labels))
    first, second, step = {k: 0.0 for k in model.w}, {k: 0.0 for k in model.w}, 0
    for _ in range(rounds):
        rng.shuffle(known)
        for k in range(0, len(known), 25):
            step += 1
            batch = known[k : k + 25]
            for name, slope in model.slopes([b[0] for b in batch], [b[1] for b in batch]).items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope**2
                model.w[name] -= 0.02 * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
    return model


def _alike(lengths: list[int], most: int = 50) -> Iterator[list[int]]:
    """Groups of pages with similar numbers of blocks; long pages stay in small groups, empty ones are left out."""
    some: list[int] = []
    for k in sorted((k for k, n in enumerate(lengths) if n), key=lengths.__getitem__):
        if some and (len(some) == most or (len(some) + 1) * lengths[k] > HELD_ELEMENTS):
            yield some
            some = []
        some.append(k)
    if some:
        yield some


def main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", labeller: BlockLabeller | None = None) -> DataFrame:
    """Main text of every page: ``page_id, text, n_blocks``.

    White space within a block becomes one space, character references are decoded and main
    blocks are joined by line breaks in page order.  Null and empty pages, and pages
    without main text, give an empty text.  Null ids and repeated rows are kept; ids of any type, also a
    struct of several columns, are handed through.
    """
    model = labeller or train_labeller()

    def texts(read: list[_Blocks]) -> list[str]:
        out = [""] * len(read)
        for some in _alike([len(page.blocks) for page in read]):
            main = model.main_blocks([Page(read[k]) for k in some])
            for column, k in enumerate(some):
                out[k] = "\n".join(block[1] for block, keep in zip(read[k].blocks, main[:, column]) if keep)
        return out

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read: list[_Blocks] = []
            held = 0
            for k, html in enumerate(batch.column("html"), 1):
                read.append(_read(html.as_py()))
                held += len(read[-1].names)
                if k == len(batch) or held > HELD_ELEMENTS:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("page_id").slice(k - len(read), len(read)), pa.array(texts(read), pa.string()),
                         pa.array([len(page.blocks) for page in read], pa.int64())], ["page_id", "text", "n_blocks"])
                    read, held = [], 0

    html = pages.select(F.col(id_col).alias("page_id"), F.col(html_col).alias("html"))
    return html.mapInArrow(extract, StructType([
        html.schema["page_id"], StructField("text", StringType()), StructField("n_blocks", LongType())]))
