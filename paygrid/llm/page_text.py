"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that belongs to the article or not.
Its own evidence (tag, words of its class and id, length, punctuation and links
of its text) and the label of the element around it decide together: messages
are passed up and down the element tree (sum-product), which gives each node's
exact marginal probability.  Evidence weights and parent-child potentials are
trained on labelled pages by maximum likelihood.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paygrid.llm.learning import Adam
from paygrid.llm.training_pages import labelled_pages

# Elements that flow inside a block of text.
INLINE = frozenset((
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mover mroot mrow ms msqrt mstyle msub msubsup msup mtext munder semantics").split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never shown as running text.
HIDDEN = frozenset((
    "script style noscript template title textarea select button svg annotation iframe object canvas audio video head"
).split())
RAW = frozenset("script style textarea title".split())
# Elements that a head may hold; any other, or text, ends a head left open.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# Elements that an opening tag of the same kind, or of a block for p, closes.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?/][^>]*+>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[a-z]+")


def _close_head(stack: list[tuple[str, int]]) -> tuple[int, int]:
    """Close an open head; returns how many hidden elements and links end with it."""
    place = next((i for i, (name, _) in enumerate(stack) if name == "head"), len(stack))
    closed = [name for name, _ in stack[place:]]
    del stack[place:]
    return sum(name in HIDDEN for name in closed), closed.count("a")


class Page:
    """The block elements of a page and the runs of text inside them."""

    def __init__(self, source: str):
        self.parents, self.tags, self.names, self.labels, self.depths = [-1], ["page"], [()], [0], [0]
        self.runs: list[tuple[int, list[str]]] = []
        self.links = [0]
        self._parse(source)

    def _parse(self, source: str) -> None:
        stack: list[tuple[str, int]] = [("page", 0)]  # open elements and their nodes
        hidden, in_link, at, fresh = 0, 0, 0, True
        # No tag ends after the last ">", and a comment begun there hides the rest.
        # Looking no further keeps a page of unended tags from being searched anew for each.
        last = source.rfind(">") + 1
        length = source.find("<!--", last) if "<!--" in source[last:] else len(source)
        while at < length:
            tag = _TAG.search(source, at, last)
            text = source[at: tag.start() if tag else length]
            if hidden and stack[-1][0] == "head" and text.strip():
                hidden -= _close_head(stack)[0]
            if text and not hidden:
                node = stack[-1][1]
                if fresh or self.runs[-1][0] != node:
                    self.runs.append((node, []))
                    fresh = False
                self.runs[-1][1].append(text)
                if in_link:
                    self.links[node] += len(text)
            if not tag:
                break
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                break
            at = tag.end()
            name = (tag[2] or "").lower()
            if not name:
                continue
            if tag[1]:
                place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if place:
                    for closed, _ in stack[place:]:
                        hidden -= closed in HIDDEN
                        in_link -= closed == "a"
                    del stack[place:]
                    fresh |= name not in INLINE
                continue
            if hidden and (name == "body" or stack[-1][0] == "head" and name not in IN_HEAD):
                ended, links = _close_head(stack)
                hidden, in_link = hidden - ended, in_link - links
            if name in VOID:
                fresh |= name not in INLINE
                continue
            if name not in INLINE and not hidden:
                closes = SIBLINGS.get(name, ()) or ({"p"} if name not in HIDDEN else ())
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in closes:
                        in_link -= sum(1 for closed, _ in stack[i:] if closed == "a")
                        del stack[i:]
                        break
                    if stack[i][0] not in INLINE and stack[i][0] != "p":
                        break
                fresh = True
            node = stack[-1][1]
            if name not in INLINE and name not in HIDDEN and not hidden:
                node = self._add(name, tag[3], node)
            stack.append((name, node))
            hidden += name in HIDDEN
            in_link += name == "a"
            if name in RAW:
                end = re.compile(rf"</{name}\b", re.I).search(source, at)
                at = end.start() if end else length

    def _add(self, tag: str, attributes: str, parent: int) -> int:
        names, label = [], self.labels[parent]
        for kind, *values in _NAMES.findall(attributes) if "=" in attributes else ():
            value = "".join(values)
            if kind.lower() == "data-main":
                label = int(value == "1")
            else:
                names += _PARTS.findall(value.lower())
        self.parents.append(parent)
        self.tags.append(tag)
        self.names.append(tuple(names))
        self.labels.append(label)
        self.depths.append(self.depths[parent] + 1)
        self.links.append(0)
        return len(self.tags) - 1

    def texts(self) -> list[tuple[int, str]]:
        """Node and readable text of every run that has any."""
        found = ((node, " ".join(html.unescape("".join(parts)).split())) for node, parts in self.runs)
        return [(node, text) for node, text in found if text]

    def evidence(self, texts: list[tuple[int, str]]) -> list[list[str]]:
        """Observed features of every node."""
        size, stops = [0] * len(self.tags), [0] * len(self.tags)
        for node, text in texts:
            size[node] += len(text)
            stops[node] += text.count(". ") + text.count(", ") + text.endswith((".", "!", "?"))
        out = []
        for i, tag in enumerate(self.tags):
            linked = self.links[i] / size[i] if size[i] else 0.0
            out.append(["any", f"tag {tag}", *{f"name {n}" for n in self.names[i]},
                        f"size {size[i].bit_length() // 2}", f"stops {min(stops[i], 4)}",
                        f"links {int(4 * min(linked, 1.0))}"])
        return out


class Forest:
    """The element trees of many pages, ordered for passing messages."""

    def __init__(self, pages: list[Page]):
        sizes = np.array([len(page.tags) for page in pages])
        self.offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        own = [np.array(page.parents) for page in pages]
        self.parents = np.concatenate([np.where(p >= 0, p + o, -1) for p, o in zip(own, self.offsets)])
        depths = np.concatenate([np.array(page.depths) for page in pages])
        order = np.argsort(depths, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)[1:]
        # What an element may hold depends on whether it wraps the whole page.
        wraps = [tag in ("page", "html", "body") for page in pages for tag in page.tags]
        self.group = np.array(wraps, dtype=np.int64)[self.parents]

    def marginals(self, unary: np.ndarray, pairwise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact P(label) of every node and P(parent's label, label) of every edge."""
        below, up = unary.copy(), np.zeros_like(unary)
        for level in reversed(self.levels):
            joint = pairwise[self.group[level]] + below[level][:, None, :]
            up[level] = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
            for label in (0, 1):
                below[:, label] += np.bincount(self.parents[level], up[level, label], minlength=len(unary))
        total, edges = below.copy(), np.zeros((len(unary), 2, 2))
        for level in self.levels:
            above = total[self.parents[level]] - up[level]
            joint = pairwise[self.group[level]] + above[:, :, None]
            total[level] = below[level] + np.logaddexp(joint[:, 0, :], joint[:, 1, :])
            joint += below[level][:, None, :]
            joint -= joint.max(axis=(1, 2), keepdims=True)
            joint = np.exp(joint)
            edges[level] = joint / joint.sum(axis=(1, 2), keepdims=True)
        total -= np.logaddexp(total[:, 0], total[:, 1])[:, None]
        return np.exp(total), edges


@dataclass
class PageModel:
    """Weight of each feature for the article, and parent-child potentials."""

    weights: dict[str, float]
    pairwise: np.ndarray

    def main_texts(self, pages: list[Page]) -> list[str]:
        """Main text of each page: its article blocks, joined by spaces."""
        texts = [page.texts() for page in pages]
        forest, get = Forest(pages), self.weights.get
        unary = np.zeros((len(forest.parents), 2))
        unary[:, 1] = [sum([get(f, 0.0) for f in node])
                       for page, own in zip(pages, texts) for node in page.evidence(own)]
        main = forest.marginals(unary, self.pairwise)[0][:, 1] >= 0.5
        return [" ".join(text for node, text in own if main[offset + node])
                for own, offset in zip(texts, forest.offsets)]


def train_page_model(labelled: list[str], steps: int = 200) -> PageModel:
    """Maximum-likelihood training on pages whose elements carry labels."""
    pages = [Page(source) for source in labelled]
    forest = Forest(pages)
    observed = [node for page in pages for node in page.evidence(page.texts())]
    names = sorted({feature for node in observed for feature in node})
    index = {name: i for i, name in enumerate(names)}
    owner = np.repeat(np.arange(len(observed)), [len(node) for node in observed])
    feature = np.array([index[f] for node in observed for f in node])
    labels = np.concatenate([np.array(page.labels) for page in pages])
    children = np.flatnonzero(forest.parents >= 0)
    truth = np.zeros((2, 2, 2))
    np.add.at(truth, (forest.group[children], labels[forest.parents[children]], labels[children]), 1)
    weights, pairwise = np.zeros(len(names)), np.zeros((2, 2, 2))
    for_weights, for_pairs = Adam(0.1), Adam(0.1)
    for _ in range(steps):
        unary = np.zeros((len(observed), 2))
        unary[:, 1] = np.bincount(owner, weights[feature], minlength=len(observed))
        nodes, edges = forest.marginals(unary, pairwise)
        error = nodes[:, 1] - labels
        expected = np.stack([edges[children][forest.group[children] == g].sum(axis=0) for g in (0, 1)])
        weights -= for_weights.step(np.bincount(feature, error[owner], minlength=len(names)) + 0.3 * weights)
        pairwise -= for_pairs.step(expected - truth + 0.3 * pairwise)
    return PageModel(dict(zip(names, weights.tolist())), pairwise)


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Main text of every page, from its whole source.

    ``pages`` needs page_id, url and html; other columns are ignored.  A null or
    empty page has an empty text.  Without a model, one is trained on the
    labelled pages of this package.  Returns page_id, url, text and n_chars,
    one row per input row.
    """
    model = model or train_page_model(labelled_pages(400))
    kinds = [pages.schema[name].dataType.simpleString() for name in ("page_id", "url")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.slice(first, 200)
                texts = model.main_texts([Page(source or "") for source in part.column(2).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()),
                     pa.array([len(text) for text in texts], pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars bigint")
