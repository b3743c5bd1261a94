"""SentencePiece encoding with sampled segmentations, and decoding.

A text's lattice holds every way to write it in pieces of the vocabulary.  Paths are
weighted by their pieces' ranks.  Where no piece holds two neighbouring characters, all
paths are cut, so the lattice is a chain of short ones that are kept for each distinct
word.  Backward sums give every edge its share of all paths that reach its start.

Gumbel top-k search draws distinct paths: every region of the lattice has a
perturbed value, the largest that any of its paths gets, and the search always opens the
best region, emits its best path, and splits the rest into regions that leave this path
at one place each.  So paths come in the order of their perturbed values, which is
sampling without replacement.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Share of the log weights that counts; less gives more varied segmentations.
SHARPNESS = 0.5
#: Edges of the words that a lattice keeps, about; then it starts anew.
KEPT_EDGES = 4_000_000
#: Characters whose words are looked up or added together, about.
AT_ONCE = 1 << 19

_STEP = np.uint64(0x9E3779B97F4A7C15)


class Edges(NamedTuple):
    """The kept words' edges, in the order of the nodes where they start."""

    first: np.ndarray  #: each node's first edge, and the end of the last node's
    source: np.ndarray
    target: np.ndarray  #: -1 at the end of a word
    piece: np.ndarray
    log_share: np.ndarray
    others: np.ndarray  #: what the node's other edges share
    upto: np.ndarray  #: the node's shares up to this edge


class Region(NamedTuple):
    """The paths that follow ``path`` up to an edge and leave it there, by none of the edges ``taken``."""

    value: float  #: the negative perturbed value of its best path
    number: int  #: tells equal values apart
    path: np.ndarray
    words: np.ndarray  #: the number of the word that each edge of the path belongs to
    place: int
    before: float  #: log probability of the path up to that edge
    taken: tuple[int, ...]


def scrambled(x: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit numbers from any distinct ones."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, both excluded, from 64-bit states."""
    return ((scrambled(x) >> np.uint64(12)) + 0.5) * 2.0 ** -52


def numbered(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on within each group of the given sizes."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class PieceLattice:
    """All segmentations of texts into the pieces of a model with byte fallback."""

    def __init__(self, path: str, sharpness: float = SHARPNESS):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        self.pieces = {self.model.id_to_piece(i): i for i in range(size)
                       if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))}
        self.bytes = np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        rank = np.clip([-self.model.get_score(i) for i in range(size)], 0, size)
        self.weight = sharpness * -np.log((rank + 1) * np.log(size))
        # other characters are spelt in bytes and stand alone, as character 0
        number = {c: i for i, c in enumerate(sorted(p for p in self.pieces if len(p) == 1), 1)}
        self.number = np.zeros(0x110000, dtype=np.int32)
        self.number[[ord(c) for c in number]] = list(number.values())
        self.joined = np.zeros((len(number) + 1, len(number) + 1), dtype=bool)
        # the beginnings of pieces, each with a number; every one but the empty one is another and a character
        beginnings, longer, self.longest = {"": 0}, {}, 0
        for piece in self.pieces:
            if all(c in number for c in piece):
                self.longest = max(self.longest, len(piece))
                for a, b in zip(piece, piece[1:]):
                    self.joined[number[a], number[b]] = True
                for end, c in enumerate(piece):
                    to = beginnings.setdefault(piece[:end + 1], len(beginnings))
                    longer[beginnings[piece[:end]] * len(self.joined) + number[c]] = to
        self.keys = np.array(sorted(longer))
        self.longer = np.array([longer[k] for k in self.keys.tolist()])
        self.piece_of = np.array([self.pieces.get(b, -1) for b in beginnings])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.kept = Edges(array("q", [0]), *map(array, "iiiddd"))

    def keep(self, nodes: int, source: np.ndarray, target: np.ndarray, piece: np.ndarray, log_share: np.ndarray) -> None:
        """Adds ``nodes`` nodes, numbered from 0 here, and their edges in the order of ``source``."""
        root, begin = len(self.kept.first) - 1, len(self.kept.piece)
        counts = np.bincount(source, minlength=nodes)
        ends = np.cumsum(counts)
        share = np.exp(log_share)
        # at most one edge of a node has over half; what the others share is summed, as 1 - share could round to 0
        most = share > 0.5
        others = np.where(most, np.add.reduceat(np.where(most, 0, share), ends - counts)[source], 1 - share)
        upto = np.cumsum(share)
        upto -= (upto - share)[ends - counts][source]
        upto[ends - 1] = 1
        for kept, new in zip(self.kept, (ends + begin, source + root, np.where(target < 0, -1, target + root), piece,
                                         log_share, others, upto)):
            kept.frombytes(new.astype(kept.typecode).tobytes())

    def add(self, words: list[str]) -> None:
        """Keeps the lattices of words that are not known yet.

        Nodes are numbered by their distance from the end of their word, so the sums over
        all paths from a node on are made for all words together, one distance at a time.
        """
        root = len(self.kept.first) - 1
        sizes = np.array([len(w) for w in words])
        chars = self.number[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)]
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(chars))
        at = np.argsort(left, kind="stable")
        node = np.empty(len(at), dtype=np.int64)
        node[at] = np.arange(len(at))
        self.known.update(zip(words, (root + node[np.cumsum(sizes) - sizes]).tolist()))
        beginning, found = np.zeros(len(at), dtype=np.int64), []
        for size in range(1, self.longest + 1):
            on = left[at] >= size
            at, key = at[on], beginning[on] * len(self.joined)
            key += chars[at + size - 1]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[place] == key
            at, beginning = at[on], self.longer[place[on]]
            whole = np.flatnonzero(self.piece_of[beginning] >= 0)
            start = at[whole]
            end = np.where(left[start] == size, -1, node[np.minimum(start + size, len(node) - 1)])
            found.append((node[start], end, self.piece_of[beginning[whole]]))
        # long pieces first, as they are mostly the likeliest
        source, target, piece = (np.concatenate(x) for x in zip(*found[::-1]))
        order = np.argsort(source, kind="stable")
        source, target, piece = source[order], target[order], piece[order]
        first = np.searchsorted(source, np.arange(len(node) + 1))
        value, total = self.weight[piece], np.zeros(len(node) + 1)  # the last is the end of a word
        a = 0
        for b in np.cumsum(np.bincount(left)[1:]).tolist():
            begin, end = first[a], first[b]
            value[begin:end] += total[target[begin:end]]
            total[a:b] = np.logaddexp.reduceat(value[begin:end], first[a:b] - begin)
            a = b
        self.keep(len(node), source, target, piece, value - total[source])

    def add_unknown(self, chars: list[str]) -> None:
        """Keeps characters that no piece holds, each as a chain of its bytes."""
        coded = [c.encode() for c in chars]
        ends = np.cumsum([len(c) for c in coded])
        root, nodes = len(self.kept.first) - 1, np.arange(ends[-1])
        self.known.update(zip(chars, (root + np.append(0, ends[:-1])).tolist()))
        target = nodes + 1
        target[ends - 1] = -1
        self.keep(len(nodes), nodes, target, self.bytes[np.frombuffer(b"".join(coded), dtype=np.uint8)],
                  np.zeros(len(nodes)))

    def roots(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The first node of each word of all texts, and each text's number of words."""
        if len(self.kept.piece) > KEPT_EDGES:
            self.forget()
        spelt = self.model.normalize(texts)
        sizes = np.array([len(t) for t in spelt])
        text = "".join(spelt)
        chars = self.number[np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)]
        first = np.ones(len(chars) + 1, dtype=bool)
        first[1:-1] = ~self.joined[chars[:-1], chars[1:]]
        first[np.cumsum(sizes)] = True
        cuts = np.flatnonzero(first).tolist()
        words = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        new: tuple[list[str], list[str]] = [], []
        size = 0
        for word in dict.fromkeys(words):
            if word not in self.known:
                new[len(word) == 1 and not self.number[ord(word)]].append(word)
                size += len(word)
                if size > AT_ONCE and new[0]:
                    self.add(new[0])
                    new[0].clear()
                    size = 0
        if new[0]:
            self.add(new[0])
        if new[1]:
            self.add_unknown(new[1])
        counts = np.diff(np.searchsorted(cuts, np.append(0, np.cumsum(sizes))))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)), counts

    @staticmethod
    def draw(edges: Edges, nodes: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A path from each node to the end of its word, by weight; nodes of -1 are at the end.

        Returns the paths' edges, one path after the other, and their lengths.  ``states``
        are the random states of the nodes.
        """
        steps, words = [], np.flatnonzero(nodes >= 0)
        length, nodes, states = np.zeros(len(nodes), dtype=np.int64), nodes[words], states[words]
        while len(words):
            states = states + _STEP
            chosen, at = edges.first[nodes], uniform(states)
            later = np.flatnonzero(at >= edges.upto[chosen])
            while len(later):
                chosen[later] += 1
                later = later[at[later] >= edges.upto[chosen[later]]]
            steps.append((words, chosen))
            length[words] += 1
            nodes = edges.target[chosen]
            on = np.flatnonzero(nodes >= 0)
            words, nodes, states = words[on], nodes[on], states[on]
        begin = np.cumsum(length) - length
        path = np.empty(length.sum(), dtype=np.int64)
        for nth, (words, chosen) in enumerate(steps):
            path[begin[words] + nth] = chosen
        return path, length

    def top_k(self, texts: list[str], seeds: np.ndarray, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
        """Up to k distinct segmentations of each text: ids, log probability and inclusion score.

        A text's draws depend on the text and its 64-bit seed alone.  The inclusion score is
        the probability that a path's perturbed value exceeds the first value that was not
        drawn; it is 1 if there are no more paths.
        """
        roots, counts = self.roots(texts)
        edges = Edges(*[np.frombuffer(a, dtype=a.typecode) for a in self.kept])
        begin = np.cumsum(counts) - counts
        found: list[list[tuple[np.ndarray, float]]] = [[] for _ in texts]
        threshold = [-np.inf] * len(texts)
        none = np.zeros(0, dtype=np.int64)
        regions = [[Region(v, 0, none, none, 0, 0.0, ())] for v in np.log(-np.log(uniform(seeds))).tolist()]
        left = range(len(texts))
        for nth in range(1, k + 1):
            # each text's best region, the edge by which its best path leaves the known one, and the nodes after it
            best, leaving, taken, rests = [], [], [], []
            left = [t for t in left if regions[t]]
            if not left:
                break
            state = scrambled(seeds[left] + np.uint64(nth))
            for t, random in zip(left, uniform(state).tolist()):
                region = heappop(regions[t])
                nodes, edge, rest = roots[begin[t]:begin[t] + counts[t]], None, 0.0
                if region.taken:
                    node = edges.source[region.taken[0]]
                    free = [e for e in range(edges.first[node], edges.first[node + 1]) if e not in region.taken]
                    share = np.cumsum(np.exp(edges.log_share[free]))
                    at = min(int(np.searchsorted(share, random * share[-1], side="right")), len(free) - 1)
                    edge = free.pop(at)
                    rest = float(np.exp(edges.log_share[free]).sum())
                    nodes = np.append(edges.target[edge], nodes[region.words[region.place] + 1:])
                best.append(region)
                leaving.append(edge)
                taken.append(rest)
                rests.append(nodes)
            sizes = np.array([len(r) for r in rests])
            path, length = self.draw(edges, np.concatenate(rests),
                                     scrambled(np.repeat(state, sizes) + _STEP * numbered(sizes).astype(np.uint64)))
            ends = np.append(0, np.cumsum(length))[np.append(0, np.cumsum(sizes))]
            words = np.repeat(numbered(sizes), length)
            logs, others = edges.log_share[path], edges.others[path]
            noise = scrambled(np.repeat(~state, np.diff(ends)) + _STEP * numbered(np.diff(ends)).astype(np.uint64))
            with np.errstate(divide="ignore"):
                # negative Gumbel values, without the part that the path before an edge adds
                values = np.log(-np.log(uniform(noise))) - np.log(others)
            for i, (t, region, edge, rest) in enumerate(zip(left, best, leaving, taken)):
                a, b = ends[i], ends[i + 1]
                tail, its_words, before, value = path[a:b], words[a:b], logs[a:b], values[a:b]
                if edge is not None:
                    word = region.words[region.place]
                    tail = np.concatenate([region.path[:region.place], [edge], tail])
                    its_words = np.concatenate([region.words[:region.place], [word], its_words + word])
                    before = np.append(edges.log_share[edge], before)
                    # the place's own noise comes from the state that no edge of the rest uses
                    own = np.log(-np.log(uniform(state[i:i + 1] ^ _STEP)[0])) - np.log(rest) if rest else np.inf
                    value = np.append(own, value)
                upto = region.before + np.cumsum(before)
                found[t].append((tail, float(upto[-1]) if len(upto) else 0.0))
                before = upto - before
                value = value - before
                needed = k + 1 - nth  # the search needs no more regions than it has paths to draw
                chosen = np.argpartition(value, needed)[:needed] if len(value) > needed else np.arange(len(value))
                for at in chosen[value[chosen] < np.inf].tolist():
                    place = region.place + at
                    gone = (*region.taken, edge) if edge is not None and at == 0 else (int(tail[place]),)
                    # held below the value of the path just emitted
                    heappush(regions[t], Region(float(np.logaddexp(region.value, value[at])), place * (k + 1) + nth,
                                                tail, its_words, place, float(before[at]), gone))
        for t, rest in enumerate(regions):
            if len(found[t]) == k and rest:
                threshold[t] = -rest[0].value
        return [[(edges.piece[path], log_prob, float(-np.expm1(-np.exp(log_prob - least)))) for path, log_prob in paths]
                for paths, least in zip(found, threshold)]


@lru_cache(maxsize=2)
def lattice(path: str) -> PieceLattice:
    """One lattice per model file and Python worker."""
    return PieceLattice(path)


def sample_segmentations(docs: DataFrame, model_path: str, samples: int = 2, seed: int = 7) -> DataFrame:
    """(doc_id, sample, ids, log_prob, inclusion) of each row's distinct segmentations, best draw first.

    The draws depend on ``seed`` and the row's doc_id and text alone, so repeated rows and
    repeated runs agree.  A null or empty text has one segmentation, without ids; a text with
    fewer segmentations than ``samples`` gives all of them.
    """
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = lattice(model_path)
        for batch in batches:
            texts = batch["text"].fillna("")
            ids = batch["doc_id"].astype("Int64")
            seeds = scrambled(ids.fillna(0).to_numpy(dtype=np.int64).astype(np.uint64) * _STEP
                              + np.uint64(2 * seed) + ids.isna().to_numpy().astype(np.uint64))
            groups = np.cumsum(texts.str.len()) // AT_ONCE
            for at in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(groups)) + 1):
                drawn = pieces.top_k(texts.iloc[at].tolist(), seeds[at], samples)
                flat = [(i, *d) for paths in drawn for i, d in enumerate(paths)]
                out = pd.DataFrame(flat, columns=["sample", "ids", "log_prob", "inclusion"])
                out.insert(0, "doc_id", ids.iloc[np.repeat(at, [len(paths) for paths in drawn])].array)
                yield out

    return docs.select("doc_id", "text").mapInPandas(
        sample, "doc_id long, sample int, ids array<int>, log_prob double, inclusion double")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """The rows of ``encoded`` with ``text``, what their ``ids`` say, in place of the ids."""
    kept = encoded.drop("ids", "text")
    columns = kept.columns

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = lattice(model_path).model
        for batch in batches:
            yield batch[columns].assign(text=[model.decode([] if i is None else i.tolist()) for i in batch["ids"]])

    schema = ", ".join([*(f"`{n}` {t}" for n, t in kept.dtypes), "text string"])
    return encoded.select(*columns, "ids").mapInPandas(read, schema)
