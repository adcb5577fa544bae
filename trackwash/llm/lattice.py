"""All ways to write words as pieces of a fixed vocabulary, for many words at once.

The characters of the words lie one after the other in an array, with a gap
after each word.  An edge of the lattice leads from a character over one piece
to the character after it; edges are found by walking a prefix tree one level
at a time, for all characters together.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

# Words are cut after so many characters, which bounds the lattice and keeps
# probabilities of whole words above the smallest float.
LONGEST_WORD = 32
BLANK = "▁"


def _model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def load_pieces(path: str) -> tuple[str, ...]:
    """The pieces of a ``sentencepiece`` model file, by id."""
    model = _model(path)
    return tuple(model.id_to_piece(i) for i in range(len(model)))


def text_pieces(path: str) -> dict[str, int]:
    """Ids of the pieces that stand for text: not control signs, the unknown piece or single bytes."""
    model = _model(path)
    special = (model.is_control, model.is_unknown, model.is_byte)
    return {p: i for i, p in enumerate(load_pieces(path)) if p and not any(is_kind(i) for is_kind in special)}


def pieces_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceTree:
    """Prefix tree of the pieces, one sorted array of (parent, character) keys a level."""

    def __init__(self, ids: dict[str, int]):
        parents = {"": 0}
        self.levels = []
        for size in range(1, max(map(len, ids)) + 1):
            prefixes = sorted({p[:size] for p in ids if len(p) >= size})
            keys = np.array([parents[p[:-1]] << 21 | ord(p[-1]) for p in prefixes], "i8")
            self.levels.append((keys, np.array([ids.get(p, -1) for p in prefixes], "i4")))
            parents = {p: i for i, p in enumerate(prefixes)}


@lru_cache(maxsize=2)
def load_tree(path: str) -> PieceTree:
    return PieceTree(text_pieces(path))


class Lattice:
    """Edges of some words, none longer than LONGEST_WORD.

    ``starts`` has the place of each word's first character; ``edges[i, d]`` is
    the piece of d + 1 characters from character i, or -1.
    """

    def __init__(self, tree: PieceTree, words: list[str]):
        self.sizes = np.fromiter(map(len, words), "i8", len(words))
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        self.codes = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), "u4").astype("i8")
        room = np.repeat(self.starts + self.sizes, self.sizes + 1) - np.arange(len(self.codes))
        self.edges = np.full((len(self.codes), len(tree.levels)), -1, "i4")
        at, node = np.arange(len(self.codes)), np.zeros(len(self.codes), "i8")
        for depth, (keys, pieces) in enumerate(tree.levels):
            inside = room[at] > depth
            at, node = at[inside], node[inside]
            key = node << 21 | self.codes[at + depth]
            node = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            found = keys[node] == key
            at, node = at[found], node[found]
            self.edges[at, depth] = pieces[node]

    def forward(self, weights: np.ndarray, unknown: np.ndarray | float) -> np.ndarray:
        """For each character the summed weight of all ways to write what is before it in its word.

        ``weights`` has a row for each piece; a character that is no piece weighs ``unknown``.
        """
        sums = np.zeros((len(self.codes), *weights.shape[1:]))
        sums[self.starts] = 1.0
        order = np.argsort(-self.sizes, kind="stable")
        starts, sizes = self.starts[order], -self.sizes[order]
        for done in range(-sizes[0] if len(sizes) else 0):
            for depth in range(min(self.edges.shape[1], -sizes[0] - done)):
                at = starts[: np.searchsorted(sizes, -done - depth)] + done
                pieces = self.edges[at, depth]
                known = pieces >= 0
                sums[at[known] + depth + 1] += sums[at[known]] * weights[pieces[known]]
                if depth == 0:
                    sums[at[~known] + 1] += sums[at[~known]] * unknown
        return sums
