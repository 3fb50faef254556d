"""Token counts that follow edits without encoding whole documents again.

A text is cut into segments where a run of letters, digits or signs ends. The
tokenizer always splits there, whatever the rest of the text says, so segments
can be counted on their own, in prose with or without spaces, tables and code.
Over them stands a binary tree of sums: characters, to find the segments that an
edit touches, and tokens, with the total at the root.

An edit encodes the segments it touches, with a neighbour where it comes so
close to a cut that the cut may no longer hold, and then updates the sums above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.llm.tokens import encode, encoder, tokenizer_dir

SEGMENT_CHARS = 512
# An apostrophe may belong to the letters after it, and a space to any run after it, so no cut follows these.
_CUT = regex.compile(
    r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[^\s\p{L}\p{N}'\x1c-\x1f\x85])(?=[ \n\p{L}\p{N}])")
TREE = "struct<chars:array<int>,tokens:array<int>>"


def segments(text: str) -> list[str]:
    """``text`` in pieces of at least ``SEGMENT_CHARS`` characters, but for the last, cut where tokens always end."""
    out, start = [], 0
    while (cut := _CUT.search(text, start + SEGMENT_CHARS)) is not None:
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class TokenTree:
    """Sums over segments: the root is at 1, the children of i at 2i and 2i + 1, the leaves in the last half."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray) -> None:
        self.chars, self.tokens, self.encoded = chars, tokens, 0

    @classmethod
    def build(cls, text: str, encoding: tiktoken.Encoding) -> TokenTree:
        parts = segments(text)
        leaves = 1 << (len(parts) - 1).bit_length()
        tree = cls(np.zeros(2 * leaves, np.int32), np.zeros(2 * leaves, np.int32))
        tree.chars[leaves : leaves + len(parts)] = [len(p) for p in parts]
        tree.tokens[leaves : leaves + len(parts)] = [len(encode(encoding, p)) for p in parts]
        for i in range(leaves - 1, 0, -1):
            tree._sum(i)
        tree.encoded = len(text)
        return tree

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf with the character before ``at`` or, at 0, the first; and where it starts."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if at > start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def edit(self, text: str, start: int, stop: int, new: str, encoding: tiktoken.Encoding) -> str:
        """Replace ``text[start:stop]`` by ``new``, update the counts and return the new text.

        A cut holds while the characters before and after it do, so the leaves
        with the two characters on either side count as touched.
        """
        first, begin = self._leaf(max(0, start - 1))
        last, end = self._leaf(min(len(text), stop + 2))
        end += int(self.chars[last])
        touched = text[begin:start] + new + text[stop:end]
        leaves = range(first, last + 1)
        parts = segments(touched)
        if len(parts) > len(leaves):  # the last leaf takes what is over, so the tree keeps its shape
            parts[len(leaves) - 1 :] = ["".join(parts[len(leaves) - 1 :])]
        parts += [""] * (len(leaves) - len(parts))
        for leaf, part in zip(leaves, parts):
            self.chars[leaf], self.tokens[leaf] = len(part), len(encode(encoding, part))
        self.encoded += len(touched)
        above = {leaf // 2 for leaf in leaves} - {0}
        while above:
            for i in above:
                self._sum(i)
            above = {i // 2 for i in above} - {0}
        return text[:start] + new + text[stop:]


def _column(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.empty(0, np.int32)])))


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Id, text, ``n_tokens`` and the tree's sums, ``tree_chars`` and ``tree_tokens``, of each row; a null text counts as empty."""
    folder = tokenizer_dir(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(folder)
        for batch in batches:
            trees = [TokenTree.build(text or "", encoding) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([t.total for t in trees], pa.int64()), _column([t.chars for t in trees]),
                 _column([t.tokens for t in trees])], names=["id", "text", "n_tokens", "tree_chars", "tree_tokens"])

    counted = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, "id long, text string, n_tokens long, tree_chars array<int>, tree_tokens array<int>")
    return counted.withColumnsRenamed({"id": id_col, "text": text_col})


def recount(counted: DataFrame, edits_col: str = "edits", id_col: str = "doc_id", text_col: str = "text",
            folder: str | None = None) -> DataFrame:
    """Apply each row's edits to a table from ``count_tokens`` and return it with new texts, counts and trees.

    ``edits_col`` is an array of ``struct<start:int,stop:int,new:string>``,
    applied in order, each to the text that the one before left. Positions count
    characters and are cut to the text; a null edit or a null array changes
    nothing, and a null ``new`` deletes. ``encoded_chars`` says how much was encoded again.
    """
    folder = tokenizer_dir(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(folder)
        for batch in batches:
            texts, trees = [], []
            for text, chars, tokens, edits in zip(*(c.to_pylist() for c in batch.columns[1:])):
                tree, text = TokenTree(np.array(chars, np.int32), np.array(tokens, np.int32)), text or ""
                for edit in edits or ():
                    if edit is not None:
                        start = min(max(edit["start"] or 0, 0), len(text))
                        stop = min(max(edit["stop"] or 0, start), len(text))
                        text = tree.edit(text, start, stop, edit["new"] or "", encoding)
                texts.append(text)
                trees.append(tree)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array([t.total for t in trees], pa.int64()),
                 _column([t.chars for t in trees]), _column([t.tokens for t in trees]),
                 pa.array([t.encoded for t in trees], pa.int64())],
                names=["id", "text", "n_tokens", "tree_chars", "tree_tokens", "encoded_chars"])

    edits = F.col(edits_col).cast("array<struct<start:int,stop:int,new:string>>")
    return counted.select(F.col(id_col), F.col(text_col), "tree_chars", "tree_tokens", edits).mapInArrow(
        run, "id long, text string, n_tokens long, tree_chars array<int>, tree_tokens array<int>, encoded_chars long",
    ).withColumnsRenamed({"id": id_col, "text": text_col})
