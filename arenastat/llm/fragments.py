"""Encode whole texts to BPE ids, and decode them, one certain fragment at a time.

Merges only ever build tokens of the vocabulary. So two neighbouring bytes that
stand side by side in no token are never merged, and a word can be cut between
them: its fragments are encoded on their own and their ids joined. All fragments
of a block of texts are merged together in a few numpy passes. Words come back
again and again, so a worker remembers the ids of a bounded number of them.

This serves byte-level tokenizer files whose pre-tokenizer drops white space, so
that no token spans a space, and which mark the end of a word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from arenastat.llm.tokens import tokenizer_dir

VOCABULARY = "word_bpe_49k"
# Words that a worker remembers.
REMEMBERED = 1 << 19
# Texts are converted together up to so many rows and about so many bytes.
ROWS, BLOCK_BYTES = 500, 1 << 21
# Characters that Python and the tokenizer files lower-case and split alike, whatever their versions of Unicode.
PLAIN = re.compile("[\n\r\t -~\u00a1-\u024f\u0410-\u044f\u4e00-\u9fa5]*")
_NEVER = np.int64(1 << 62)


class FragmentEncoder:
    """The ids that a tokenizer file gives to texts."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            form = json.load(file)
        whole, model = Tokenizer.from_file(path), form["model"]
        self.normalizer, self.pre_tokenizer = whole.normalizer, whole.pre_tokenizer
        self.split = regex.compile(form["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = {token["content"]: (token["id"],) for token in form["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.known = dict(self.special)

        # Tokens write printable bytes as themselves and the others as U+0100 onwards; a word's last byte has the mark.
        vocab, mark = model["vocab"], model["end_of_word_suffix"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        written = {chr(b): b for b in printable} | {
            chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for character, byte in written.items():
            self.inner[byte], self.last[byte] = vocab[character], vocab[character + mark]
        # Which pairs of neighbours some token holds; the second one counts from 256 where it ends a word.
        self.joined = np.zeros((256, 512), bool)
        for token in vocab:
            ends = token.endswith(mark) and len(token) > len(mark)
            held = [written[c] for c in (token[: -len(mark)] if ends else token)]
            held[-1] += 256 * ends
            for left, right in zip(held, held[1:]):
                self.joined[left, right] = True

        merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64)
        self.width = len(vocab)
        keys = merges[:, 0] * self.width + merges[:, 1]
        self.rank_at = np.argsort(keys)
        self.keys, self.made = keys[self.rank_at], merges[:, 2]

    def _ranks(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The rank of merging each symbol with its right neighbour; never across fragments."""
        out = np.full(len(ids), _NEVER)
        left = np.flatnonzero(~starts[1:])
        pair = ids[left] * self.width + ids[left + 1]
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        found = self.keys[at] == pair
        out[left[found]] = self.rank_at[at[found]]
        return out

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """The ids of each word, none of them empty."""
        if not words:
            return []
        column = pa.array(words, pa.large_string())
        edges = np.frombuffer(column.buffers()[1], np.int64)[: len(words) + 1]
        data = np.frombuffer(column.buffers()[2], np.uint8)[: edges[-1]]
        last = edges[1:] - 1
        ids, right = self.inner[data], data.astype(np.int64)
        ids[last] = self.last[data[last]]
        right[last] += 256
        starts = np.ones(len(data), bool)  # of fragments: at each word, and wherever no token joins two neighbours
        starts[1:] = ~self.joined[data[:-1], right[1:]]
        starts[edges[:-1]] = True

        place, done = np.arange(len(data)), []
        while len(ids):
            ranks, first = self._ranks(ids, starts), np.flatnonzero(starts)
            lengths = np.diff(np.append(first, len(ids)))
            best = np.repeat(np.minimum.reduceat(ranks, first), lengths)
            over = best == _NEVER
            done.append((place[over], ids[over]))
            merge = (ranks == best) & ~over
            # In a run such as "aaa" every second pair is free.
            at = np.arange(len(ids))
            opens = merge & ~np.append(False, merge[:-1])
            merge &= (at - np.maximum.accumulate(np.where(opens, at, 0))) % 2 == 0
            ids[merge] = self.made[ranks[merge]]
            stay = ~over & ~np.append(False, merge[:-1])
            ids, starts, place = ids[stay], starts[stay], place[stay]
        place, ids = (np.concatenate(side) for side in zip(*done))
        order = np.argsort(place)
        flat, cuts = ids[order].tolist(), np.searchsorted(place[order], edges).tolist()
        return [tuple(flat[a:b]) for a, b in zip(cuts, cuts[1:])]

    def words(self, text: str) -> list[str]:
        """The words of ``text`` after normalisation, special tokens among them."""
        out: list[str] = []
        for k, part in enumerate(self.at_special.split(text)):
            if k % 2:
                out.append(part)
            elif PLAIN.fullmatch(part):
                out += self.split(part.lower())
            else:
                part = self.normalizer.normalize_str(part)
                out += [part[a:b] for _, (a, b) in self.pre_tokenizer.pre_tokenize_str(part)]
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self.words(text) for text in texts]
        new = set(chain.from_iterable(split)) - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known = dict(self.special)
            new = set(chain.from_iterable(split)) - self.known.keys()
        new = list(new)
        self.known.update(zip(new, self.encode_words(new)))
        return [np.fromiter(chain.from_iterable(map(self.known.__getitem__, words)), np.int32) for words in split]


@lru_cache(maxsize=2)
def fragment_encoder(path: str) -> FragmentEncoder:
    """The encoder of one file, loaded once per process."""
    return FragmentEncoder(path)


@lru_cache(maxsize=2)
def _token_strings(path: str) -> pa.Array:
    """The string of each id."""
    tokenizer = Tokenizer.from_file(path)
    return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.large_string())


def _blocks(batch: pa.RecordBatch, at: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of bounded size in column ``at``."""
    step = max(1, min(ROWS, len(batch) * BLOCK_BYTES // max(1, batch.column(at).nbytes)))
    return (batch.slice(first, step) for first in range(0, len(batch), step))


def _with_column(docs: DataFrame, source: str, name: str, kind, convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``docs`` with a last column ``name`` that ``convert`` makes of ``source``, a bounded block at a time."""
    kept = [k for k, c in enumerate(docs.columns) if c != name]
    at = docs.columns.index(source)
    names = [*(docs.columns[k] for k in kept), name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _blocks(batch, at):
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in kept), convert(part.column(at))], names=names)

    return docs.mapInArrow(run, StructType([*(docs.schema.fields[k] for k in kept), StructField(name, kind)]))


def encode_documents(docs: DataFrame, text_col: str = "text", name: str = VOCABULARY, folder: str | None = None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text.

    The ids are those that the file ``name``.json below ``folder`` gives without
    special tokens around the text. A null or empty text has no ids. All other
    columns and rows, repeated ones too, stay as they are; an older column
    ``ids`` is replaced.
    """
    path = os.path.join(tokenizer_dir(folder), f"{name}.json")

    def convert(texts: pa.Array) -> pa.Array:
        ids = fragment_encoder(path).encode([text or "" for text in texts.to_pylist()])
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))

    return _with_column(docs, text_col, "ids", ArrayType(IntegerType()), convert)


def decode_documents(docs: DataFrame, ids_col: str = "ids", name: str = VOCABULARY, folder: str | None = None) -> DataFrame:
    """``docs`` with ``decoded``, the text of each row's token ids, special tokens included.

    The file has no decoder of its own, so token strings are joined by one
    space. Null ids, or none, give an empty text.
    """
    path = os.path.join(tokenizer_dir(folder), f"{name}.json")

    def convert(ids: pa.Array) -> pa.Array:
        strings = pc.take(_token_strings(path), ids.flatten())
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
        return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), strings), pa.scalar(" ", pa.large_string())).cast(pa.string())

    return _with_column(docs, ids_col, "decoded", StringType(), convert)
