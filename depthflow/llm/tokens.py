"""Token ids of whole text columns.

The vocabulary drops white space and never joins characters across it, nor
letters with punctuation, so a text's ids are those of its words and
punctuation marks in a row.  Each distinct piece of a batch is encoded once
and the ids are put together with array operations.  This gives the same
ids as encoding whole texts, in a small part of the time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from depthflow.llm.words import row_slices, text_buffers

WORD_TOKENIZER = "word_bpe_49k.json"

# Pieces remembered between batches; the others only cost time again.
MEMORY_PIECES = 500_000
# Text whose distinct words are looked up at once, and words put together at once.
TEXT_BYTES = 16 << 20
GATHER_WORDS = 500_000

# A word of plain Latin letters with marks before or after it.  Apostrophes
# are left out, because the vocabulary splits contractions, and "<|", which
# opens its special tokens.
_MARKS = r"[!-&(-/:;=-@\[-`{-~]*"
_PLAIN = rf"^(?P<lead>{_MARKS})(?P<core>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>{_MARKS})$"


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


class _Pieces:
    """Ids of numbered strings, stored in a row; number 0 is the empty string."""

    def __init__(self):
        self.number = {"": 0}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(2, np.int64)

    def add(self, pieces: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        self.number.update(zip(pieces, range(len(self.number), len(self.number) + len(pieces))))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(counts)))
        self.ids = np.concatenate((self.ids, ids))


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers start, start + 1, ... of every span, one span after the other."""
    total = np.concatenate(([0], np.cumsum(counts)))
    return np.arange(total[-1]) + np.repeat(starts - total[:-1], counts)


class WordEncoder:
    """Encodes string columns with one tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for text, i in vocabulary.items() if text.endswith("</w>")]] = True
        self.pieces = _Pieces()

    def _letters(self, cores: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids in a row, ids per string) of strings that hold only letters."""
        ids = [np.zeros(0, np.uint32)]
        for i in range(0, len(cores), 2_000):
            got = self.tokenizer.encode(" ".join(cores[i:i + 2_000]), add_special_tokens=False).ids
            ids.append(np.array(got, np.uint32))
        ids = np.concatenate(ids)
        return ids, np.diff(np.concatenate(([-1], np.flatnonzero(self.ends_word[ids]))))

    def _others(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        each = [x.ids for x in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        return (np.array([i for x in each for i in x], np.uint32),
                np.array([len(x) for x in each], np.int64))

    def _numbers(self, strings: pa.Array, encode) -> np.ndarray:
        """Piece numbers of strings, after encoding the new ones."""
        coded = strings.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        number = self.pieces.number
        new = [x for x in distinct if x not in number]
        if new:
            self.pieces.add(new, *encode(new))
        numbers = np.fromiter((number[x] for x in distinct), np.int64, len(distinct))
        return numbers[coded.indices.to_numpy(zero_copy_only=False)] if len(distinct) else numbers

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids in a row, starts) of distinct words."""
        parts = np.zeros((len(words), 3), np.int64)
        found = pc.extract_regex(words, _PLAIN)
        plain = found.is_valid().to_numpy(zero_copy_only=False)
        found = found.drop_null()
        if len(found):
            parts[plain, 0] = self._numbers(pc.struct_field(found, "lead"), self._others)
            parts[plain, 1] = self._numbers(pc.utf8_lower(pc.struct_field(found, "core")), self._letters)
            parts[plain, 2] = self._numbers(pc.struct_field(found, "tail"), self._others)
        if not plain.all():
            parts[~plain, 0] = self._numbers(words.filter(pa.array(~plain)), self._others)
        starts = self.pieces.starts[parts.ravel()]
        counts = self.pieces.starts[parts.ravel() + 1] - starts
        ids = self.pieces.ids[spans(starts, counts)]
        return ids, np.concatenate(([0], np.cumsum(counts.reshape(-1, 3).sum(axis=1))))

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, start of every row and the end) of consecutive runs of rows.

        Every row's ids are followed by ``end_id``; a null text is empty.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        for first, last in row_slices(text_buffers(texts)[1], TEXT_BYTES):
            lists = pc.ascii_split_whitespace(texts.slice(first, last - first))
            coded = lists.flatten().dictionary_encode()
            ids, starts = self._word_ids(coded.dictionary)
            words = coded.indices.to_numpy(zero_copy_only=False)
            rows = np.asarray(lists.offsets, np.int64)
            rows = rows - rows[0]
            for a, b in row_slices(rows, GATHER_WORDS):
                yield first + a, *_gather(ids, starts, words[rows[a]:rows[b]], rows[a:b + 1] - rows[a], end_id)
            if len(self.pieces.number) > MEMORY_PIECES:
                self.pieces = _Pieces()


def _gather(ids: np.ndarray, starts: np.ndarray, words: np.ndarray, rows: np.ndarray,
            end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of rows given as word numbers, an end id after each, and the rows' starts."""
    # The end id is one more word at the end of each row.
    ids = np.append(ids, np.uint32(end_id))
    words = np.insert(words.astype(np.int64), rows[1:], len(starts) - 1)
    begin = starts[words]
    counts = np.append(np.diff(starts), 1)[words]
    total = np.concatenate(([0], np.cumsum(counts)))
    return ids[spans(begin, counts)], total[rows + np.arange(len(rows))]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process and file."""
    return WordEncoder(path)
