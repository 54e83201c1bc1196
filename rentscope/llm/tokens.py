"""Token ids of whole texts, from a word-end BPE tokenizer file, inside Arrow tasks.

Byte-pair merges never cross the pieces that the tokenizer's own split pattern makes,
so a piece has the same ids wherever it stands.  A task keeps the ids of the words and
pieces it has met; the library encodes only new ones, many at a time.  Texts outside
the plain alphabet below go to the library whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from rentscope.llm import text as T

END_OF_TEXT = 2

# Characters whose case, form and class (letter, digit, other) need no Unicode tables.
_PLAIN = re.compile(r"[\t\n\r\x20-\x7eÀ-ÖØ-öø-ÿ]*").fullmatch
# What the tokenizer's split pattern finds among those characters, in lower case.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\s0-9a-zß-öø-ÿ]+").findall
# Full stops and commas with a symbol before them or anything but white space behind may belong to a longer piece.
_AFTER_SYMBOL = re.compile(r"[^\s0-9a-zß-öø-ÿ][.,]").search
_BEFORE_MORE = re.compile(r"[.,]\S").search
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _apart(text: str) -> str:
    """The text with its full stops and commas set apart from their words where that changes no piece."""
    return text if _AFTER_SYMBOL(text) or _BEFORE_MORE(text) else text.replace(".", " .").replace(",", " ,")


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added."""

    _shared: dict[tuple, Encoder] = {}

    def __init__(self, path: str, literal: bool = False, most_words: int = 1_000_000):
        """``literal``: strings of special tokens inside a text are ordinary text."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = literal
        self.pieces = Tokenizer.from_file(path)
        self.pieces.normalizer = normalizers.Sequence([])
        self.pieces.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.whole.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.closing = np.zeros(self.size, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.special = "<|"  # what all special tokens of such files begin with
        self.by_piece = _SPLIT.replace("\\", "\\\\") in self.whole.to_str()
        self.most, self.known, self.words = most_words, {}, {}

    @classmethod
    def of(cls, path: str, literal: bool = False) -> Encoder:
        """One encoder per worker process, kept between tasks."""
        if (path, literal) not in cls._shared:
            cls._shared[path, literal] = cls(path, literal)
        return cls._shared[path, literal]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text.  Plain texts are split at white space, which no piece crosses, and the
        ids of their distinct words are looked up once and laid out for all places at a time."""
        out = [b""] * len(texts)
        plain = [i for i, t in enumerate(texts) if t and self._plain(t)]
        for i, ids in zip(plain, self._by_word([texts[i] for i in plain]), strict=True):
            out[i] = ids
        done = set(plain)
        others = [i for i, t in enumerate(texts) if t and i not in done]
        for i, found in zip(others, self.whole.encode_batch_fast([texts[i] for i in others], add_special_tokens=False), strict=True):
            out[i] = np.array(found.ids, "<u4").tobytes()
        return out

    def _plain(self, text: str) -> bool:
        return self.by_piece and self.special not in text and _PLAIN(text) is not None

    def _by_word(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        lists = pc.ascii_split_whitespace(pa.array([_apart(t.lower()) for t in texts], pa.large_string()))
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # far faster than to_pylist
        self._learn(distinct)
        ids = [self.words[w] for w in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, places = np.frombuffer(b"".join(ids), "<u4"), words.indices.to_numpy()
        counts = sizes[places]
        ends = np.concatenate([[0], np.cumsum(counts)])
        shift = (np.cumsum(sizes) - sizes)[places] - ends[:-1]
        laid = flat[np.repeat(shift, counts) + np.arange(ends[-1])]
        bounds = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])].tolist()
        return [laid[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def forget(self) -> None:
        """Give back the memory of all words met so far."""
        self.words.clear()
        self.known.clear()

    def _learn(self, words: list[str]) -> None:
        if len(self.words) > self.most:
            self.forget()
        runs = {word: _PIECES(word) for word in words if word not in self.words}
        pieces = list(set().union(*runs.values()).difference(self.known))
        if pieces:
            ids = np.array(self.pieces.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.closing[ids]) + 1
            if len(ends) != len(pieces):
                raise ValueError("the tokenizer does not close each piece with one word-end token")
            flat, at = ids.tobytes(), 0
            for piece, end in zip(pieces, (4 * ends).tolist(), strict=True):
                self.known[piece] = flat[at:end]
                at = end
        for word, parts in runs.items():
            self.words[word] = self.known[parts[0]] if len(parts) == 1 else b"".join([self.known[p] for p in parts])


def encoded(
    batches: Iterator[pa.RecordBatch], path: str, end: int = END_OF_TEXT, literal: bool = False
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Chunks of the batches with the ids of each row's ``text`` (null: empty), closed by ``end``.

    The words met are forgotten at the end: Spark keeps a worker for later tasks, which may need the memory.
    """
    encoder, closing = Encoder.of(path, literal), np.array([end], "<u4").tobytes()
    for batch in batches:
        for part in T.chunks(batch, "text"):
            yield part, [ids + closing for ids in encoder.encode(part.column("text").to_pylist())]
    encoder.forget()


def tokenizer_file(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """``path``, or the named file in the folder that TOKENIZER_DIR gives."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)
