"""Token ids and counts of whole texts, with a bounded cache of encoded words.

Corpus words repeat often, so most of a text is looked up instead of encoded.
A text is only cut where the tokenizer cuts it anyway, so the result is that
of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, islice, repeat

import numpy as np

#: Bytes that remembered words take per Python worker, about; beyond that only the first ones seen are kept.
CACHED_BYTES = 80 << 20
#: Longer pieces rarely come again and aren't remembered.
LONGEST_CACHED = 64
#: Bytes of short texts that are looked up at a time.
GROUPED_BYTES = 1 << 18
#: What Python keeps for each remembered word besides its bytes and ids.
_ENTRY_BYTES = 150


def tokenizer_path(name: str) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _room(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with space for ``size`` items; it doubles, so that growing costs little on average."""
    return values if size <= len(values) else np.concatenate((values, np.zeros(max(size, len(values)), values.dtype)))


class WordEncoder:
    """Encodes pieces of text through a cache; ids of all pieces lie in one flat array."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ends = self._word_ends()
        self._clear()

    def _word_ends(self) -> np.ndarray | None:
        """For each id, whether it ends a word; None if the tokenizer doesn't mark the end of every word."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            return None
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        last = [token for token in vocabulary if token.endswith(suffix)]
        if sum(len(token) == len(suffix) + 1 for token in last) < 256:
            return None
        ends = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        ends[[vocabulary[token] for token in last]] = True
        return ends

    def _clear(self) -> None:
        self.place: dict[bytes, int] = {}
        self.starts, self.lengths = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.flat, self.used, self.held = np.zeros(4096, np.uint32), 0, 0

    def _shrink(self) -> None:
        """Keep the first third of the words: the frequent ones come early, most later ones never again."""
        first = dict(islice(self.place.items(), len(self.place) // 3))
        used = int(self.starts[len(first)])
        starts, lengths, flat = self.starts[:len(first)], self.lengths[:len(first)], self.flat[:used]
        self._clear()
        self.place, self.used = first, used
        self.starts, self.lengths, self.flat = starts.copy(), lengths.copy(), flat.copy()
        self.held = _ENTRY_BYTES * len(first) + sum(map(len, first))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``texts``, one after the other, and the number of ids of each.

        Words of letters only are encoded as one text, which is faster, and told apart by the ids that end a word.
        """
        plain = np.fromiter(map(str.isalpha, texts), bool, len(texts)) & (self.ends is not None)
        ids, last = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if plain.any():
            ids = np.array(self._ids([" ".join(compress(texts, plain))])[0], np.uint32)
            last = np.flatnonzero(self.ends[ids])
            if len(last) != plain.sum():  # some letter becomes a letter and a mark, which are words of their own
                plain[:], ids, last = False, ids[:0], last[:0]
        others = self._ids(list(compress(texts, ~plain)))
        lengths = np.zeros(len(texts), np.int64)
        lengths[plain], lengths[~plain] = np.diff(last, prepend=-1), [len(x) for x in others]
        from_plain = np.repeat(plain, lengths)
        flat = np.zeros(len(from_plain), np.uint32)
        flat[from_plain], flat[~from_plain] = ids, [i for x in others for i in x]
        return flat, lengths

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def lookup(self, pieces: list[bytes]) -> np.ndarray:
        """The place of each piece in ``starts`` and ``lengths``; valid until the next call."""
        if self.held + self.flat.nbytes > CACHED_BYTES:
            self._shrink()
        at = np.fromiter(map(self.place.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            new = sorted({pieces[i] for i in missing.tolist()}, key=len)
            ids, lengths = self._encode([p.decode() for p in new])
            first, end = len(self.place), len(self.place) + len(new)
            places = dict(zip(new, range(first, end), strict=True))
            at[missing] = [places[pieces[i]] for i in missing.tolist()]
            self.starts, self.lengths = _room(self.starts, end), _room(self.lengths, end)
            self.starts[first:end], self.lengths[first:end] = self.used + np.cumsum(lengths) - lengths, lengths
            total = self.used + len(ids)
            self.flat = _room(self.flat, total)
            self.flat[self.used:total] = ids
            short = new[:bisect_right(new, LONGEST_CACHED, key=len)]
            self.place.update(zip(short, range(first, end)))
            self.used += int(lengths[:len(short)].sum())
            self.held += _ENTRY_BYTES * len(short) + sum(map(len, short))
        return at

    def count(self, pieces: list[bytes]) -> int:
        """The number of ids of all pieces."""
        at = self.lookup(pieces)
        return int(self.lengths[at].sum())

    def ids(self, pieces: list[bytes]) -> np.ndarray:
        """The ids of all pieces, one after the other."""
        return self._gather(self.lookup(pieces))

    def ids_of_texts(self, texts: Iterable[bytes], split: Splitter) -> Iterator[np.ndarray]:
        """The ids of each text; those of ``GROUPED_BYTES`` are looked up together, which is faster."""
        group, size = [], 0
        for text in texts:
            if group and size + len(text) > GROUPED_BYTES:
                yield from self._ids_of_each(group)
                group, size = [], 0
            group.append(split(text))
            size += len(text)
        if group:
            yield from self._ids_of_each(group)

    def _ids_of_each(self, group: list[list[bytes]]) -> list[np.ndarray]:
        at = self.lookup(list(chain.from_iterable(group)))
        ends = np.append(0, np.cumsum(self.lengths[at]))[np.cumsum([len(pieces) for pieces in group])]
        return np.split(self._gather(at), ends[:-1])

    def _gather(self, at: np.ndarray) -> np.ndarray:
        lengths = self.lengths[at]
        before = np.cumsum(lengths) - lengths
        return self.flat[np.repeat(self.starts[at] - before, lengths) + np.arange(lengths.sum())]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per file and Python worker."""
    return WordEncoder(path)


#: A mark after a letter; marks that close special tokens, as in "<|end|>", are left out.
_MARK_AFTER_LETTER = re.compile(rb"([!-/:;?@])(?<=[A-Za-z].)")


def words(text: bytes) -> list[bytes]:
    """Pieces for tokenizers that fold case, drop white space and cut between letters and punctuation.

    "Word," and "word" then share one remembered word.  Special tokens are
    matched with their case, and a dot above an I changes how it folds, so a
    text that may hold either keeps its case.
    """
    folded = text if b"<|" in text or b"\xcc\x87" in text else text.lower()
    return _MARK_AFTER_LETTER.sub(rb" \1", folded).split()


#: White space beyond space and control characters 9 to 13, in UTF-8.
_OTHER_SPACE = re.compile(
    rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_SPACED_WORD = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def spaced_words(text: bytes) -> list[bytes]:
    """Pieces for byte-level tokenizers: each word with the white space before it.

    Their split pattern always cuts between a character that isn't white
    space and a following one that is.  A text that holds rarer kinds of
    white space stays whole.
    """
    if _OTHER_SPACE.search(text):
        return [text]
    return _SPACED_WORD.findall(text)


Splitter = Callable[[bytes], list[bytes]]
