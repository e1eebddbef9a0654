"""Vectorised word splitting for text batches within a Spark task, without allocating a Python object per word."""

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwatch.llm.arrays import hash_spans, lengths_to_offsets, sorted_distinct

# Per-row overhead added to the text size, which bounds the row count in a slice of short texts.
_ROW_BYTES = 64

# Unicode character name prefixes for scripts written without spaces between words.
_UNSPACED_NAME = re.compile(
    r"(HALFWIDTH |VERTICAL )?(CJK|IDEOGRAPHIC|HIRAGANA|KATAKANA|KANA|HENTAIGANA|BOPOMOFO|YI"
    r"|THAI|LAO|KHMER|MYANMAR|TAI|NEW TAI LUE|BALINESE|JAVANESE|BUGINESE)\b"
)


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row slice, texts)`` in chunks of about ``slice_bytes``, replacing nulls with empty strings."""
    texts = texts.fill_null("").cast(pa.string())
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    splits = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1
    for start, stop in pairwise([0, *splits.tolist(), len(texts)]):
        yield slice(start, stop), texts[start:stop]
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses its workers, which would otherwise stay at peak memory usage."""
    # Arrow has its own allocator; NumPy and the tokenizers use the system allocator.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Spark allows invalid UTF-8, which is replaced here with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and each text's offsets."""
    split = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(split.values).to_numpy() > 0
    return (
        split.values.filter(is_word),
        lengths_to_offsets(is_word)[split.offsets.to_numpy()],
    )


def fold(text: str, categories: str) -> np.ndarray:
    """Map each character to a 16-bit symbol: its lowercase NFKC form, or 0 if outside the Unicode ``categories``."""
    codepoints = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    alphabet = [*range(128), *sorted_distinct(codepoints[codepoints > 127]).tolist()]
    symbols = np.zeros(alphabet[-1] + 1, np.uint16)
    for cp in alphabet:
        if unicodedata.category(chr(cp))[0] in categories:
            normalised = ord(unicodedata.normalize("NFKC", chr(cp)).lower()[0])
            # Map the rare code points above U+FFFF into the surrogate range, which never occurs in valid text.
            symbols[cp] = (
                normalised if normalised <= 0xFFFF else 0xD800 + normalised % 0x800
            )
    return symbols.take(codepoints)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans over a single symbol array.

    Text ``i`` starts at symbol ``text_starts[i]`` and contains words ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace into spans of UTF-8 bytes."""
        padded = pc.binary_join_element_wise(texts, "", " ")
        text_starts = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        data = np.frombuffer(padded.buffers()[2], np.uint8, text_starts[-1])
        return cls._of_runs(
            data, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), text_starts
        )

    @classmethod
    def of_letters(cls, texts: list[str]) -> "Words":
        """Split texts into lowercased runs of Unicode letters, marks and digits."""
        symbols = fold(" ".join([*texts, ""]), "LMN")
        return cls._of_runs(
            symbols, symbols != 0, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    @classmethod
    def of_letters_or_characters(cls, texts: list[str]) -> "Words":
        """Split like :meth:`of_letters`, but treat each character and its marks as a word in scripts without spaces."""
        words = cls.of_letters(texts)
        codepoints = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        alphabet = sorted_distinct(
            codepoints[(codepoints > 127) & (words.symbols != 0)]
        ).tolist()
        unspaced = [
            cp for cp in alphabet if _UNSPACED_NAME.match(unicodedata.name(chr(cp), ""))
        ]
        if not unspaced:
            return words

        marks = [cp for cp in alphabet if unicodedata.category(chr(cp))[0] == "M"]
        base_indices = np.flatnonzero(~np.isin(codepoints, marks))
        is_unspaced = np.isin(codepoints[base_indices], unspaced)
        splits = base_indices[1:][is_unspaced[1:] | is_unspaced[:-1]]
        splits = splits[(words.symbols[splits - 1] != 0) & (words.symbols[splits] != 0)]
        starts, ends = (
            np.sort(np.concatenate([bounds, splits]))
            for bounds in (words.starts, words.ends)
        )
        return cls(
            words.symbols,
            starts,
            ends,
            words.text_starts,
            starts.searchsorted(words.text_starts),
        )

    @classmethod
    def _of_runs(
        cls, symbols: np.ndarray, word_mask: np.ndarray, text_starts: np.ndarray
    ) -> "Words":
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(symbols, starts, ends, text_starts, starts.searchsorted(text_starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.symbols, self.starts, self.ends)


class WordCache:
    """Caches an expensive per-word value, holding at most ``capacity_bytes`` of words.

    When full, it evicts the most recently added half, since frequent words tend to be seen first.
    """

    def __init__(self, value_type: pa.DataType, capacity_bytes: int = 8 << 20) -> None:
        self._words = pa.array([], pa.string())
        self._values = pa.array([], value_type)
        self._capacity_bytes = capacity_bytes

    def values_of(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value for each word, calling ``compute`` only on the distinct cache misses."""
        encoded = words.dictionary_encode()
        # Look up cached words in the batch's dictionary rather than the reverse, since the dictionary is smaller.
        batch_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        cached_words = pa.concat_arrays([self._words, new_words])
        values = pa.concat_arrays([self._values, compute(new_words)])
        while len(cached_words) and cached_words.nbytes > self._capacity_bytes:
            cached_words = cached_words[: len(cached_words) // 2]
        self._words, self._values = cached_words, values[: len(cached_words)]
        return values.take(cache_indices[encoded.indices.to_numpy()])
