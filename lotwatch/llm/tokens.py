"""Turning texts into token ids inside tasks, with a vocabulary of the ``tokenizers`` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lotwatch.llm.arrays import segments_to_binary_array, lengths_to_offsets
from lotwatch.llm.words import (
    WordCache,
    release_memory,
    split_on_whitespace,
    decode_texts,
)

# How much text to encode at a time. Larger slices repeat more words, but need more memory.
ENCODE_BYTES = 2 << 20

_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's  a\ttest,\n\nisn't it?\r\n 12 3\x0b\x0cÉé e \u0301 (a) ( b ) Yes. No! But; so: "


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, or else in the folder that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return str(Path(folder) / file_name)


class Encoder:
    """Encodes whole texts without special tokens, and closes each with ``end_id``.

    Only the submitting machine needs the vocabulary file. If the tokenizer ignores case and white space
    and encodes every word apart from its punctuation, each worker encodes a word once and remembers
    its ids. That gives the same ids several times faster.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self.id_bytes = (
            2 if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else 4
        )

        by_word = (
            self._encode_words(_split_normalised_words(pa.array([_PROBE_TEXT]))[0])
            .flatten()
            .to_pylist()
        )
        self._memo = (
            WordCache(pa.list_(pa.uint32()))
            if by_word == self._encode_text(_PROBE_TEXT).tolist()
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts as little-endian 32-bit integers, and the offsets of each text's ids."""
        if self._memo:
            words, word_offsets = _split_normalised_words(texts)
            encoded = self._memo.values_of(words, self._encode_words)
            offsets = encoded.offsets.to_numpy()[word_offsets]
        else:
            encoded = pa.array(
                [self._encode_text(text) for text in decode_texts(texts)],
                pa.list_(pa.uint32()),
            )
            offsets = encoded.offsets.to_numpy()
        closed = np.insert(encoded.values.to_numpy(), offsets[1:], self._end_id)
        release_memory()
        return closed.astype("<u4", copy=False), offsets + np.arange(len(offsets))

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, lengths = [], [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            some = decode_texts(words[start : start + _WORDS_PER_CALL])
            encoding = self._tokenizer.encode(
                some, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(some))
            )
        values = np.concatenate([np.zeros(0, np.uint32), *ids])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(lengths)), values
        )


def _split_normalised_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """As :func:`split_at_spaces`, but ``Word,`` becomes ``word`` and ``,``, which leaves far fewer distinct words.

    Only bytes between ASCII neighbours are touched, so Unicode normalisation sees no difference.
    """
    padded = pc.binary_join_element_wise(" ", texts, " ", "")
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]).copy()

    marked = np.flatnonzero((data > ord(" ")) & (data <= ord("Z")))
    before = data[marked - 1]
    own = data[marked]
    after = data[marked + 1]
    data[
        marked[(own >= ord("A")) & np.isin(before, list(b" \n")) & (after < 0x80)]
    ] += ord("a") - ord("A")
    cuts = marked[
        np.isin(own, list(b".,!?;:")) & (before >= ord("a")) & (before <= ord("z"))
    ]
    spaced = segments_to_binary_array(
        np.insert(data, cuts, ord(" ")), offsets + cuts.searchsorted(offsets)
    )
    return split_on_whitespace(spaced.view(pa.string()))
