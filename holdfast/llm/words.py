"""Text tokenization. Only A to Z are lower-cased, and all non-ASCII characters count as word characters.

A *token* is delimited by ASCII whitespace. A *word* is also delimited by ASCII punctuation.
"""

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

TOKEN = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def _build_translation_table(allowed_chars: str) -> bytes:
    """Build a byte translation table that lower-cases A to Z and maps ASCII outside ``allowed_chars`` to spaces."""
    return bytes(
        code if code > 127 or chr(code) in allowed_chars else ord(" ")
        for code in range(256)
    ).lower()


WORD_BYTES = _build_translation_table(string.ascii_letters + string.digits)
LETTER_BYTES = _build_translation_table(string.ascii_letters)


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words or tokens of a batch of texts, in order.

    For each occurrence, ``owners`` holds the index of its text and ``codes`` holds its index into ``spellings``, the
    dictionary of distinct strings.
    """

    owners: np.ndarray
    codes: np.ndarray
    spellings: pa.Array


def split(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode the tokens, so each distinct token can be processed just once."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()
    codes = encoded.indices.to_numpy()
    is_nonempty = codes != encoded.dictionary.index("").as_py()
    return TokenizedTexts(
        text_indices[is_nonempty], codes[is_nonempty], encoded.dictionary
    )


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def byte_view(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the strings' bytes, and each string's start offset followed by the final end offset."""
    _, offsets, content = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def normalise_words(texts: pa.Array) -> pa.Array:
    """Lower-case the texts and replace non-word characters with spaces, so that ``split`` returns words."""
    return pa.array(
        [text.translate(WORD_BYTES) for text in to_byte_strings(texts)], pa.binary()
    ).view(pa.string())


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def join_padded_words(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, so that searching for a padded phrase matches whole words only."""
    return b" ".join([b"", *words, b""]).decode()


class WordPositions:
    """Maps offsets in the output of ``join_padded_words`` to word indices and to offsets in the original text."""

    def __init__(self, text: bytes) -> None:
        self._spans = np.array(
            [match.span() for match in WORD.finditer(text.decode())], np.int64
        ).reshape(-1, 2)
        self._spaces = np.cumsum(
            np.append(0, self._spans[:, 1] - self._spans[:, 0] + 1)
        )

    def word_after(self, space_offset: int | np.ndarray) -> np.ndarray:
        """Return the zero-based index of the word that follows the space at ``space_offset``."""
        return np.searchsorted(self._spaces, space_offset)

    def span(self, first_word: int, end_word: int) -> dict[str, int]:
        """Return a span as word indices and code point offsets in the original text. Both ranges are end-exclusive."""
        start = self._spans[first_word, 0]
        end = self._spans[end_word - 1, 1]
        return {
            "first_word": int(first_word),
            "end_word": int(end_word),
            "start": int(start),
            "end": int(end),
        }


SPAN_FIELDS = dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int64())


def hashes(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    digests = (
        xxhash.xxh3_64_intdigest(value, seed) for value in to_byte_strings(strings)
    )
    return np.fromiter(digests, np.uint64, len(strings)).view(np.int64)


def count_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each distinct (text index, code) pair, returning text indices, codes and counts in ascending pair order."""
    pairs, counts = np.unique(
        text_indices.astype(np.int64) << 32 | codes, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
