"""Text batches as NumPy arrays of characters, tokens and hashes, for vectorised processing inside tasks."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays built from one chunk fit in a core's cache.
CHUNK_BYTES = 2**17
ROW_OVERHEAD_BYTES = 64

HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[str]]:
    """Split a batch into small chunks of whole texts. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = pc.binary_length(encoded).to_numpy() + ROW_OVERHEAD_BYTES
    for start, end in pairwise(
        find_run_boundaries((np.cumsum(sizes) - sizes) // chunk_bytes)
    ):
        yield [data.decode(errors="replace") for data in encoded[start:end].to_pylist()]


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def is_word_character(char: str) -> bool:
    """Return whether the character is a letter, combining mark or digit in any script."""
    return unicodedata.category(char)[0] in "LMN"


def lowercase_code_point(char: str) -> int:
    """Return the character's lowercase code point. It is always a single code point, so offsets stay valid."""
    return ord(char.lower()[0])


class CodePointBuffer:
    """The code points of several texts in one array, with `padding` newlines before each text and after the last."""

    def __init__(self, texts: Sequence[str], padding: int = 1):
        joined = ("\n" * padding).join(["", *texts, ""])
        self.codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
        self.text_starts = np.cumsum(
            [padding, *(len(text) + padding for text in texts)]
        )

    def translated(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through `func`, calling it once per distinct character."""
        lookup = np.bincount(self.codes)
        distinct_codes = np.flatnonzero(lookup)
        lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes.tolist()]
        return lookup.astype(dtype).take(self.codes)


class Tokens:
    """The tokens of several texts, in order. A token is a maximal run of characters of the same non-zero class.

    Token `i` covers the characters `starts[i]:ends[i]` and belongs to text `owners[i]`. Text `t` contains the
    tokens `bounds[t]:bounds[t + 1]`.
    """

    def __init__(
        self, codes: np.ndarray, char_classes: np.ndarray, text_starts: np.ndarray
    ):
        boundaries = find_run_boundaries(char_classes)
        token_runs = np.flatnonzero(char_classes[boundaries[:-1]])
        self.starts = boundaries[token_runs]
        self.ends = boundaries[token_runs + 1]
        self.bounds = np.searchsorted(self.starts, text_starts)
        self.owners = np.repeat(np.arange(len(text_starts) - 1), np.diff(self.bounds))
        self._text_starts = text_starts
        self._powers = np.cumprod(np.full(len(codes), HASH_MULTIPLIER, np.uint64))
        self._sums = np.cumsum(codes * self._powers)

    @classmethod
    def words(cls, texts: Sequence[str]) -> "Tokens":
        """Tokenise into lowercased runs of letters and digits."""
        buffer = CodePointBuffer(texts)
        codes = buffer.translated(
            lambda char: lowercase_code_point(char) if is_word_character(char) else 0,
            np.uint64,
        )
        return cls(codes, codes != 0, buffer.text_starts)

    @classmethod
    def words_and_signs(cls, texts: Sequence[str]) -> "Tokens":
        """Tokenise into runs of letters and digits and runs of other non-whitespace characters, preserving case."""
        buffer = CodePointBuffer(texts)
        char_classes = buffer.translated(
            lambda char: 0 if char.isspace() else 1 + is_word_character(char), np.uint8
        )
        return cls(buffer.codes.view(np.uint64), char_classes, buffer.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent polynomial hash of each character range. Ranges may have any length."""
        # Multiplying by these powers aligns all ranges at the end of the array; the modular inverse undoes that shift.
        aligned = (self._sums[ends - 1] - self._sums[starts - 1]) * self._powers[
            -starts
        ]
        return splitmix64_mix(aligned * pow(HASH_MULTIPLIER, -len(self._powers), 2**64))

    def hashes(self) -> np.ndarray:
        return self.hashes_between(self.starts, self.ends)

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first token index of every n-gram of `length` tokens within a single text."""
        token_hashes = self.hashes()
        count = max(len(self) - length + 1, 0)
        ngram_hashes = np.zeros(count, np.uint64)
        for offset in range(length):
            ngram_hashes = (
                ngram_hashes * HASH_MULTIPLIER + token_hashes[offset : offset + count]
            )
        start_indices = np.flatnonzero(self.owners[:count] == self.owners[length - 1 :])
        return splitmix64_mix(ngram_hashes[start_indices]), start_indices

    def span(self, first: int, last: int) -> tuple[int, int]:
        """Return the start and exclusive end of a token range, as code point offsets within its text."""
        text_start = self._text_starts[self.owners[first]]
        return int(self.starts[first] - text_start), int(self.ends[last] - text_start)

    def opens_text(self) -> np.ndarray:
        return np.diff(self.owners, prepend=-1) != 0

    def spans_of(self, mask: np.ndarray) -> list[list[tuple[int, int]]]:
        """Return, for each text, the spans of consecutive tokens selected by `mask`."""
        spans = [[] for _ in self.bounds[1:]]
        for start, end in pairwise(
            find_run_boundaries(np.where(mask, self.owners, -1))
        ):
            if mask[start]:
                spans[self.owners[start]].append(self.span(start, end - 1))
        return spans

    def touched_by(self, spans: Sequence[Sequence[tuple[int, int]]]) -> np.ndarray:
        """Return a mask of the tokens that overlap any of the spans given for their text."""
        mask = np.zeros(len(self), bool)
        for text_idx, text_spans in enumerate(spans):
            token_slice = slice(*self.bounds[text_idx : text_idx + 2])
            text_start = self._text_starts[text_idx]
            for start, end in text_spans:
                first = np.searchsorted(
                    self.ends[token_slice], text_start + start, "right"
                )
                mask[token_slice][
                    first : np.searchsorted(self.starts[token_slice], text_start + end)
                ] = True
        return mask
