"""Measures of one text, from which quality rules and the quality classifier judge it."""

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import compress, islice
from operator import eq

import numpy as np

_WHITESPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = string.punctuation.encode()


def iter_word_ngrams(words: Sequence[bytes], n: int) -> Iterator[tuple[bytes, ...]]:
    """Iterate over all n-grams of ``n`` consecutive words."""
    return zip(*(islice(words, offset, None) for offset in range(n)), strict=False)


class TextStats:
    """Lazily computed statistics for one text. Words are split on ASCII whitespace."""

    def __init__(self, text: str) -> None:
        self.n_chars = len(text)
        self.data = text.encode()

    def count(self, characters: bytes) -> int:
        """Count occurrences of the given ASCII characters in the text."""
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        """All words in order."""
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The total number of code points across all words."""
        return self.n_chars - self.count(_WHITESPACE)

    @cached_property
    def n_symbols(self) -> int:
        """The number of symbols typical of markup and tables rather than prose."""
        return self.count(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a duplicated 5-gram, including its first occurrence.

        Only 5-grams with a duplicate hash are stored and compared, which keeps this cheap for long texts.
        """
        hashes = np.fromiter(map(hash, iter_word_ngrams(self.words, 5)), np.int64)
        sorted_hashes = np.sort(hashes)
        duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if not len(duplicate_hashes):
            return 0
        is_candidate = (
            duplicate_hashes.take(
                np.searchsorted(duplicate_hashes, hashes), mode="clip"
            )
            == hashes
        ).tobytes()
        ngram_counts = Counter(compress(iter_word_ngrams(self.words, 5), is_candidate))
        n_covered = end = 0
        for start, ngram in compress(
            enumerate(iter_word_ngrams(self.words, 5)), is_candidate
        ):
            if ngram_counts[ngram] > 1:
                n_covered += start + 5 - max(start, end)
                end = start + 5
        return n_covered

    @property
    def n_stutters(self) -> int:
        """The number of words identical to the preceding word."""
        return sum(map(eq, self.words, islice(self.words, 1, None)))

    @property
    def n_bare_marks(self) -> int:
        """The number of words consisting only of ASCII punctuation."""
        return self.n_words - len(self.data.translate(None, _PUNCTUATION).split())

    @property
    def n_capitals(self) -> int:
        """The number of uppercase ASCII letters."""
        return self.count(string.ascii_uppercase.encode())
