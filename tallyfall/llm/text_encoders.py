"""Batch-encode texts to token ids using a Hugging Face ``tokenizers`` file."""

import string
from copy import copy
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyfall.llm.word_cache import (
    WordCache,
    to_python_strings,
    concat_token_ids,
    limit_tokenizer_threads,
)

# Latin-1 letters, which are precomposed and have simple case mappings.
_LOWERCASE_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_UPPERCASE_LETTERS = string.ascii_uppercase + "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"

_WORDS_PER_TEXT = 64


class TextEncoder:
    """Encode full texts with any tokenizer and append ``end_id``, with no other special tokens, truncation or padding."""

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text with the EOS id appended."""
        ids = self._ids_of(texts)
        offsets = ids.offsets.to_numpy()
        ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), ids_with_eos
        )

    def _ids_of(self, texts: pa.Array) -> pa.ListArray:
        return _encode_batch(self._tokenizer, to_python_strings(texts))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        limit_tokenizer_threads(1)
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class WordEncoder(TextEncoder):
    """Produce the same ids as ``TextEncoder`` several times faster by caching them per word.

    The tokenizer must lowercase, drop whitespace, split letters from punctuation and mark each word's last token;
    otherwise it is rejected. Each word is tokenized once, regardless of case and trailing punctuation.
    """

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        super().__init__(tokenizer_path, end_id)
        sample = pa.array(
            [
                f" {_LOWERCASE_LETTERS}{string.punctuation}\t{_UPPERCASE_LETTERS}.\r\nIt's  Easy, 42!"
            ]
        )
        encoder_copy = copy(self)
        if encoder_copy._ids_of(sample) != TextEncoder._ids_of(encoder_copy, sample):
            raise ValueError(f"{tokenizer_path} does not encode word by word")

    def _ids_of(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        unique_words = dict_encoded.dictionary.cast(pa.string())
        suffixes = pc.utf8_ltrim(unique_words, _LOWERCASE_LETTERS + _UPPERCASE_LETTERS)
        separated = pc.binary_join_element_wise(
            pc.utf8_lower(pc.ascii_rtrim(unique_words, string.punctuation)),
            suffixes,
            " ",
        )
        normalised = pc.if_else(
            _contains_only(suffixes, string.punctuation),
            pc.ascii_rtrim(separated, " "),
            unique_words,
        )
        parts = pc.split_pattern(normalised, " ")
        ids_per_unique_word = concat_token_ids(
            parts, self._known.look_up(parts.flatten())
        )
        return concat_token_ids(words, ids_per_unique_word.take(dict_encoded.indices))

    @cached_property
    def _known(self) -> WordCache:
        return WordCache(self._encode_parts)

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        """Encode each part. Lowercase words skip normalisation and are encoded in bulk, then split at word boundaries."""
        is_lowercase = pc.and_(
            _contains_only(parts, _LOWERCASE_LETTERS), pc.not_equal(parts, "")
        )
        lowercase = to_python_strings(parts.filter(is_lowercase))
        others = to_python_strings(parts.filter(pc.invert(is_lowercase)))
        texts = [
            " ".join(lowercase[i : i + _WORDS_PER_TEXT])
            for i in range(0, len(lowercase), _WORDS_PER_TEXT)
        ]
        ids = _encode_batch(self._unnormalised, texts).values
        offsets = np.append(
            0, np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        ).astype(np.int32)
        if len(offsets) != len(lowercase) + 1:
            return _encode_batch(self._tokenizer, to_python_strings(parts))
        all_ids = pa.concat_arrays(
            [
                pa.ListArray.from_arrays(offsets, ids),
                _encode_batch(self._tokenizer, others),
            ]
        )
        return all_ids.take(pc.sort_indices(pc.sort_indices(pc.invert(is_lowercase))))

    @cached_property
    def _unnormalised(self) -> Tokenizer:
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = self._tokenizer.pre_tokenizer
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of tokens with the model's end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return mask


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _contains_only(strings: pa.Array, characters: str) -> pa.BooleanArray:
    return pc.equal(pc.utf8_ltrim(strings, characters), "")
