"""Train a pair of zstandard dictionaries for binary text classification.

Toxic text differs from ordinary text in only a few words. Dictionaries optimized for compression differ mostly at
random in the remaining words, and that noise outweighs the signal. Both dictionaries therefore share a common
vocabulary, and each adds the words that are significantly more frequent in its class. Words are encoded as
eight-byte hashes, so matches cover whole words and save the same number of bytes regardless of word length.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
import zstandard

WINDOW_WORDS = 32

_CODE_BYTES = 8
_NUM_COMMON_WORDS = 32
_NUM_TYPICAL_WORDS = 8192
_NGRAM_BYTES = 7
# Minimum relative frequency ratio and log-likelihood ratio for an n-gram to count as typical of a class.
_MIN_RATIO, _MIN_EVIDENCE = 8.0, 10.0
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# zstandard leaves a window uncompressed unless it shrinks enough, which would hide a single match.
# This padding always compresses enough to prevent that.
_TAIL_PADDING = bytes(32)


def tokenize_words(text: bytes) -> list[bytes]:
    """Lowercase text and split it on whitespace and ASCII punctuation."""
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )


@dataclass(frozen=True)
class DictionaryPair:
    """Raw content of the ordinary and toxic dictionaries."""

    ordinary: bytes
    toxic: bytes


class WindowComparer:
    """Compares the compressed size of text windows under the two dictionaries."""

    def __init__(self, dictionaries: DictionaryPair) -> None:
        self._compressors = _compressor(dictionaries.ordinary), _compressor(
            dictionaries.toxic
        )

    def savings(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the bytes the toxic dictionary saves over the ordinary one per window of ``WINDOW_WORDS`` words."""
        encoded = _encode_words(words)
        size = WINDOW_WORDS * _CODE_BYTES
        windows = [
            encoded[start : start + size] + _TAIL_PADDING
            for start in range(0, len(encoded), size)
        ]
        ordinary, toxic = (
            np.fromiter(map(len, map(codec.compress, windows)), np.int64)
            for codec in self._compressors
        )
        return ordinary - toxic


class DictionaryTrainer:
    """Indexes the words of labelled examples once, to train dictionaries on any subset of them.

    Counts are pooled over shared byte n-grams, so rare variants of a class's typical words are also detected.
    """

    def __init__(self, examples: Sequence[tuple[int, bytes]]) -> None:
        vocab: dict[bytes, int] = {}
        self._labels = np.array([label for label, _ in examples])
        self._example_words = [
            _assign_word_ids(dict.fromkeys(tokenize_words(text)), vocab)
            for _, text in examples
        ]
        self._words = list(vocab)
        # Group near-duplicates by MinHash. Each group has a total weight of one and stays in a single fold.
        min_hashes = np.fromiter(
            (_min_shingle_hash(tokenize_words(text)) for _, text in examples), np.uint64
        )
        _, self.families, group_sizes = np.unique(
            min_hashes, return_inverse=True, return_counts=True
        )
        self._weights = 1 / group_sizes[self.families]

        ngram_hashes = (
            xxhash.xxh3_64_intdigest(ngram)
            for word in self._words
            for ngram in _extract_ngrams(word)
        )
        self._fragment = np.unique(
            np.fromiter(ngram_hashes, np.uint64), return_inverse=True
        )[1]
        self._word = np.repeat(
            np.arange(len(vocab)), [len(_extract_ngrams(word)) for word in self._words]
        )

    def train(self, mask: np.ndarray) -> DictionaryPair:
        """Train dictionaries on the examples selected by ``mask``, counting each word at most once per example."""
        ordinary, toxic = (
            self._count_words(mask & (self._labels == label)) for label in (0, 1)
        )
        if not ordinary.any() or not toxic.any():
            return DictionaryPair(b"", b"")
        common = self._most_frequent(
            np.minimum(ordinary / ordinary.sum(), toxic / toxic.sum()),
            _NUM_COMMON_WORDS,
        )
        typical = self._typical(ordinary, toxic), self._typical(toxic, ordinary)
        # Matches are encoded as offsets from the end, so put common words last to give them the same cost in both.
        return DictionaryPair(
            *(_encode_words(class_words[::-1] + common) for class_words in typical)
        )

    def _count_words(self, mask: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(self._words))
        for example_index in np.flatnonzero(mask):
            counts[self._example_words[example_index]] += self._weights[example_index]
        return counts

    def _typical(self, target: np.ndarray, other: np.ndarray) -> list[bytes]:
        prior = target.sum() / (target.sum() + other.sum())
        min_odds = _MIN_RATIO * prior / (1 - prior)
        target_freq, other_freq = (
            np.bincount(self._fragment, counts[self._word])
            for counts in (target, other)
        )
        llr = _log_likelihood_ratio_terms(
            target_freq, (target_freq + other_freq) * prior
        ) + _log_likelihood_ratio_terms(
            other_freq, (target_freq + other_freq) * (1 - prior)
        )
        is_typical_ngram = (target_freq >= min_odds * other_freq) & (
            llr >= _MIN_EVIDENCE
        )
        has_typical_ngram = (
            np.bincount(self._word, is_typical_ngram[self._fragment]) > 0
        )
        return self._most_frequent(
            target * (has_typical_ngram & (target >= min_odds * other)),
            _NUM_TYPICAL_WORDS,
        )

    def _most_frequent(self, counts: np.ndarray, limit: int) -> list[bytes]:
        return [
            self._words[word_id]
            for word_id in np.argsort(-counts, kind="stable")[:limit]
            if counts[word_id]
        ]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # The faster strategies index only part of a dictionary, so they miss matches unpredictably.
    params = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=17,
        chain_log=17,
        search_log=5,
        min_match=6,
        strategy=zstandard.STRATEGY_GREEDY,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + _TAIL_PADDING, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _encode_words(words: Sequence[bytes]) -> bytes:
    return b"".join(map(xxhash.xxh3_64_digest, words))


def _assign_word_ids(words: Sequence[bytes], vocab: dict[bytes, int]) -> np.ndarray:
    return np.array([vocab.setdefault(word, len(vocab)) for word in words], np.int32)


def _min_shingle_hash(words: list[bytes]) -> int:
    shingles = map(b" ".join, zip(words, words[1:], words[2:], words[3:]))
    return min(
        map(xxhash.xxh3_64_intdigest, shingles),
        default=xxhash.xxh3_64_intdigest(b" ".join(words)),
    )


def _extract_ngrams(word: bytes) -> set[bytes]:
    padded = b"<%b>" % word
    return {
        padded,
        *(
            padded[start : start + _NGRAM_BYTES]
            for start in range(len(padded) - _NGRAM_BYTES + 1)
        ),
    }


def _log_likelihood_ratio_terms(
    observed: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    return observed * np.log(
        np.divide(observed, expected, out=np.ones_like(expected), where=observed > 0)
    )
