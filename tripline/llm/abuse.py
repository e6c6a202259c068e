"""Detect abusive terms in a batch of texts and use context to distinguish use from mention."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
)
from tripline.llm.lexicon import NO_MATCH, Trie
from tripline.llm.texts import NOT_ASCII_PUNCTUATION, TextBatch, byte_class

CONTEXT_WORDS = 4
# A stem is a word prefix followed by a hyphen. It matches any longer word with that prefix.
STEM_MARK = "-"

_STEM_CHARS = (4, 5, 6, 7)
# About one word in a thousand is abusive, so the evidence must outweigh that prior.
_LOG_ODDS_THRESHOLD = 7.0
# Prior confidence in a match at edit distance 0, 1 and 2, before adjusting for labels.
_MATCH_CONFIDENCE = np.array([1.0, 0.9, 0.5])

# Cue words for reported speech and direct address in English, German, French and Spanish.
_REPORTING_WORDS = (
    "said says wrote called quote quoted word term slur insult "
    "sagte schrieb nannte wort begriff zitat "
    "dit écrit traité mot terme insulte "
    "dijo escribió llamó palabra término insulto"
).split()
_SECOND_PERSON_WORDS = (
    "you your yourself du dich dein deine tu toi vous tú usted eres".split()
)
# Baseline log odds that a term is used abusively, and the adjustment for each context cue.
_PLAIN = 2.5
_QUOTED = -4.0
_REPORTED = -3.0
_ADDRESSED = 2.0

# Each alternative starts with a literal byte, which lets the regex engine skip ahead.
_QUOTATION = re.compile(
    r'"[^"\n]{1,400}"|“.{1,400}?”|„.{1,400}?“|«.{1,400}?»|\n>.*'.encode(),
)
_MULTIBYTE_PUNCTUATION = {
    2: re.compile(rb"\xC2[\x80-\xBF]"),
    3: re.compile(rb"\xE2\x80[\x80-\xBF]"),
}
_OBFUSCATION_CHARS = byte_class(rb"[@$!*]")
# Maps leetspeak digits and symbols to the letters they replace.
_DEOBFUSCATION_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")


class TokenizedBatch:
    """A batch of texts encoded as token IDs (`numbers`) into a normalized `vocabulary`."""

    def __init__(self, column: pa.Array):
        self.texts = texts = TextBatch(column, lower_ascii=True)
        word_mask = texts.marks(NOT_ASCII_PUNCTUATION).copy()
        for width, pattern in _MULTIBYTE_PUNCTUATION.items():
            starts = np.fromiter(
                (match.start() for match in pattern.finditer(texts.raw)), np.int64
            )
            word_mask[starts[:, None] + np.arange(width)] = False
        word_mask[1:-1] |= (
            texts.marks(_OBFUSCATION_CHARS)[1:-1] & word_mask[:-2] & word_mask[2:]
        )
        self.words = texts.words(word_mask)
        tokens = texts.cut(self.words.starts, self.words.ends).dictionary_encode()
        lowercased = pc.utf8_lower(tokens.dictionary.cast(pa.string()))
        _, offsets, data = lowercased.buffers()
        deobfuscated = pa.py_buffer(data.to_pybytes().translate(_DEOBFUSCATION_TABLE))
        normalized = pa.StringArray.from_buffers(
            len(lowercased), offsets, deobfuscated
        ).dictionary_encode()
        self.vocabulary = normalized.dictionary
        self.numbers = normalized.indices.to_numpy()[tokens.indices.to_numpy()]

    def abuse_chances(self, hit_indices: np.ndarray) -> np.ndarray:
        """Return the probability that each hit is used abusively rather than just mentioned."""
        doc_offsets = lengths_to_offsets(self.words.counts)
        byte_offsets = self.words.starts[hit_indices]
        doc_indices = self.texts.owners(byte_offsets)
        context_indices = hit_indices[:, None] + np.arange(
            -CONTEXT_WORDS, CONTEXT_WORDS + 1
        )
        window = self.numbers[
            context_indices.clip(
                doc_offsets[doc_indices, None], doc_offsets[doc_indices + 1, None] - 1
            )
        ]

        def has_any(cues: list[str]) -> np.ndarray:
            is_cue = pc.is_in(self.vocabulary.take(window.ravel()), pa.array(cues))
            return (
                is_cue.to_numpy(zero_copy_only=False).reshape(window.shape).any(axis=1)
            )

        # Prepend a newline so the first text can start with a block quote, like the others.
        quotations = (
            _QUOTATION.finditer(b"\n" + self.texts.raw) if len(hit_indices) else ()
        )
        quote_bounds = [bound - 1 for match in quotations for bound in match.span()]
        is_quoted = np.searchsorted(quote_bounds, byte_offsets, "right") % 2
        log_odds = (
            _PLAIN
            + _QUOTED * is_quoted
            + _REPORTED * has_any(_REPORTING_WORDS)
            + _ADDRESSED * has_any(_SECOND_PERSON_WORDS) * (1 - is_quoted)
        )
        return 1 / (1 + np.exp(-log_odds))

    def document_counts(self, toxic_labels: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield the `toxic` and `clean` document frequencies of each `word` and stem.

        A stem's counts are summed over its words, so a stem with many variants in toxic texts
        can be detected from only a few documents.
        """
        pairs = np.sort(
            (self.numbers.astype(np.int64) << 32)
            + lengths_to_segment_ids(self.words.counts)
        )
        token_ids, doc_indices = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
        toxic_counts = np.bincount(
            token_ids[toxic_labels[doc_indices] == 1], minlength=len(self.vocabulary)
        )
        clean_counts = (
            np.bincount(token_ids, minlength=len(self.vocabulary)) - toxic_counts
        )
        for forms in _with_stems(self.vocabulary):
            encoded = forms.dictionary_encode(null_encoding="encode")
            counts = {"word": encoded.dictionary}
            for name, doc_freqs in [("toxic", toxic_counts), ("clean", clean_counts)]:
                counts[name] = np.bincount(
                    encoded.indices.to_numpy(), doc_freqs
                ).astype(np.int64)
            yield pa.record_batch(counts).drop_null()


def _with_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length (null unless the word is longer)."""
    yield words
    for stem_length in _STEM_CHARS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), STEM_MARK, ""
        )
        yield pc.if_else(pc.greater(pc.utf8_length(words), stem_length), stems, None)


def nearest_terms(trie: Trie, words: pa.Array) -> tuple[np.ndarray, ...]:
    """Apply `Trie.nearest_other` to an Arrow array of words."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
        0
    ].as_py()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return trie.nearest_other(
        code_points, pc.utf8_length(words).to_numpy().astype(np.int64)
    )


def misspelling_distances(trie: Trie, words: pa.Array) -> np.ndarray:
    """Return only the edit distances from `nearest_terms`."""
    return nearest_terms(trie, words)[0]


def abuse_log_odds(toxic_counts, clean_counts, toxic_rate: float):
    """Compute the log odds that a word is abusive from its document counts (arrays or columns).

    Assumes that 95% of the documents containing an abusive word are toxic, while documents
    containing any other word are toxic at the base rate, `toxic_rate`.
    """
    toxic_weight, clean_weight = np.log(
        [0.95 / toxic_rate, 0.05 / (1 - toxic_rate)]
    ).tolist()
    return (
        toxic_counts * toxic_weight + clean_counts * clean_weight - _LOG_ODDS_THRESHOLD
    )


def is_abusive(toxic_counts, clean_counts, is_stem, toxic_rate: float):
    """Return whether the counts mark a word as abusive. Stems must also be at least 95% toxic."""
    return (abuse_log_odds(toxic_counts, clean_counts, toxic_rate) >= 0) & (
        ~is_stem | (toxic_counts >= 19 * clean_counts)
    )


def _count_distinct_words(
    entries: np.ndarray, token_ids: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """For each lexicon entry of each hit, count the distinct words it matches in that document."""
    is_first = np.zeros(entries.shape, bool)
    is_first[:, np.unique((doc_indices << 32) + token_ids, return_index=True)[1]] = True
    group_keys, group_ids = np.unique(
        (doc_indices << 32) + entries, return_inverse=True
    )
    return np.bincount(group_ids[is_first], minlength=len(group_keys))[group_ids]


class Lexicon:
    """Abusive terms and stems, plus similar words that the labels show to be benign.

    `counts` holds the `toxic` and `clean` document frequencies of each `word`. The seed terms in
    `given` need no counts.

    An unseen word close to a term may be a misspelling or just a rare word. The probability varies
    by term and is estimated from singletons: words that occur in exactly one labelled document
    are the best proxy for unseen words (Good, 1953).
    """

    def __init__(
        self, trie: Trie, counts: pa.Table, given: Iterable[str], toxic_rate: float
    ):
        self._trie, self._toxic_share = trie, toxic_rate
        self._given = pa.array(sorted(given), pa.string())
        self._words = counts["word"].combine_chunks()
        # The last element is a sentinel for out-of-vocabulary words.
        self._toxic, self._clean = (
            np.append(counts[x].to_numpy(), 0) for x in ("toxic", "clean")
        )
        # Singleton counts, indexed by document label, edit distance and nearest term.
        self._seen_once = np.zeros((2, NO_MATCH + 1, max(trie.size, 1)), np.int32)
        singletons = np.flatnonzero(self._toxic + self._clean == 1)
        indices = self._toxic[singletons], *nearest_terms(
            trie, self._words.take(singletons)
        )
        np.add.at(self._seen_once, indices, 1)

    def features(
        self, column: pa.Array, train_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute seven features per text from its lexicon matches.

        The first three are log counts of abusive uses: overall, at edit distance 1 and at edit
        distance 2. The next three are the scaled square roots of their per-word rates, and the last
        is the log count of mentions. For texts the lexicon was built from, pass `train_labels` to
        get leave-one-out features.
        """
        batch = TokenizedBatch(column)
        hit_indices, doc_indices, distances, confidence = self._find(
            batch, train_labels
        )
        abuse_probs = batch.abuse_chances(hit_indices)
        abuse_counts = np.zeros((len(column), NO_MATCH))
        np.add.at(abuse_counts, (doc_indices, distances), abuse_probs * confidence)
        abuse_counts[:, 0] = abuse_counts.sum(axis=1)
        abuse_rates = abuse_counts / (batch.words.counts[:, None] + 10)
        mention_counts = np.bincount(
            doc_indices, (abuse_probs < 0.5) * confidence, len(column)
        )
        return np.column_stack(
            [
                np.log1p(abuse_counts),
                10 * np.sqrt(abuse_rates),
                np.log1p(mention_counts),
            ]
        )

    def _find(
        self, batch: TokenizedBatch, train_labels: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return each exact or fuzzy match's word index, document, edit distance and confidence."""
        forms = _with_stems(batch.vocabulary)
        entries = np.stack(
            [pc.index_in(x, self._words).fill_null(-1).to_numpy() for x in forms]
        )
        is_seed = pc.is_in(batch.vocabulary, self._given).to_numpy(zero_copy_only=False)
        distances, term_ids = nearest_terms(self._trie, batch.vocabulary)
        is_candidate = (entries >= 0).any(axis=0) | (distances < NO_MATCH)
        maybe_abusive = self._clean[entries[0]] <= self._toxic[entries[0]] + 1
        hit_indices = np.flatnonzero(
            (is_seed | is_candidate & maybe_abusive)[batch.numbers]
        )

        token_ids = batch.numbers[hit_indices]
        doc_indices = batch.texts.owners(batch.words.starts[hit_indices])
        entries = entries[:, token_ids]
        n_toxic = self._toxic[entries]
        n_clean = self._clean[entries]
        singleton_counts = self._seen_once[:, distances[token_ids], term_ids[token_ids]]
        if train_labels is not None:
            singleton_counts = singleton_counts - np.stack([n_clean[0], n_toxic[0]]) * (
                n_toxic[0] + n_clean[0] == 1
            )
            n_held_out = (entries >= 0) * _count_distinct_words(
                entries, token_ids, doc_indices
            )
            n_toxic = n_toxic - n_held_out * train_labels[doc_indices]
            n_clean = n_clean - n_held_out * (1 - train_labels[doc_indices])
        is_stem = np.arange(len(entries))[:, None] > 0
        is_term = is_abusive(n_toxic, n_clean, is_stem, self._toxic_share).any(axis=0)
        conditions = [is_seed[token_ids], n_clean[0] > n_toxic[0], is_term]
        hit_distances = np.select(conditions, [0, NO_MATCH, 0], distances[token_ids])
        is_match = hit_distances < NO_MATCH
        hit_distances, (clean_singletons, toxic_singletons) = (
            hit_distances[is_match],
            singleton_counts[:, is_match],
        )
        confidence = (toxic_singletons + _MATCH_CONFIDENCE[hit_distances]) / (
            toxic_singletons + clean_singletons + 1
        )
        return (
            hit_indices[is_match],
            doc_indices[is_match],
            hit_distances,
            np.where(hit_distances > 0, confidence, 1),
        )
