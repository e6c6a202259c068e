"""Brute-force reference implementations of the exact operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from tests.llm.corpus import lower_ascii, split_words


def statistics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def repeated_spans(rows: list[tuple], window: int) -> list[list[tuple[int, int]]]:
    """For each (id, text), return the maximal byte spans covered by windows seen in a lower id."""
    rows = [
        (doc_id, b"" if doc_id is None else (text or "").encode())
        for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_id_by_window.setdefault(data[start : start + window], doc_id)
    spans = []
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if min_id_by_window[data[start : start + window]] < doc_id:
                duplicate_mask[start : start + window] = b"x" * window
        spans.append([run.span() for run in re.finditer(b"x+", duplicate_mask)])
    return spans


def gaps(text: str | None, spans: list[tuple[int, int]]) -> list[bytes]:
    data = (text or "").encode()
    offsets = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:end] for start, end in zip(offsets[::2], offsets[1::2])]


def contamination(texts: list, items: list[tuple], window: int = 13) -> list[tuple]:
    """Return (word count, matched word count, matched item ids, contaminated) for each text."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    results = []
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(tokenize, texts):
        hits, item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    item_ids |= matched_ids
        sorted_ids = sorted(map(str, item_ids - {None}))
        results.append(
            (
                len(words),
                len(hits),
                sorted_ids,
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return results


def shingles(text: str | None, width: int) -> frozenset:
    words = tuple(split_words(lower_ascii(text)))
    return frozenset(
        words[k : k + width] for k in range(max(len(words) - width + 1, bool(words)))
    )


def near_copy_groups(rows: list[tuple], width: int, percent: int) -> Counter:
    """Compare all pairs and return (id, shingle count, component id, kept) for each (id, text).

    The component id is the smallest document id in the connected component.
    """
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    candidates = [
        n
        for n, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[n]
    ]
    candidates.sort(key=lambda n: len(shingle_sets[n]))
    for i, a in enumerate(candidates):
        for b in candidates[i + 1 :]:
            if 100 * len(shingle_sets[a]) < percent * len(shingle_sets[b]):
                break
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= percent * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                components[a] |= components[b]
                for member in components[b]:
                    components[member] = components[a]
    component_ids = [
        min(rows[member][0] for member in members) for members in components
    ]
    return Counter(
        (doc_id, len(shingle_set), component_id, doc_id == component_id)
        for (doc_id, _), shingle_set, component_id in zip(
            rows, shingle_sets, component_ids
        )
    )
