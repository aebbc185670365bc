"""Kernels for operations with no Spark built-in. This is the only code that runs in Python workers.

The module is pickled by value with the tasks that use it, so executors do not need the package installed.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CHUNK = 100
# The LCS upper bound is only worth computing if it can skip more than this many characters.
_MIN_LENGTH_FOR_PRUNING = 48
# One bit of each 64-bit word is reserved for the carry.
_WORD_BITS = 63
_WORD_MASK = np.uint64(2**_WORD_BITS - 1)
_MASKS_AT_ONCE = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# IDNA 2008: characters exempt from standard case folding, the Unicode categories allowed in a label,
# and the bidi classes allowed in a right-to-left label.
_CASEFOLD_EXCEPTIONS = {"ß": "ß", "ẞ": "ß", "ς": "ς"}
_LABEL_CATEGORIES = {"Ll", "Lm", "Lo", "Mc", "Mn", "Nd"}
_RTL_BIDI_CLASSES = {"AL", "AN", "EN", "ES", "NSM", "R"}


def common_subsequence_lengths(
    left: pa.Array, right: pa.Array, least_share: float = 0
) -> pa.Array:
    """Return each pair's longest common subsequence (LCS) length, using the bit-parallel method (Hyyrö 2004).

    A long pair may be pruned and return null if its LCS cannot reach `least_share` of its mean
    length. The bound holds because truncating both strings by n characters shortens the LCS by at most n.
    """
    code_points, lengths = _to_code_points(pa.concat_arrays([left, right]))
    letters = np.cumsum(np.bincount(code_points) > 0)[code_points]
    starts = (np.cumsum(lengths) - lengths).reshape(2, -1)
    lengths = lengths.reshape(2, -1)
    is_candidate = pc.and_(left.is_valid(), right.is_valid()).to_numpy(
        zero_copy_only=False
    )

    tail_len = lengths.min(axis=0) * 3 // 4
    min_lcs = least_share * lengths.mean(axis=0)
    prunable = (
        is_candidate & (_MIN_LENGTH_FOR_PRUNING < tail_len) & (tail_len < min_lcs)
    )
    is_candidate &= ~prunable | (
        _compute_lcs_lengths(letters, starts, (lengths - tail_len) * prunable)
        + tail_len
        >= min_lcs
    )
    return pa.array(
        _compute_lcs_lengths(letters, starts, lengths * is_candidate),
        mask=~is_candidate,
    )


def _compute_lcs_lengths(
    letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute LCS lengths, longest pairs first, in batches that bound the size of the match-mask table."""
    n_words = -(-lengths[0] // _WORD_BITS)
    n_symbols = letters.max(initial=0) + 1
    pairs = np.flatnonzero(lengths.all(axis=0))
    pairs = pairs[np.argsort(-(n_words + lengths[1])[pairs])]
    lcs_lengths = np.zeros(len(n_words), np.int64)
    for batch in np.split(
        pairs,
        np.flatnonzero(np.diff(np.cumsum(n_words[pairs]) * n_symbols // _MASKS_AT_ONCE))
        + 1,
    ):
        if len(batch):
            lcs_lengths[batch] = _bit_parallel_lcs(
                letters, n_symbols, starts[:, batch], lengths[:, batch], n_words[batch]
            )
    return lcs_lengths


def _bit_parallel_lcs(
    letters: np.ndarray,
    n_symbols: int,
    starts: np.ndarray,
    lengths: np.ndarray,
    n_words: np.ndarray,
) -> np.ndarray:
    """Compute LCS lengths for a batch of pairs, with one vector lane per machine word of each left string.

    Each lane reads one character of its right string per step and lags the previous lane by one step,
    so that its carry is ready. Symbol 0 is padding and matches nothing.
    """
    first_lane = np.cumsum(n_words) - n_words
    n_steps = lengths[1] + n_words - 1
    pair_idx, pos = _segment_indices(lengths[0])
    masks = np.zeros(n_words.sum() * n_symbols, np.uint64)
    mask_idx = (first_lane[pair_idx] + pos // _WORD_BITS) * n_symbols + letters[
        starts[0][pair_idx] + pos
    ]
    np.add.at(masks, mask_idx, (1 << pos % _WORD_BITS).view(np.uint64))

    # Zero-pad each right string on both sides for lanes that start late or finish early.
    right_starts = np.cumsum(n_steps + n_words) - n_steps
    pair_idx, pos = _segment_indices(lengths[1])
    padded_right = np.zeros((n_steps + n_words).sum(), np.int64)
    padded_right[right_starts[pair_idx] + pos] = letters[starts[1][pair_idx] + pos]

    pair_idx, pos = _segment_indices(n_words)
    read_offsets = right_starts[pair_idx] - pos
    mask_offsets = np.arange(len(pair_idx)) * n_symbols
    carry_mask = (pos > 0).astype(np.uint64)
    unmatched = np.full(len(pair_idx), _WORD_MASK)
    carries = np.zeros(len(pair_idx) + 1, np.uint64)
    for step, n_active in enumerate(
        np.searchsorted(-n_steps[pair_idx], -np.arange(n_steps[0]))
    ):
        state = unmatched[:n_active]
        matches = state & masks.take(
            mask_offsets[:n_active] + padded_right[step:].take(read_offsets[:n_active])
        )
        total = state + matches + (carries[:n_active] & carry_mask[:n_active])
        carries[1 : n_active + 1] = total >> _WORD_BITS
        unmatched[:n_active] = total & _WORD_MASK | state ^ matches
    return n_words * _WORD_BITS - np.add.reduceat(
        np.bitwise_count(unmatched).astype(np.int64), first_lane
    )


def readings(texts: pa.Array, classes: pa.Array, kept: pa.Array) -> pa.Array:
    """Split the alphabet into `classes` buckets and hash each text filtered to every combination of `kept` buckets."""
    configs, config_ids = np.unique(
        np.column_stack([classes, kept]), axis=0, return_inverse=True
    )
    hash_lists = []
    for config_id, (class_count, kept_count) in enumerate(configs):
        code_points, lengths = _to_code_points(texts.filter(config_ids == config_id))
        offsets = np.append(0, np.cumsum(lengths))
        class_ids = code_points % class_count
        columns = []
        for subset in combinations(range(class_count), kept_count):
            selected = np.flatnonzero(
                np.isin(np.arange(class_count), subset)[class_ids]
            )
            ends = np.searchsorted(selected, offsets)
            mixed = (
                _segment_indices(np.diff(ends))[1] + 1 << 21 | code_points[selected]
            ).view(np.uint64) * _HASH_MULTIPLIER
            columns.append(
                np.diff(
                    np.append(np.uint64(0), np.cumsum((mixed ^ mixed >> 29) * mixed))[
                        ends
                    ]
                )
            )
        hashes = pa.FixedSizeListArray.from_arrays(
            np.column_stack(columns).ravel().view(np.int64), len(columns)
        )
        hash_lists.append(hashes.cast(pa.list_(pa.int64())))
    return pa.concat_arrays(hash_lists).take(
        np.argsort(np.argsort(config_ids, kind="stable"))
    )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and each string's length. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.string())
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), "<i4"), pc.utf8_length(
        texts
    ).to_numpy().astype(np.int64)


def _segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and position within its segment, given consecutive segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - (np.cumsum(sizes) - sizes)[segment_ids],
    )


def ascii_domains(domains: pa.Array) -> pa.Array:
    """Encode domain names as ASCII (IDNA 2008) after case and width folding. Unencodable names become null."""

    def encode(domain: str) -> str | None:
        folded = "".join(
            _CASEFOLD_EXCEPTIONS.get(char) or char.casefold()
            for char in unicodedata.normalize("NFKC", domain)
        )
        labels = [
            _to_ascii_label(label)
            for label in unicodedata.normalize("NFC", folded)
            .replace("。", ".")
            .split(".")
        ]
        return None if None in labels else ".".join(labels)

    dict_array = domains.dictionary_encode()
    return pa.array(map(encode, dict_array.dictionary.to_pylist()), pa.string()).take(
        dict_array.indices
    )


def _to_ascii_label(label: str) -> str | None:
    if label.startswith("xn--"):
        try:
            decoded = label[4:].encode("ascii").decode("punycode")
        except UnicodeError:
            return None
        return (
            label
            if not decoded.isascii() and _to_ascii_label(decoded) == label
            else None
        )
    if label.isascii():
        return label
    categories = [unicodedata.category(char) for char in label.replace("-", "")]
    has_valid_chars = _LABEL_CATEGORIES.issuperset(categories) and not categories[
        0
    ].startswith("M")
    if not (
        has_valid_chars
        and unicodedata.is_normalized("NFKC", label)
        and _satisfies_bidi_rule(label)
    ):
        return None
    return "xn--" + label.encode("punycode").decode("ascii")


def _satisfies_bidi_rule(label: str) -> bool:
    """Return whether the label satisfies the bidi rule for right-to-left scripts (RFC 5893)."""
    bidi_classes = [unicodedata.bidirectional(char) for char in label]
    if {"AL", "AN", "R"}.isdisjoint(bidi_classes):
        return True
    mixes_digits = {"AN", "EN"}.issubset(bidi_classes)
    return (
        bidi_classes[0] in ("AL", "R")
        and _RTL_BIDI_CLASSES.issuperset(bidi_classes)
        and not mixes_digits
    )


def local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each bounded chunk of edges, map every node to the lowest-ranked node in its connected component."""
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("a", "b") for batch in chunk]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [batch[column] for column in ("a_rank", "b_rank") for batch in chunk]
        )
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[codes], 2)

        roots = np.arange(len(ranks))
        while (a != b).any():
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            a, b = roots[a], roots[b]

        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "leader": nodes.take(roots),
                "rank": ranks[rank_order][roots],
            }
        )
