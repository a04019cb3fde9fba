"""Approximate matching of item segments in texts, using a q-gram filter and local alignment.

By the q-gram lemma, a segment of m characters that matches with k edits preserves at least
m + 1 - q (k + 1) of its q-grams, and these lie on k + 1 adjacent diagonals. Bands of diagonals
overlap by k, so one band contains them all. Hits are counted in a sliding window along each band,
so the filter has no false negatives, wherever in the item a match starts (Rasmussen et al., 2006).
The q-grams that pass seed alignments, which are extended in both directions to the furthest point
reachable with each edit count (Ukkonen, 1985).

Segments repeated within an item are indexed once, and extension is capped at a few segment lengths.
Runtime is therefore linear in the text length, even for periodic text matching a very long item.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from opslake.llm.arrays import (
    spans_to_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_fingerprints,
    runs,
    window_fingerprints,
)
from opslake.llm.texts import lowercase_code_points

_SPACE, _BETWEEN_TEXTS = 0x20, 0x110000
_ITEM_SEPARATOR = "\0"
_MAX_HITS = 1_000_000
_ALIGNMENT_BATCH_SIZE = 20_000
_COMPARISON_BATCH_SIZE = 1_000_000
_SEGMENTS_PER_EXTENSION = 4
# A reported span includes an extra edit only if that extends it by more than this many characters.
_EDIT_PENALTY = 3


class NormalisedText:
    """A batch of lowercased texts, with each non-alphanumeric run collapsed to a single space.

    In ``codes``, each text is padded on both sides with ``gap`` sentinels that match nothing.
    """

    def __init__(self, texts: pa.Array, gap: int):
        lowercased, self._text_starts = lowercase_code_points(texts, str.isalnum)
        keep_mask = lowercased > 0
        keep_mask[1:] |= lowercased[:-1] > 0
        self._origins = np.flatnonzero(keep_mask)
        self._bounds = np.searchsorted(self._origins, self._text_starts)
        self._shifts = gap * np.arange(1, len(self._bounds) + 1)
        normalised = np.maximum(lowercased[self._origins], _SPACE)
        self.codes = np.insert(normalised, np.repeat(self._bounds, gap), _BETWEEN_TEXTS)

    def strings(self) -> list[str]:
        """Return the normalised texts as strings."""
        spans = zip(
            self._bounds[:-1] + self._shifts[:-1], self._bounds[1:] + self._shifts[:-1]
        )
        return [
            self.codes[start:end].tobytes().decode("utf-32-le").strip()
            for start, end in spans
        ]

    def locate(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Map spans of ``codes`` to a text index and original start and end code point offsets."""
        text_idx = (
            np.searchsorted(self._bounds + self._shifts, (starts + ends) // 2, "right")
            - 1
        )
        first = np.maximum(starts - self._shifts[text_idx], self._bounds[text_idx])
        last = (
            np.minimum(ends - self._shifts[text_idx], self._bounds[text_idx + 1] - 1)
            - 1
        )
        text_start = self._text_starts[text_idx]
        return (
            text_idx,
            self._origins[first] - text_start,
            self._origins[last] + 1 - text_start,
        )


class QGramIndex:
    """A q-gram index over normalised items.

    Searches for every item segment whose length is within the (min, max) bounds ``segment_chars``.
    Shorter items must match in full, as must all items if no bounds are given.

    The q-gram lemma gives no guarantee once the edits could affect every q-gram, so ``q`` is
    reduced as needed to allow every segment its full edit budget.
    """

    def __init__(
        self,
        items: Sequence[str],
        q: int,
        error_rate: float,
        segment_chars: tuple[int, int] | None = None,
    ):
        self._lengths = np.array([len(item) for item in items])
        self._shortest, self._longest = segment_chars or (int(self._lengths.max()),) * 2
        self._begins = lengths_to_offsets(self._lengths + 1)[:-1] + 1
        joined = _ITEM_SEPARATOR.join(["", *items, ""])
        self._codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)

        sizes = np.arange(self._longest + 1)
        max_sizes = np.minimum(self._lengths, self._longest)
        self._allowed = np.round(sizes * error_rate, 9).astype(int)
        search_sizes = np.union1d(max_sizes, sizes[self._shortest : max_sizes.max()])
        self._q = q = min(
            q, int((search_sizes // (self._allowed[search_sizes] + 1)).min())
        )
        self.budgets = self._allowed[max_sizes]
        min_hits = (sizes + 1 - q * (self._allowed + 1)).astype(np.int32)
        min_hits[self._shortest :] = np.minimum.accumulate(min_hits[self._shortest :])
        self._needed = np.repeat(min_hits[max_sizes], self._lengths + 1)
        self._overlap = int(self.budgets.max())
        self._stride = 2 * self._overlap + 1
        self._reach = self._longest + self._overlap
        self._extension = _SEGMENTS_PER_EXTENSION * self._longest

        positions = self._places_to_index()
        fingerprints = window_fingerprints(self._codes, q)[positions]
        order = np.argsort(fingerprints)
        self._prints = fingerprints[order]
        self._place = positions.astype(np.int32)[order]
        self._maybe_indexed = np.zeros(1 << (16 * len(fingerprints)).bit_length(), bool)
        self._maybe_indexed[self._slots(fingerprints)] = True

    def find(self, texts: pa.Array) -> np.ndarray:
        """Return one (text, item, start, end, edits) column per match; they may repeat or overlap."""
        normalised = NormalisedText(texts, gap=self._overlap + 1)
        matches = [np.empty((5, 0), np.int64)]
        for hits in self._hits(normalised.codes):
            positions, diagonals = self._seeds(*hits)
            for offset in range(0, len(positions), _ALIGNMENT_BATCH_SIZE):
                batch = slice(offset, offset + _ALIGNMENT_BATCH_SIZE)
                item_idx, starts, ends, edits = self._align(
                    normalised.codes, positions[batch], diagonals[batch]
                )
                starts += normalised.codes[starts] == _SPACE
                ends -= normalised.codes[ends - 1] == _SPACE
                text_idx, start, end = normalised.locate(starts, ends)
                matches.append(np.array([text_idx, item_idx, start, end, edits]))
        return np.concatenate(matches, axis=1)

    def _places_to_index(self) -> np.ndarray:
        """Return q-gram positions in the first occurrence of each max-length segment per item."""
        widths = np.minimum(self._lengths, self._longest)
        counts = self._lengths - widths + 1
        starts = concat_ranges(self._begins, counts)
        items = parent_indices(counts)
        if counts.max() > 1:
            fingerprints = window_fingerprints(
                np.pad(self._codes, (0, self._longest)), self._longest
            )
            _, first = np.unique(
                row_fingerprints(fingerprints[starts], items), return_index=True
            )
            starts, items = starts[first], items[first]
        ends = starts + widths[items] - self._q + 1
        return np.flatnonzero(spans_to_mask(starts, ends, len(self._codes)))

    def _slots(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints & np.uint64(len(self._maybe_indexed) - 1)).view(np.int64)

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the item positions and diagonals of q-gram hits, in overlapping chunks of text."""
        fingerprints = window_fingerprints(codes, self._q)
        positions = np.flatnonzero(self._maybe_indexed[self._slots(fingerprints)])
        first = np.searchsorted(self._prints, fingerprints[positions])
        counts = np.searchsorted(self._prints, fingerprints[positions], "right") - first
        for start, length in zip(*runs(np.cumsum(counts) // _MAX_HITS)):
            chunk = slice(
                start,
                np.searchsorted(positions, positions[start + length - 1] + self._reach),
            )
            item_positions = self._place[concat_ranges(first[chunk], counts[chunk])]
            yield item_positions, np.repeat(
                positions[chunk], counts[chunk]
            ) - item_positions

    def _seeds(
        self, positions: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select hits that meet the count threshold in a band, one per run and extension length."""
        # Pack the band, position and diagonal offset within the band into one integer to sort fast.
        position_bits = (len(self._codes) + self._longest).bit_length()
        offset_bits = (self._stride + self._overlap).bit_length()
        band, offset = np.divmod(diagonals, self._stride)
        keys = (band << position_bits | positions) << offset_bits | offset
        lower_band_delta = self._stride - (1 << (position_bits + offset_bits))
        keys = np.sort(
            np.concatenate([keys, keys[offset < self._overlap] + lower_band_delta])
        )

        band_positions = keys >> offset_bits
        positions = band_positions & ((1 << position_bits) - 1)
        ends = np.arange(len(keys)) + self._needed[positions]
        in_window = (
            band_positions.take(ends - 1, mode="clip") - band_positions
            <= self._longest - self._q
        )
        starts = np.flatnonzero(in_window & (ends <= len(keys)))
        mask = spans_to_mask(starts, ends[starts], len(keys))

        keys = keys[mask]
        band = band_positions[mask] >> position_bits
        positions = positions[mask]
        diagonals = band * self._stride + (keys & ((1 << offset_bits) - 1))
        order = np.lexsort((positions, diagonals))
        positions = positions[order]
        diagonals = diagonals[order]
        is_run_start = np.ones(len(positions), bool)
        is_run_start[1:] = (np.diff(diagonals) != 0) | (np.diff(positions) > 1)
        is_seed = (
            concat_ranges(0, runs(np.cumsum(is_run_start))[1]) % self._extension == 0
        )
        return positions[is_seed], diagonals[is_seed]

    def _align(
        self, codes: np.ndarray, positions: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return item, start, end and edits for each seed that aligns a segment within budget.

        The span is from the best-scoring valid alignment; the edit count is the lowest of any.
        """
        item_idx = np.searchsorted(self._begins, positions, "right") - 1
        lengths = self._lengths[item_idx]
        offsets = positions - self._begins[item_idx]
        text_positions = positions + diagonals
        left_item_chars, left_text_chars = self._extend(
            codes, positions - 1, text_positions - 1, offsets, -1
        )
        right_item_chars, right_text_chars = self._extend(
            codes, positions, text_positions, lengths - offsets, 1
        )

        edits, left_edits = np.tril_indices(self._overlap + 1)
        right_edits = edits - left_edits
        sizes = left_item_chars[:, left_edits] + right_item_chars[:, right_edits]
        is_valid = sizes >= np.minimum(lengths, self._shortest)[:, None]
        is_valid &= edits <= self._allowed.take(sizes, mode="clip")
        seeds = np.flatnonzero(is_valid.any(axis=1))
        best = np.where(
            is_valid[seeds], sizes[seeds] - _EDIT_PENALTY * edits, -np.inf
        ).argmax(axis=1)
        starts = text_positions[seeds] - left_text_chars[seeds, left_edits[best]]
        ends = text_positions[seeds] + right_text_chars[seeds, right_edits[best]]
        return item_idx[seeds], starts, ends, edits[is_valid[seeds].argmax(axis=1)]

    def _extend(
        self,
        codes: np.ndarray,
        positions: np.ndarray,
        at: np.ndarray,
        limit: np.ndarray,
        direction: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the aligned item and text lengths in ``direction``, per seed and edit count.

        ``wavefront`` holds the furthest item offset reached on each diagonal, capped at ``limit``.
        """
        item_chars, text_chars = np.empty(
            (2, len(positions), self._overlap + 1), np.int64
        )
        wavefront = np.zeros((len(positions), 1), np.int64)
        limit = np.minimum(limit, self._extension)[:, None]
        for edits in range(self._overlap + 1):
            item_pos = positions[:, None] + direction * wavefront
            text_pos = at[:, None] + direction * (
                wavefront + np.arange(-edits, edits + 1)
            )
            remaining = limit - wavefront
            active = remaining > 0
            wavefront[active] += self._agreeing(
                codes, item_pos[active], text_pos[active], remaining[active], direction
            )
            item_chars[:, edits] = wavefront.max(axis=1)
            text_chars[:, edits] = (
                item_chars[:, edits] + wavefront.argmax(axis=1) - edits
            )
            padded = np.pad(wavefront, ((0, 0), (2, 2)), constant_values=-1)
            wavefront = np.maximum(
                padded[:, :-2], np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1
            )
            np.minimum(wavefront, limit, out=wavefront)
        return item_chars, text_chars

    def _agreeing(
        self,
        codes: np.ndarray,
        item_pos: np.ndarray,
        seen: np.ndarray,
        most: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Return exact match lengths from ``item_pos`` and text position ``seen``, up to ``most``."""
        counts = (self._codes[item_pos] == codes.take(seen, mode="clip")).astype(
            np.int64
        )
        active, width = np.flatnonzero(counts), 1
        while len(active):
            width = max(min(2 * width, _COMPARISON_BATCH_SIZE // len(active)), 1)
            offsets = direction * (counts[active, None] + np.arange(width))
            item_codes = self._codes.take(item_pos[active, None] + offsets, mode="clip")
            mismatches = item_codes != codes.take(
                seen[active, None] + offsets, mode="clip"
            )
            has_mismatch = mismatches.any(axis=1)
            counts[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
            active = active[~has_mismatch & (counts[active] < most[active])]
        return np.minimum(counts, most)
