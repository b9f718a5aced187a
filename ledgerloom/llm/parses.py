"""Sort text suffixes using prefix-free parsing (Boucher et al. 2019).

A phrase spans from one trigger string to the end of the next. The sorted distinct phrases form the dictionary, and the
parse encodes each text as a sequence of dictionary ranks. A text suffix consists of a phrase suffix followed by a parse
suffix. No phrase suffix that ends in its only trigger is a prefix of another, so text suffixes can be sorted by phrase
suffix and then by parse suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerloom.llm import arrays
from ledgerloom.llm.texts import TextBuffer


@dataclass(frozen=True)
class PhraseParse:
    """A prefix-free parse of a batch of texts.

    ``dictionary`` has one padded row per phrase. Text ``i`` is encoded as ``ranks[bounds[i]:bounds[i + 1]]``.
    """

    dictionary: np.ndarray
    lengths: np.ndarray
    ranks: np.ndarray
    bounds: np.ndarray
    width: int

    @classmethod
    def of(
        cls, texts: TextBuffer, trigger_offsets: np.ndarray, width: int
    ) -> PhraseParse:
        """Parse texts at the given offsets of their ``width``-byte triggers. Each text must contain a trigger."""
        trigger_bounds = np.searchsorted(trigger_offsets, texts.bounds)
        starts = np.insert(trigger_offsets, trigger_bounds[:-1], texts.bounds[:-1])
        lengths = (
            np.insert(trigger_offsets + width, trigger_bounds[1:], texts.bounds[1:])
            - starts
        ).astype(np.uint16)
        # Store the length last, so that a phrase sorts before the same phrase with trailing zero bytes.
        row_size = int(lengths.max()) + lengths.itemsize
        phrases = texts.stretches(starts, row_size)
        phrases *= np.arange(row_size, dtype=np.uint16) < lengths[:, None]
        phrases[:, -2], phrases[:, -1] = np.divmod(lengths, 256)
        _, unique_indices, ranks = np.unique(
            phrases.view(f"S{row_size}").ravel(), return_index=True, return_inverse=True
        )
        return cls(
            phrases[unique_indices],
            lengths[unique_indices].astype(np.int64),
            ranks,
            trigger_bounds + np.arange(len(trigger_bounds)),
            width,
        )

    @cached_property
    def suffix_ranks(self) -> np.ndarray:
        """The suffix array rank of each parse suffix, computed by prefix doubling. Equal suffixes share a rank."""
        phrase_counts = np.diff(self.bounds)
        ranks = self.ranks
        prefix_length = 1
        suffix_lengths = np.repeat(self.bounds[1:], phrase_counts) - np.arange(
            len(ranks)
        )
        while prefix_length < phrase_counts.max():
            next_ranks = np.where(
                suffix_lengths > prefix_length, np.roll(ranks, -prefix_length) + 1, 0
            )
            ranks = np.unique(ranks << 32 | next_ranks, return_inverse=True)[1]
            prefix_length = 2 * prefix_length
        return ranks

    def suffix_order(
        self, text_indices: np.ndarray, suffix_counts: np.ndarray, min_lcp: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Sort the first ``suffix_counts`` suffixes of the given texts. None may start after its text's first trigger.

        Equal suffixes are the same distance from that trigger, so each distance is sorted separately. For each one,
        yield the indices into ``text_indices`` in suffix order, the suffix start offsets, and the bounds of the runs
        whose longest common prefix (LCP) is at least ``min_lcp`` bytes.
        """
        phrase_ids, phrase_index = np.unique(
            self.ranks[self.bounds[text_indices]], return_inverse=True
        )
        tail_starts = self.bounds[text_indices] + 1
        _, unique_indices, tail_ranks = np.unique(
            self.suffix_ranks[tail_starts], return_index=True, return_inverse=True
        )
        lcp = self._shared_bytes(tail_starts[unique_indices])
        trigger_offsets = self.lengths[phrase_ids] - self.width
        max_distance = trigger_offsets[phrase_index]
        min_distance = max_distance - suffix_counts + 1
        for distance, ranks in enumerate(
            self._dictionary_suffix_ranks(phrase_ids, trigger_offsets)
        ):
            active = np.flatnonzero(
                (min_distance <= distance) & (distance <= max_distance)
            )
            order = active[
                np.argsort(ranks[phrase_index[active]] << 32 | tail_ranks[active])
            ]
            tail_groups = np.cumsum(lcp < min_lcp - distance)
            yield order, max_distance[order] - distance, arrays.run_bounds(
                ranks[phrase_index[order]], tail_groups[tail_ranks[order]]
            )

    def _dictionary_suffix_ranks(
        self, phrase_ids: np.ndarray, trigger_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the ranks of the phrase suffixes that start 0, 1, 2, ... bytes before their closing trigger."""
        triggers = sliding_window_view(self.dictionary, self.width, axis=1)[
            phrase_ids, trigger_offsets
        ]
        yield (
            ranks := np.unique(
                triggers.view(f"S{self.width}").ravel(), return_inverse=True
            )[1]
        )
        # Rank each suffix by its first byte, then by the rank of the suffix one byte shorter.
        for distance in range(1, trigger_offsets.max() + 1):
            active = np.flatnonzero(trigger_offsets >= distance)
            first_byte = self.dictionary[
                phrase_ids[active], trigger_offsets[active] - distance
            ].astype(np.int64)
            ranks[active] = np.unique(
                first_byte << 32 | ranks[active], return_inverse=True
            )[1]
            yield ranks

    def _shared_bytes(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the LCP length in bytes of each parse suffix with the previous one. Input must be sorted and distinct."""
        previous = suffixes[:-1].copy()
        current = suffixes[1:].copy()
        lcp = np.zeros(len(suffixes) - 1, np.int64)
        matching = np.arange(len(current))
        while len(
            matching := matching[
                self.ranks[previous[matching]] == self.ranks[current[matching]]
            ]
        ):
            lcp[matching] += self.lengths[self.ranks[current[matching]]] - self.width
            previous[matching], current[matching] = (
                previous[matching] + 1,
                current[matching] + 1,
            )
        previous_phrases = self.ranks[previous]
        current_phrases = self.ranks[current]
        first_mismatch = (
            self.dictionary[previous_phrases] != self.dictionary[current_phrases]
        ).argmax(axis=1)
        return np.append(
            0, lcp + np.minimum(first_mismatch, self.lengths[previous_phrases])
        )
