"""A generalised suffix automaton over sequences of word codes (Blumer et al., 1987).

The automaton is built and stored in flat arrays, using about 40 bytes per word. Matching is
vectorised across many text segments at once.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.batches import split_at_bounds, concat_ranges

ROOT = 0

# Longer sequences are split into lanes (segments matched in parallel) of this many words, so that
# NumPy runs few iterations over many lanes.
LANE_WORDS = 64


@dataclass(frozen=True)
class SuffixAutomaton:
    """A linear-space automaton that accepts every substring of the indexed word sequences.

    A state represents the substrings with the same end positions, which are suffixes of one
    another. The longest has ``length[state]`` words, and the suffix link ``link[state]`` points to
    the state of the next shorter suffix. ``moves`` holds the sorted transition keys
    ``state << 32 | word``, and ``targets`` holds their target states.
    """

    link: np.ndarray
    length: np.ndarray
    moves: np.ndarray
    targets: np.ndarray

    @classmethod
    def build(
        cls, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[SuffixAutomaton, np.ndarray]:
        """Return the automaton for ``words`` split at ``bounds``, and the state after each word."""
        builder = _AutomatonBuilder(len(words))
        prefix_states = array("i")
        for sequence in split_at_bounds(words, bounds):
            state = ROOT
            for word in sequence.tolist():
                prefix_states.append(state := builder.extend(state, word))
        return cls(*builder.finish()), np.asarray(prefix_states)

    def longest_matches(
        self, words: np.ndarray, bounds: np.ndarray, lane_words: int = LANE_WORDS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word.

        Matches never cross ``bounds``. Each lane starts at the root and continues into subsequent
        lanes for as long as its match begins before the start of the lane it is reading.
        """
        sizes = np.diff(bounds)
        lane_offsets = concat_ranges(np.zeros_like(sizes), sizes) % lane_words
        is_last = np.zeros(len(words), np.bool_)
        is_last[bounds[1:][sizes > 0] - 1] = True
        states, lengths = np.zeros((2, len(words)), np.int64)
        is_superseded = np.zeros(len(words), np.bool_)

        lanes = positions = np.flatnonzero(lane_offsets == 0)
        state, match_length = np.zeros((2, len(lanes)), np.int64)
        while len(lanes):
            self._advance(state, match_length, words[positions])
            states[positions], lengths[positions] = state, match_length
            owner_lanes = positions - lane_offsets[positions]
            is_active = ~is_last[positions] & (
                (lanes == owner_lanes) | (match_length > lane_offsets[positions] + 1)
            )
            # A lane that matches through all of another supersedes it, keeping the work linear.
            supersedes_owner = (
                is_active
                & (lanes != owner_lanes)
                & (lane_offsets[positions] == lane_words - 1)
            )
            is_superseded[owner_lanes[supersedes_owner]] = True
            is_active &= ~is_superseded[lanes]
            lanes = lanes[is_active]
            state = state[is_active]
            match_length = match_length[is_active]
            positions = positions[is_active] + 1
        return states, lengths

    def nearest(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each state's nearest marked suffix-link ancestor (or itself), else the root."""
        ancestors = np.where(
            is_marked, np.arange(len(self.link), dtype=np.int32), self.link.clip(ROOT)
        )
        while (ancestors != ancestors[ancestors]).any():
            ancestors = ancestors[ancestors]
        return ancestors

    def _advance(
        self, state: np.ndarray, match_length: np.ndarray, words: np.ndarray
    ) -> None:
        """Consume one word per lane in place, following suffix links until a transition exists."""
        pending = np.arange(len(words) if len(self.moves) else 0)
        while len(pending):
            keys = state[pending] << 32 | words[pending]
            indices = self.moves[:-1].searchsorted(keys)
            has_transition = self.moves[indices] == keys
            state[pending[has_transition]] = self.targets[indices[has_transition]]
            match_length[pending[has_transition]] += 1
            pending = pending[~has_transition & (state[pending] != ROOT)]
            state[pending] = self.link[state[pending]]
            match_length[pending] = self.length[state[pending]]


class _AutomatonBuilder:
    """Incremental builder. Transitions (at most three per word) use an open-addressing table."""

    def __init__(self, n_words: int):
        self.link = array("i", [-1])
        self.length = array("i", [0])
        self.moves = array("q", [-1]) * (4 * n_words + 1)
        self.targets = array("i", [ROOT]) * len(self.moves)
        # Each state's transition slots form a linked list, so they can be copied to a clone.
        self.first_slot, self.next_slot = array("i", [-1]), array("i", [-1]) * len(
            self.moves
        )

    def extend(self, last: int, word: int) -> int:
        """Append a word to the sequence ending in state ``last`` and return the resulting state."""
        if self.targets[self._slot(last, word)]:
            return self._tight_target(last, word)
        state = self._new_state(ROOT, self.length[last] + 1)
        while last >= 0 and self._add_move(last, word, state):
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._tight_target(last, word)
        return state

    def finish(self) -> tuple[np.ndarray, ...]:
        """Compact and sort the transitions, and return the fields of a ``SuffixAutomaton``."""
        del self.first_slot, self.next_slot
        is_occupied = np.asarray(self.targets) != ROOT
        self.moves, self.targets = (
            np.asarray(self.moves)[is_occupied],
            np.asarray(self.targets)[is_occupied],
        )
        order = self.moves.argsort()
        return (
            np.array(self.link),
            np.array(self.length),
            self.moves[order],
            self.targets[order],
        )

    def _tight_target(self, source: int, word: int) -> int:
        """Return a transition's target, cloning it if it also represents longer substrings."""
        target = self.targets[self._slot(source, word)]
        if self.length[target] == self.length[source] + 1:
            return target
        clone = self._new_state(self.link[target], self.length[source] + 1)
        self.link[target], slot = clone, self.first_slot[target]
        while slot >= 0:
            self._add_move(clone, self.moves[slot] & 0xFFFFFFFF, self.targets[slot])
            slot = self.next_slot[slot]
        while source >= 0 and self.targets[slot := self._slot(source, word)] == target:
            self.targets[slot] = clone
            source = self.link[source]
        return clone

    def _new_state(self, link: int, length: int) -> int:
        self.first_slot.append(-1)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _add_move(self, state: int, word: int, target: int) -> bool:
        """Add a transition, or return False if the state already has one for this word."""
        if self.targets[slot := self._slot(state, word)]:
            return False
        self.moves[slot], self.targets[slot] = state << 32 | word, target
        self.next_slot[slot], self.first_slot[state] = self.first_slot[state], slot
        return True

    def _slot(self, state: int, word: int) -> int:
        """Find a transition's slot, or the free slot to insert it into, by linear probing.

        No transition leads to the root, so a ``ROOT`` target marks a free slot.
        """
        keys, key = self.moves, state << 32 | word
        slot = hash((state, word)) % len(keys)
        while -1 != keys[slot] != key:
            slot = (slot + 1) % len(keys)
        return slot
