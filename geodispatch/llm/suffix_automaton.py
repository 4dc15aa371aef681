"""Suffix automaton construction for a byte string, and vectorized cross-parsing of many texts against it."""

from typing import NamedTuple

import numpy as np

from geodispatch.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sum,
)

PASSAGE_BYTES = 256

# Byte used to pad a passage to full length. It must not occur in any text.
_PADDING = 0
# Parses that start at different offsets almost always converge to the same state within this many bytes.
_WARMUP_BYTES = 64


class Passages(NamedTuple):
    """Texts split into fixed-length passages, so that all parts of a long text can be parsed in parallel.

    ``steps`` has one column per passage, and ``bounds`` holds the column offsets of each text.
    """

    steps: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, text_offsets: np.ndarray, length: int = PASSAGE_BYTES
    ) -> "Passages":
        """Split the texts in ``symbols``, delimited by ``text_offsets``, into padded passages."""
        text_lengths = np.diff(text_offsets)
        passage_offsets = lengths_to_offsets(-(-text_lengths // length))
        text_idx = offsets_to_segment_ids(passage_offsets)
        remaining = text_lengths[text_idx] - length * (
            np.arange(len(text_idx)) - passage_offsets[text_idx]
        )
        passages = np.full((len(text_idx), length), _PADDING, np.uint8)
        passages[np.arange(length) < remaining[:, None]] = symbols
        return cls(np.ascontiguousarray(passages.T), passage_offsets)


def build_automaton(text: bytes) -> np.ndarray:
    """Build the suffix automaton of ``text`` as (source, byte, target) edges. Paths from state 0 are its substrings."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = edges[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(edges)
        edges.append(dict(edges[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and edges[state].get(byte) == target:
            edges[state][byte] = clone
            state = suffix_links[state]
    rows = (
        (state, *edge)
        for state, out_edges in enumerate(edges)
        for edge in out_edges.items()
    )
    return np.fromiter(rows, np.dtype((np.int32, 3)))


def count_phrases(automaton: np.ndarray, passages: Passages) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each full text.

    A byte that is not in the automaton's alphabet counts as its own phrase. All passages advance one byte per step,
    each from a start state predicted from the tail of the previous passage. The few mispredicted passages are then
    reparsed sequentially, so phrases can span passages and the passage length does not affect the result.
    """
    byte_to_column, transitions, dead_transition = _build_transition_table(automaton)
    is_continuation = (
        np.diff(offsets_to_segment_ids(passages.bounds), prepend=-1, append=-1) == 0
    )
    reset_states = np.full(
        len(is_continuation) - 1, dead_transition >> 1, transitions.dtype
    )

    def advance(states: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros_like(states)
        for step in steps:
            transition = transitions.take(states + byte_to_column.take(step))
            states = transition >> 1
            phrase_counts = phrase_counts + (transition & 1)
        return states, phrase_counts

    predicted_states, _ = advance(reset_states, passages.steps[-_WARMUP_BYTES:])
    start_states = np.where(
        is_continuation[:-1], np.roll(predicted_states, 1), reset_states
    )
    end_states, phrase_counts = advance(start_states, passages.steps)
    transitions_view = memoryview(transitions)
    for passage_idx in np.flatnonzero(
        is_continuation[:-1] & (start_states != np.roll(end_states, 1))
    ).tolist():
        while (
            is_continuation[passage_idx]
            and start_states[passage_idx] != end_states[passage_idx - 1]
        ):
            start_states[passage_idx] = state = int(end_states[passage_idx - 1])
            count = 0
            for column in byte_to_column[passages.steps[:, passage_idx]].tolist():
                state, starts_phrase = divmod(transitions_view[state + column], 2)
                count += starts_phrase
            end_states[passage_idx], phrase_counts[passage_idx] = state, count
            passage_idx += 1
    return segment_sum(phrase_counts, passages.bounds)


def _build_transition_table(
    automaton: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Build a dense transition table with one row per state.

    Returns the byte-to-column map, the flattened table, and the transition to the dead state, which has no edges.
    A transition is encoded as twice the row offset of the next state, plus one if the byte starts a new phrase.
    """
    sources, labels, targets = automaton.T
    alphabet = labels[sources == 0]
    byte_to_column = np.ones(256, np.int32)
    byte_to_column[_PADDING], byte_to_column[alphabet] = 0, 2 + np.arange(len(alphabet))
    n_states = int(targets.max(initial=0)) + 1
    width = len(alphabet) + 2
    dead_transition = 2 * width * n_states
    dtype = np.int32 if dead_transition < np.iinfo(np.int32).max else np.int64
    restart_row = np.full(width, dead_transition + 1, dtype)
    restart_row[0], restart_row[byte_to_column[alphabet]] = (
        dead_transition,
        2 * width * targets[sources == 0].astype(dtype) + 1,
    )
    transitions = np.tile(restart_row, n_states + 1)
    transitions[sources.astype(dtype) * width + byte_to_column[labels]] = (
        2 * width * targets.astype(dtype)
    )
    return byte_to_column, transitions, dead_transition
