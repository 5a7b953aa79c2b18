"""A suffix automaton (Blumer et al., 1985) for greedy longest-match parsing, vectorized over blocks of bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Terminates a text and pads its last block; never counted as a phrase. This byte cannot occur in valid UTF-8.
PADDING = 0xFF

_BLOCKS_PER_BATCH = 4096

# Parses that start at different offsets almost always converge within this many bytes.
_WARMUP_BYTES = 64


@dataclass(frozen=True)
class SuffixAutomaton:
    """The transitions of an automaton that, starting from state 0, accepts exactly the substrings of a sample."""

    sample_length: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        edges, suffix_links, depths = [], [], []

        def add_state(outgoing: dict[int, int], suffix_link: int, depth: int) -> int:
            edges.append(outgoing)
            suffix_links.append(suffix_link)
            depths.append(depth)
            return len(edges) - 1

        last = add_state({}, -1, 0)
        for symbol in sample:
            state = last
            last = add_state({}, 0, depths[last] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = edges[state][symbol]
            if depths[target] > depths[state] + 1:
                clone = add_state(
                    dict(edges[target]), suffix_links[target], depths[state] + 1
                )
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and edges[state][symbol] == target:
                    edges[state][symbol] = clone
                    state = suffix_links[state]
        transitions = [
            (source, *edge)
            for source, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ]
        return cls(len(sample), *np.array(transitions, np.int32).reshape(-1, 3).T)

    def count_phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Parse texts greedily into the longest substrings of the sample, and count the phrases starting in each block.

        A text spans consecutive rows of bytes until ``PADDING``. A byte absent from the sample is its own phrase.
        Blocks are parsed in parallel, each from a start state estimated by a short warm-up. If the previous block
        actually ends in a different state, the block is reparsed, so the counts match a single sequential parse.
        """
        table, byte_to_column, idle_state = self._parser()

        def parse_blocks(
            rows: np.ndarray, start_states: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            phrase_counts = np.zeros_like(start_states)
            end_states = np.empty_like(start_states)
            for start in range(0, len(rows), _BLOCKS_PER_BATCH):
                batch = slice(start, start + _BLOCKS_PER_BATCH)
                counts = phrase_counts[batch]
                states = start_states[batch]
                for symbols in np.ascontiguousarray(rows[batch].T):
                    states = table.take(states + byte_to_column.take(symbols))
                    counts += states > idle_state
                end_states[batch] = states
            return phrase_counts, end_states

        def parse_single_block(block: np.ndarray, state: int) -> tuple[int, int]:
            table_view, count = memoryview(table), 0
            for column in byte_to_column.take(block).tolist():
                state = table_view[state + column]
                count += state > idle_state
            return count, state

        start_states = np.full(len(blocks), idle_state, np.int32)
        _, start_states[1:] = parse_blocks(
            blocks[:-1, -_WARMUP_BYTES:], start_states[1:]
        )
        phrase_counts, end_states = parse_blocks(blocks, start_states)
        for row in np.flatnonzero(start_states[1:] != end_states[:-1]) + 1:
            while row < len(blocks) and start_states[row] != end_states[row - 1]:
                start_states[row] = end_states[row - 1]
                phrase_counts[row], end_states[row] = parse_single_block(
                    blocks[row], int(start_states[row])
                )
                row += 1
        return phrase_counts

    def _parser(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return a flat transition table of next-state offsets, the byte-to-column map and the idle state's offset.

        When a match ends, the table transitions to a state numbered above the idle state. These states mark the start
        of a new phrase with the column's symbol, so parsing takes one lookup and one comparison per byte.
        """
        alphabet = np.unique(self.symbols)
        unknown_column = len(alphabet)
        padding_column = len(alphabet) + 1
        width = len(alphabet) + 2
        byte_to_column = np.full(256, unknown_column, np.intp)
        byte_to_column[alphabet] = np.arange(len(alphabet))
        idle_state = int(self.targets.max(initial=0)) + 1

        restart_states = idle_state + 1 + np.arange(width, dtype=np.int32)
        restart_states[padding_column] = idle_state
        table = np.tile(restart_states, (idle_state + width, 1))
        table[self.sources, byte_to_column[self.symbols]] = self.targets
        table[restart_states[:unknown_column]] = table[table[0, :unknown_column]]
        table *= width
        byte_to_column[PADDING] = padding_column
        return table.ravel(), byte_to_column, idle_state * width
