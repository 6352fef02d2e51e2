"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

It starts as one state with a self-loop for each base symbol, and every merge, in priority order,
adds one gadget (Berglund, Martens and van der Merwe, 2024). The gadget for `u v -> uv`:

- adds a `uv` arc from each state that has a `u` arc to the state reached by `u` followed by `v`;
- redirects the `u` arcs to a new copy of their target that has no `v` arc.

All arcs with the same label end in the same state, so transitions are stored as one target per
token and one bit per (state, token) pair. Tokens with the same source states share a bit column.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

WORD_END = b" "
NO_TOKEN = -1


def _apply_gadgets(
    symbols: Sequence[str], merges: Sequence[tuple[str, str]]
) -> tuple[dict[str, int], dict[str, int], list[int], list[int]]:
    """Return each token's target state and column, and the parent of each state and column.

    Gadget n creates state n and column n by copying their parents, and clears the bit at their
    intersection. Later copies inherit that cleared bit.
    """
    targets = dict.fromkeys(symbols, 0)
    columns = dict.fromkeys(symbols, 0)
    state_parents, column_parents = [0], [0]
    for gadget, (left, right) in enumerate(merges, start=1):
        if left not in targets or right not in targets or left + right in targets:
            raise ValueError(
                f"merge {gadget} must join two earlier tokens into a new one"
            )
        targets[left + right] = targets[right]
        state_parents.append(targets[left])
        column_parents.append(columns[right])
        targets[left] = columns[right] = gadget
        # Copy last so that `u uu` is also rejected: BPE merges repeated tokens left to right.
        columns[left + right] = columns[left]
    return targets, columns, state_parents, column_parents


def _depth_first(parents: Sequence[int]) -> Iterator[int]:
    """Yield states or columns in depth-first preorder."""
    children = defaultdict(list)
    for child, parent in enumerate(parents[1:], start=1):
        children[parent].append(child)
    stack = [0]
    while stack:
        yield (current := stack.pop())
        stack += children[current]


def _lay_out_columns(
    parents: Sequence[int], used: set[int]
) -> tuple[dict[int, int], list[int]]:
    """Return each column's preorder position among used columns, and how many its subtree spans."""
    positions, next_position = {}, 0
    for column in _depth_first(parents):
        positions[column] = next_position
        next_position += column in used
    spans = [int(column in used) for column in range(len(parents))]
    for column in range(len(parents) - 1, 0, -1):
        spans[parents[column]] += spans[column]
    return positions, spans


def _fill_table(
    parents: Sequence[int],
    reachable: set[int],
    positions: Mapping[int, int],
    spans: Sequence[int],
) -> tuple[np.ndarray, dict[int, int], set[int]]:
    """Return the bit table of the reachable states, their row offsets, and the no-op gadgets.

    A gadget is a no-op, adding no arc, if earlier merges never leave its two tokens adjacent.
    """
    table = bytearray()
    row_offsets = {}
    noop_gadgets = set()
    ancestors = [(0, (1 << spans[0]) - 1)]
    for state in _depth_first(parents):
        while ancestors[-1][0] != parents[state]:
            ancestors.pop()
        parent_bits = ancestors[-1][1]
        clear_mask = ((1 << spans[state]) - 1) << positions[state] if state else 0
        ancestors.append((state, bits := parent_bits & ~clear_mask))
        if bits == parent_bits:
            noop_gadgets.add(state)
        if state in reachable:
            row_offsets[state] = len(table)
            table += bits.to_bytes(spans[0] // 8 + 1, "little")
    return np.frombuffer(table, np.uint8), row_offsets, noop_gadgets


class _LabelTrie:
    """Trie for prefix matching of token labels. Each node stores its children as a bitmap."""

    def __init__(self, token_bytes: Mapping[int, bytes], size: int):
        tokens = {label: token for token, label in token_bytes.items()}
        prefixes = {label[:end] for label in tokens for end in range(len(label) + 1)}
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate(sorted_prefixes)}

        children = [0] * (4 * len(nodes))
        first_child = [0] * (4 * len(nodes))
        longest = [NO_TOKEN]
        self.shorter = np.full(size, NO_TOKEN, np.int32)
        for node, prefix in enumerate(sorted_prefixes[1:], start=1):
            parent = nodes[prefix[:-1]]
            block, bit = divmod(256 * parent + prefix[-1], 64)
            children[block] |= 1 << bit
            first_child[block] = first_child[block] or node
            longest.append(tokens.get(prefix, longest[parent]))
            if prefix in tokens:
                self.shorter[tokens[prefix]] = longest[parent]
        self._children = np.array(children, np.uint64)
        self._first_child = np.int32(first_child)
        self._longest = np.int32(longest)

    def longest_at(self, text: np.ndarray) -> np.ndarray:
        """Return the longest matching label at each position, including one past the end.

        `text` must end at a word boundary.
        """
        text = np.append(text, text[-1:])
        blocks = text >> 6
        bits = np.uint64(1) << (text & 63)
        deepest_nodes = np.zeros(len(text), np.int32)
        starts = np.arange(len(text) - 1)
        nodes, depth = deepest_nodes[starts], 0
        while len(starts):
            block = 4 * nodes + blocks[depth:].take(starts)
            bit = bits[depth:].take(starts)
            children = self._children.take(block)
            matched = np.flatnonzero(children & bit != 0)
            nodes = self._first_child.take(block) + np.bitwise_count(
                children & (bit - 1)
            )
            starts = starts.take(matched)
            nodes = nodes.take(matched)
            depth = depth + 1
            deepest_nodes[starts] = nodes
        return self._longest.take(deepest_nodes)


class TokenAutomaton:
    """The transition table for `merges`, using the token-to-id mapping in `ids`.

    `token_bytes` maps each id to its bytes, ending in `WORD_END` for word-final tokens; every single
    byte must be present in both forms. The table uses at most one bit per pair of tokens.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Sequence[tuple[str, str]],
        token_bytes: Mapping[int, bytes],
    ):
        single_bytes = {bytes([byte]) for byte in range(256)} - {WORD_END}
        if not {*single_bytes, *(byte + WORD_END for byte in single_bytes)} <= set(
            token_bytes.values()
        ):
            raise ValueError("the vocabulary must be able to spell every byte")
        symbols = ids.keys() - {left + right for left, right in merges}
        targets, columns, state_parents, column_parents = _apply_gadgets(
            list(symbols), merges
        )
        positions, spans = _lay_out_columns(column_parents, set(columns.values()))

        self._table, row_offsets, noop_gadgets = _fill_table(
            state_parents, {0, *targets.values()}, positions, spans
        )
        unreachable_tokens = set()
        for gadget, (left, right) in enumerate(merges, start=1):
            if (
                gadget in noop_gadgets
                or left in unreachable_tokens
                or right in unreachable_tokens
            ):
                unreachable_tokens.add(left + right)

        # The last entry is a sentinel for NO_TOKEN: it leads to the start state and labels no arc.
        arcs = np.tile([0, spans[0], 0], (max(ids.values()) + 2, 1))
        for label in ids.keys() - unreachable_tokens:
            length = len(token_bytes.get(ids[label], b""))
            arcs[ids[label]] = (
                row_offsets[targets[label]],
                positions[columns[label]],
                length,
            )
        self._target_rows, self._columns, self._lengths = arcs.T.copy()
        self._labels = _LabelTrie(token_bytes, len(arcs))

    def has_arc(self, prev_token: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Return whether the target state of each `prev_token` has an arc with the given `label`."""
        column = self._columns[label]
        return (
            self._table[self._target_rows[prev_token] + (column >> 3)] >> (column & 7)
            & 1
            == 1
        )

    def encode(self, words: np.ndarray) -> np.ndarray:
        """Return the token ending at each byte of `WORD_END`-terminated words, or `NO_TOKEN`.

        Traversal is vectorized across words. It tries the longest label first and backtracks from
        dead ends; no two paths produce the same prefix, so no position is entered twice.
        """
        longest = self._labels.longest_at(words)
        shorter = self._labels.shorter
        is_word_boundary = np.append(True, words == ord(WORD_END))
        tokens = np.full(len(words) + 1, NO_TOKEN, np.int32)
        position = np.flatnonzero(is_word_boundary)[:-1]
        label = longest[position]
        while len(position):
            prev_token = tokens[position]
            advance = self.has_arc(prev_token, label)
            backtrack = label == NO_TOKEN
            tokens[position[backtrack]] = NO_TOKEN
            position += (
                advance * self._lengths[label] - backtrack * self._lengths[prev_token]
            )
            tokens[position[advance]] = label[advance]
            label = np.where(
                advance,
                longest[position],
                shorter[np.where(backtrack, prev_token, label)],
            )
            active = ~(advance & is_word_boundary[position])
            position, label = position[active], label[active]
        return tokens[1:]
