"""Represent the merges of a byte-level BPE vocabulary as a deterministic finite automaton (DFA) over tokens.

The automaton accepts exactly the token sequences that BPE can produce, so each word has a unique path, which is its
encoding. The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024):
start from one state with a self-loop for each byte, then add a gadget for each merge. The gadget for ``left + right``

- adds a transition on the merged token from every state that has one on ``left``, to the state reached by reading
  ``left`` and then ``right``, and
- redirects the transitions on ``left`` to a copy of their target state that has no transition on ``right``.

A dense transition table, with a row per state and a column per token, would have billions of cells. However, all
transitions on a token share one target state, and a merged token's column starts as a copy of its left part's column.
Columns are therefore ordered by ancestry, so the transitions that a gadget removes, including those of tokens derived
later, form one contiguous range. Each row stores only the boundaries of its removed ranges (gaps).
"""

from array import array
from bisect import bisect
from collections.abc import Iterable, Sequence

START_STATE = 0
_NONE = -1


class MergeAutomaton:
    """A BPE tokenization DFA.

    ``labels`` holds the bytes of each token id, and ``merges`` holds ``(left, right, merged)`` ids in priority order.
    Every byte must have a token. Any other token may be produced by only one merge, whose inputs must already exist.
    """

    def __init__(self, labels: Sequence[bytes], merges: Sequence[tuple[int, int, int]]):
        self.labels = labels
        byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
        if len(byte_tokens) != 256:
            raise ValueError("the vocabulary must have one token for each byte")
        self._gaps = [array("i")]
        self._target = [_NONE] * len(labels)
        self._column = [_NONE] * len(labels)

        # Each token gets a range of columns. It uses the last one and allocates the rest to its descendants.
        subtree_sizes = [1] * len(labels)
        next_free_column = {}
        offset = 0
        for left, _, merged in reversed(merges):
            subtree_sizes[left] += subtree_sizes[merged]
        for token in byte_tokens:
            next_free_column[token], offset = offset, offset + subtree_sizes[token]
            self._target[token], self._column[token] = START_STATE, offset - 1
        for left, right, merged in merges:
            if (
                merged in next_free_column
                or left not in next_free_column
                or right not in next_free_column
            ):
                raise ValueError(
                    f"the token {labels[merged]!r} is made twice or before one of its parts"
                )
            self._add_gadget(left, right, merged, next_free_column[right])
            next_free_column[merged], next_free_column[left] = (
                next_free_column[left],
                next_free_column[left] + subtree_sizes[merged],
            )
            self._column[merged] = next_free_column[left] - 1
        self._index_labels()

    def follow(self, state: int, token: int) -> int | None:
        """Return the next state after reading ``token`` in ``state``, or ``None`` if there is no such transition."""
        if (
            self._target[token] == _NONE
            or bisect(self._gaps[state], self._column[token]) % 2
        ):
            return None
        return self._target[token]

    def accepts(self, tokens: Iterable[int]) -> bool:
        """Return whether ``tokens`` is the BPE encoding of the word it decodes to."""
        state = START_STATE
        return all((state := self.follow(state, token)) is not None for token in tokens)

    def path(self, word: bytes) -> list[int]:
        """Encode ``word`` as the tokens on its unique path through the automaton.

        Tries the longest matching token first and backtracks when no transition applies. Every prefix of the word also
        has a unique path, so no position is visited twice and the running time is linear in the word's length.
        """
        gaps = self._gaps
        targets = self._target
        columns = self._column
        prefix_tokens = self._shorter
        labels = self.labels
        trie = self._steps
        longest_match = self._longest
        max_token_length = self._reach
        tokens = []
        position = 0
        state_gaps = gaps[START_STATE]
        while position < len(word):
            node = 0
            for byte in word[position : position + max_token_length]:
                if not (child := trie.get(node << 8 | byte)):
                    break
                node = child
            token = longest_match[node]
            while bisect(state_gaps, columns[token]) % 2:
                while prefix_tokens[token] == _NONE:
                    token = tokens.pop()
                    position -= len(labels[token])
                    state_gaps = gaps[targets[tokens[-1]] if tokens else START_STATE]
                token = prefix_tokens[token]
            tokens.append(token)
            position += len(labels[token])
            state_gaps = gaps[targets[token]]
        return tokens

    def _add_gadget(
        self, left: int, right: int, merged: int, first_column: int
    ) -> None:
        """Apply one merge. If its inputs can never be adjacent, this is a no-op and its token gets no transition."""
        middle_state = self._target[left]
        if (
            middle_state == _NONE
            or (end_state := self.follow(middle_state, right)) is None
        ):
            return
        state_gaps = self._gaps[middle_state]
        index = bisect(state_gaps, first_column)
        self._gaps.append(
            state_gaps[:index]
            + array("i", (first_column, self._column[right] + 1))
            + state_gaps[index:]
        )
        self._target[merged], self._target[left] = end_state, len(self._gaps) - 1

    def _index_labels(self) -> None:
        """Build a trie of the labels, and link each token to the longest token that is a proper prefix of it."""
        self._steps, self._longest, self._shorter = (
            {},
            [_NONE],
            [_NONE] * len(self.labels),
        )
        reachable_tokens = [
            token for token, state in enumerate(self._target) if state != _NONE
        ]
        for token in sorted(
            reachable_tokens, key=lambda token: len(self.labels[token])
        ):
            node = 0
            for byte in self.labels[token]:
                parent = node
                node = self._steps.setdefault(node << 8 | byte, len(self._longest))
                if node == len(self._longest):
                    self._longest.append(self._longest[parent])
            self._shorter[token], self._longest[node] = self._longest[node], token
        self._reach = max(map(len, self.labels))
