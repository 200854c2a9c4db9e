"""Byte-level BPE as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to itself (Berglund,
Martens and van der Merwe, 2024). This defines a nondeterministic automaton: traverse the vocabulary trie, choose a
candidate token boundary, and accept it if the token is compatible with the previous one.

Each deterministic state is the set of active candidates, each with its buffered tokens. Tokens are emitted as soon as
they are a common prefix of all candidates, so the lookahead is bounded by the vocabulary rather than the input. States
and transitions are built on first use and evicted when the cache is full.
"""

from collections.abc import Mapping
from functools import lru_cache

MAX_TRANSITIONS = 400_000
PAIR_CACHE_SIZE = 1 << 16
NO_MERGE = float("inf")

Tokens = tuple[int, ...]


class _State(dict):
    """A transducer state, stored as a map of cached transitions: byte -> (emitted tokens, next state).

    `pending` holds the bytes read but not yet emitted, and `final` their tokens if the input ends here. `guesses` is a
    flat tuple alternating each candidate's tokens with the offset in `pending` where its incomplete token starts.
    """

    __slots__ = ("pending", "final", "guesses")

    def __init__(self, pending: bytes, final: Tokens, candidates: tuple):
        self.pending = pending
        self.final = final
        self.guesses = candidates


class Transducer:
    """Encodes byte strings using a BPE rank table. Ranks are also token ids, and every byte must be a token."""

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        self._ranks = ranks
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._extensible = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._max_transitions = max_transitions
        self._start = _State(b"", (), ())
        self._states = {b"": self._start}
        self.n_transitions = 0

    def encode(self, piece: bytes, output: list[int]) -> None:
        """Append the tokens of `piece` to `output`. A piece found in the vocabulary is emitted as a single token."""
        if piece in self._ranks:
            output.append(self._ranks[piece])
            return
        state = self._start
        for byte in piece:
            emitted, state = state.get(byte) or self._determinise(state, byte)
            output += emitted
        output += state.final

    def lookahead(self) -> int:
        """Return the maximum number of bytes buffered by any cached state."""
        return max(map(len, self._states))

    def _stay_apart(self, left: int | None, right: int) -> bool:
        """Check whether a token pair, or `right` alone if `left` is None, re-encodes to itself under BPE."""
        left_bytes = b"" if left is None else self._spelling[left]
        pair_bytes = left_bytes + self._spelling[right]
        get_rank = self._ranks.get
        boundaries = list(range(len(pair_bytes) + 1))
        merge_ranks = [
            get_rank(pair_bytes[start : start + 2], NO_MERGE)
            for start in range(len(pair_bytes) - 1)
        ]
        while (min_rank := min(merge_ranks, default=NO_MERGE)) != NO_MERGE:
            merge_index = merge_ranks.index(min_rank)
            if boundaries.pop(merge_index + 1) == len(left_bytes):
                return False
            del merge_ranks[merge_index]
            for i in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(merge_ranks))
            ):
                merge_ranks[i] = get_rank(
                    pair_bytes[boundaries[i] : boundaries[i + 2]], NO_MERGE
                )
        return len(merge_ranks) == (left is not None)

    def _determinise(self, state: _State, byte: int) -> tuple[Tokens, _State]:
        """Build and cache the transition from `state` on `byte`."""
        if self.n_transitions >= self._max_transitions:
            self._forget()
        pending = state.pending + bytes((byte,))
        candidates = [
            *zip(state.guesses[::2], state.guesses[1::2]),
            (state.final, len(state.pending)),
        ]
        final = self._complete(pending, candidates)
        candidates = [
            (tokens, start)
            for tokens, start in candidates
            if pending[start:] in self._extensible
        ]

        prefix_len = len(final)
        for tokens, _ in candidates:
            while tokens[:prefix_len] != final[:prefix_len]:
                prefix_len -= 1
        emitted = final[:prefix_len]
        n_bytes = sum(len(self._spelling[token]) for token in emitted)
        next_state = self._states.get(suffix := pending[n_bytes:])
        if next_state is None:
            remaining = tuple(
                item
                for tokens, start in candidates
                for item in (tokens[prefix_len:], start - n_bytes)
            )
            next_state = self._states[suffix] = _State(
                suffix, final[prefix_len:], remaining
            )
        self.n_transitions += 1
        transition = state[byte] = emitted, next_state
        return transition

    def _complete(self, pending: bytes, candidates: list[tuple[Tokens, int]]) -> Tokens:
        """Return the tokens of `pending`. Exactly one candidate can end here, so the last one needs no check."""
        matches = [
            (tokens, self._ranks[tail])
            for tokens, start in candidates
            if (tail := pending[start:]) in self._ranks
        ]
        for tokens, last_token in matches[:-1]:
            if self._may_follow(tokens[-1] if tokens else None, last_token):
                return *tokens, last_token
        tokens, last_token = matches[-1]
        return *tokens, last_token

    def _forget(self) -> None:
        for state in self._states.values():
            state.clear()
        self._states, self.n_transitions = {b"": self._start}, 0
