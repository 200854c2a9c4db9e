"""Incremental UTF-8 decoding of token streams in which a character may span multiple tokens."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

REPLACEMENT_CHARACTER = "�"
# Valid second-byte ranges for lead bytes that could otherwise start an overlong encoding, a surrogate or a code point
# above U+10FFFF (the Unicode Standard, table 3-7).
SECOND_BYTE_RANGES = {
    0xE0: (0xA0, 0xBF),
    0xED: (0x80, 0x9F),
    0xF0: (0x90, 0xBF),
    0xF4: (0x80, 0x8F),
}
CONTINUATION_BYTE_RANGE = (0x80, 0xBF)


class Partial(NamedTuple):
    """Decoder state: remaining continuation bytes, accumulated code point bits, and the next byte's valid range."""

    missing: int = 0
    bits: int = 0
    allowed: tuple[int, int] = CONTINUATION_BYTE_RANGE


INITIAL_STATE = Partial()


def decode_chunk(state: Partial, data: bytes) -> tuple[str, Partial]:
    """Decode `data` and return the completed characters and new state. Each invalid sequence becomes U+FFFD."""
    (bytes_needed, code_point, valid_range), characters = state, []
    for byte in data:
        if bytes_needed and valid_range[0] <= byte <= valid_range[1]:
            bytes_needed = bytes_needed - 1
            code_point = code_point << 6 | byte & 0x3F
            valid_range = CONTINUATION_BYTE_RANGE
            if not bytes_needed:
                characters.append(chr(code_point))
            continue
        if bytes_needed:
            characters.append(REPLACEMENT_CHARACTER)
        if 0xC2 <= byte <= 0xF4:
            bytes_needed = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            code_point = byte & 0x3F >> bytes_needed
            valid_range = SECOND_BYTE_RANGES.get(byte, CONTINUATION_BYTE_RANGE)
        else:
            bytes_needed = 0
            characters.append(chr(byte) if byte < 0x80 else REPLACEMENT_CHARACTER)
    return "".join(characters), (
        Partial(bytes_needed, code_point, valid_range)
        if bytes_needed
        else INITIAL_STATE
    )


class StreamDecoder:
    """Incremental decoder that accepts token ids in chunks of any size and emits each character once it is complete.

    Each token's output from a character boundary is precomputed. Byte-by-byte decoding runs only from a token that
    ends mid-character through the token that completes the character. Unknown ids decode to U+FFFD.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._unknown = max(ranks.values()) + 1
        self._spelling = [REPLACEMENT_CHARACTER.encode()] * (self._unknown + 1)
        for token, rank in ranks.items():
            self._spelling[rank] = token
        decoded_tokens = [
            decode_chunk(INITIAL_STATE, token) for token in self._spelling
        ]
        self._texts = np.array([text for text, _ in decoded_tokens], object)
        self._leaves_open = np.array([state.missing > 0 for _, state in decoded_tokens])
        self._state = INITIAL_STATE

    def feed(self, token_ids: Sequence[int] | np.ndarray) -> str:
        """Decode `token_ids` and return the text, buffering any incomplete trailing character."""
        ids = np.asarray(token_ids, np.int64)
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        texts = self._texts[ids].tolist()
        position = self._step_through(ids, texts, 0) if self._state.missing else 0
        for partial_start in np.flatnonzero(self._leaves_open[ids]).tolist():
            if partial_start >= position:
                position = self._step_through(ids, texts, partial_start)
        return "".join(texts)

    def finish(self) -> str:
        """End the stream and reset the decoder, returning U+FFFD if a character is incomplete."""
        state, self._state = self._state, INITIAL_STATE
        return REPLACEMENT_CHARACTER if state.missing else ""

    def _step_through(self, ids: np.ndarray, texts: list[str], start: int) -> int:
        """Decode into `texts` from `start` until a token ends on a character boundary, and return the next position."""
        for position in range(start, len(texts)):
            texts[position], self._state = decode_chunk(
                self._state, self._spelling[ids[position]]
            )
            if not self._state.missing:
                return position + 1
        return len(texts)
