"""SentencePiece tokenization as a max-plus lattice over a chunk of text.

A sequence of pieces is a valid encoding only if each adjacent pair is the encoding of its own
concatenated text. With byte-pair encoding, exactly one sequence has that property (Berglund and van der
Merwe, "Formalizing BPE tokenization", 2023); with a unigram model, the encoding is the highest-scoring
one. A transition is therefore weighted by the next piece's score if the pair is compatible and by
negative infinity otherwise. For both model types, the encoding is the maximum-weight path.

The *state* at a chunk boundary is the piece containing the last character before that boundary.
"""

import re
from array import array
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

# A normalizer_spec without rules, dummy prefix or trimming. Appending it to a model overrides those fields.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_SPACE = "▁"
_WORD_PATTERN = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_CHARS = 64
_MAX_CACHED_PAIRS = 10_000

Span = tuple[int, int]


class _EncodingCache(dict):
    """Bounded cache mapping normalized strings to packed int32 token ids. Only short strings are cached."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)

    def __missing__(self, text: str) -> bytes:
        ids = array("i", self.processor.encode(text)).tobytes()
        if len(self) < _MAX_CACHE_ENTRIES and len(text) <= _MAX_CACHED_CHARS:
            self[text] = ids
        return ids


class Vocabulary:
    """Wrapper around a serialized SentencePiece model, which must have byte fallback enabled."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        if not any(processor.is_byte(ids)):
            raise ValueError("The SentencePiece model needs byte fallback")
        self.scores = dict(zip(processor.id_to_piece(ids), processor.get_score(ids)))
        self.longest = max(map(len, self.scores))
        self._words_stand_alone = not any(
            _SPACE in piece.lstrip(_SPACE) for piece in self.scores
        )
        self._encodings = _EncodingCache(model)
        self.fit = lru_cache(_MAX_CACHED_PAIRS)(partial(_can_follow, self._encodings))

    def encode(self, normalized_text: str) -> np.ndarray:
        """Encode normalized text as token ids, word by word if no piece crosses a word boundary."""
        words = (
            _WORD_PATTERN.findall(normalized_text)
            if self._words_stand_alone
            else [normalized_text]
        )
        return np.frombuffer(
            b"".join(map(self._encodings.__getitem__, words)), np.int32
        )


def _can_follow(ids: _EncodingCache, left: str, right: str) -> bool:
    """Return whether the piece ``right`` can follow ``left`` in an encoding."""
    is_single_piece = len(right) == 1 or len(ids[right]) == 4
    return is_single_piece and ids[left + right] == ids[left] + ids[right]


class Chunk(NamedTuple):
    """The slice ``text[first:stop]``, with context of the maximum piece length on each side."""

    text: str
    first: int
    stop: int

    def transfer_matrix(self, vocabulary: Vocabulary) -> np.ndarray:
        """Compute the best path weight from each state at ``first`` to each state at ``stop``, up to a constant."""
        entry_spans = self._states(vocabulary, self.first)
        exit_spans = self._states(vocabulary, self.stop)
        trellis = self._forward(vocabulary, entry_spans)
        matrix = np.full((len(entry_spans), len(exit_spans)), -np.inf)
        for column, (start, end) in enumerate(exit_spans):
            for row, (weight, _) in trellis.get(end, {}).get(start, {}).items():
                matrix[row, column] = weight
        return matrix

    def backtrace(
        self, vocabulary: Vocabulary, entry_state: int, exit_state: int
    ) -> np.ndarray:
        """Return the token ids on the best path, excluding the entry piece and including the exit piece."""
        entry_span = self._states(vocabulary, self.first)[entry_state]
        start, end = self._states(vocabulary, self.stop)[exit_state]
        trellis = self._forward(vocabulary, [entry_span])
        ids = [np.empty(0, np.int32)]
        while (start, end) != entry_span:
            ids.append(vocabulary.encode(self.text[start:end]))
            start, end = trellis[end][start][0][1], start
        return np.concatenate(ids[::-1])

    def _piece_ends(self, vocabulary: Vocabulary, start: int) -> list[int]:
        """Return the end offsets of pieces starting at ``start``. Byte fallback makes any single character valid."""
        ends = range(start + 2, min(start + vocabulary.longest, len(self.text)) + 1)
        return [
            start + 1,
            *(end for end in ends if self.text[start:end] in vocabulary.scores),
        ]

    def _states(self, vocabulary: Vocabulary, boundary: int) -> list[Span]:
        starts = range(max(boundary - vocabulary.longest, 0), boundary)
        spans = [
            (start, end)
            for start in starts
            for end in self._piece_ends(vocabulary, start)
            if end >= boundary
        ]
        return spans or [(0, 0)]

    def _shared_part(self, vocabulary: Vocabulary) -> Span:
        """Return the span between the first and last offsets that no piece crosses. All best paths share it."""

        def is_forced_boundary(offset: int) -> bool:
            starts = reversed(range(max(offset - vocabulary.longest, 0), offset))
            return all(
                self._piece_ends(vocabulary, start)[-1] <= offset for start in starts
            )

        start = next(
            filter(is_forced_boundary, range(self.first, self.stop)), self.stop
        )
        return start, next(
            filter(is_forced_boundary, range(self.stop - 1, start, -1)), start
        )

    def _forward(
        self, vocabulary: Vocabulary, entry_spans: list[Span]
    ) -> dict[int, dict[int, dict[int, tuple]]]:
        """Run the Viterbi forward pass from all entry states at once.

        In the result, ``[piece_end][piece_start][entry_state]`` holds the path weight and the previous
        piece's start offset.
        """
        text = self.text
        shared_span = self._shared_part(vocabulary)
        trellis = {}
        for index, (start, end) in enumerate(entry_spans):
            trellis.setdefault(end, {})[start] = {index: (0.0, start)}
        for start in filter(trellis.__contains__, range(self.first, self.stop)):
            skip_shared = start == shared_span[0] < shared_span[1]
            predecessors = [
                (
                    prev_start,
                    (
                        ""
                        if (prev_start, start) == shared_span
                        else text[prev_start:start]
                    ),
                )
                for prev_start in trellis[start]
            ]
            for end in (
                [shared_span[1]] if skip_shared else self._piece_ends(vocabulary, start)
            ):
                piece, paths = text[start:end], {}
                score = vocabulary.scores.get(piece, 0.0)
                for prev_start, prev_piece in predecessors:
                    if skip_shared or vocabulary.fit(prev_piece, piece):
                        for entry_state, (weight, _) in trellis[start][
                            prev_start
                        ].items():
                            if (
                                entry_state not in paths
                                or weight + score > paths[entry_state][0]
                            ):
                                paths[entry_state] = weight + score, prev_start
                if paths:
                    trellis.setdefault(end, {})[start] = paths
        return trellis


def max_plus_product(matrices: list[np.ndarray]) -> np.ndarray:
    """Combine the transfer matrices of consecutive chunks by divide and conquer, as the product is associative."""
    if len(matrices) == 1:
        return matrices[0]
    mid = len(matrices) // 2
    return (
        max_plus_product(matrices[:mid])[:, :, None] + max_plus_product(matrices[mid:])
    ).max(axis=1)


def best_states(
    matrices: list[np.ndarray], entry_state: int, exit_state: int | None
) -> list[int]:
    """Return the best path's state at each chunk boundary. If ``exit_state`` is None, it may end in any state."""
    weights = matrices[0][entry_state]
    backpointers = []
    for matrix in matrices[1:]:
        candidate_weights = weights[:, None] + matrix
        backpointers.append(candidate_weights.argmax(axis=0))
        weights = candidate_weights.max(axis=0)
    states = [int(weights.argmax()) if exit_state is None else exit_state]
    for prev_states in reversed(backpointers):
        states.append(int(prev_states[states[-1]]))
    return [entry_state, *reversed(states)]
