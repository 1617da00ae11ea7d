"""Max-plus lattice operations for encoding the chunks of a document independently.

A document is split into chunks at fixed offsets, regardless of content. The *state* at a chunk
boundary is the piece that covers the next character. Each chunk yields a transfer matrix holding
the path score for every pair of entry and exit states, or negative infinity if there is no path.
An up-sweep combines the matrices pairwise in a tree of max-plus products. A down-sweep resolves
the state at every boundary, and each chunk then backtraces its own part of the path.

For a BPE model, a sequence of pieces is the encoding of its text if and only if every adjacent
pair, encoded on its own, yields the same two pieces (Berglund and van der Merwe 2023). Only these
transitions have a finite score, so the unique finite path matches encoding the whole document.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tabforge.llm.arrays import to_list_array, list_offsets, text_bytes

# Appending this protobuf field to a model disables its dummy prefix and whitespace trimming.
VERBATIM_NORMALIZER = b"\x1a\x04\x18\x00\x20\x00"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
STEP_CACHE_SIZE = 2**17
NO_PATH_MESSAGE = "no sequence of pieces encodes the text; is this a BPE model?"

Span = tuple[int, int]


@dataclass(frozen=True)
class Lattice:
    """The segmentation lattice of a SentencePiece model over normalised text."""

    model: bytes

    @cached_property
    def original(self) -> SentencePieceProcessor:
        """The unmodified model, which normalises, encodes and decodes whole texts."""
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """A processor that encodes a normalised substring without treating it as a new text."""
        return SentencePieceProcessor(model_proto=self.model + VERBATIM_NORMALIZER)

    @cached_property
    def pieces(self) -> dict[str, int]:
        """The piece-to-id mapping, excluding byte, control, unknown and unused pieces."""
        model = self.processor
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            n
            for n in range(model.vocab_size())
            if not any(fn(n) for fn in special_checks)
        ]
        return dict(zip(model.id_to_piece(ids), ids))

    @cached_property
    def longest(self) -> int:
        """The maximum piece length in characters."""
        return max(map(len, self.pieces))

    @cached_property
    def keeps_words_apart(self) -> bool:
        """True if no piece spans the end of a word and the following space."""
        return not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    @cached_property
    def stay_apart(self) -> Callable[[str, str], bool]:
        """A cached check for a valid transition between two pieces. Either may be empty."""

        @lru_cache(STEP_CACHE_SIZE)
        def has_transition(left: str, right: str) -> bool:
            return self.processor.encode(left + right) == self._ids(left) + self._ids(
                right
            )

        return has_transition

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode whole normalised texts to piece ids with the native SentencePiece encoder."""
        return self._by_words(texts, partial(self.processor.encode, num_threads=1))

    def trace(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode substrings returned by :meth:`stretch` to piece ids by backtracing."""
        return self._by_words(texts, lambda words: list(map(self._backtrace, words)))

    def _by_words(
        self, texts: Sequence[str], encode_fn: Callable[[list], list]
    ) -> pa.ListArray:
        """Encode each distinct word once and reassemble the ids for each text.

        Texts are only split into words if no piece spans a word boundary, since every path then
        passes through those boundaries.
        """
        data, byte_offsets = text_bytes(pa.array(texts, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[byte_offsets] = True
        if self.keeps_words_apart:
            lead_byte, *rest = SPACE_MARKER.encode()
            spaces = np.flatnonzero(data == lead_byte)
            spaces = spaces[
                (data[spaces + 1] == rest[0]) & (data[spaces + 2] == rest[1])
            ]
            is_boundary[spaces[np.diff(spaces, prepend=-4) > 3]] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        dict_encoded = words.dictionary_encode()
        ids_by_word = encode_fn(dict_encoded.dictionary.to_pylist())
        ids = pa.array(ids_by_word, pa.list_(pa.int32())).take(dict_encoded.indices)
        return to_list_array(
            list_offsets(ids)[np.searchsorted(offsets, byte_offsets)], ids.flatten()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text, preserving nulls."""
        ids = id_lists.flatten().to_numpy()
        texts = [
            self.original.decode(ids[start:end].tolist()) if start < end else ""
            for start, end in pairwise(list_offsets(id_lists))
        ]
        return pa.array(texts, pa.string(), mask=np.array(id_lists.is_null()))

    def states(self, text: str, pos: int) -> list[Span]:
        """Return the spans of pieces that may cover ``text[pos]``; an empty span at either end."""
        if pos in (0, len(text)):
            return [(pos, pos)]
        return [
            (start, end)
            for start in range(max(pos - self.longest + 1, 0), pos + 1)
            for end in range(pos + 1, min(start + self.longest, len(text)) + 1)
            if end - start == 1 or text[start:end] in self.pieces
        ]

    def transfer(self, text: str, begin: int, end: int) -> np.ndarray:
        """Compute the transfer matrix between two chunk boundaries, up to an additive constant.

        All paths pass through any position that no piece spans. The text between two such
        positions adds the same score to every path, so it is skipped.
        """
        entries = self.states(text, begin)
        exits = self.states(text, end)
        interior = range(begin + 1, end)
        first = next((pos for pos in interior if self._is_gap(text, pos)), None)
        if first is None:
            return self._paths(text, entries, exits)
        last = next(pos for pos in reversed(interior) if self._is_gap(text, pos))
        return max_plus(
            self._paths(text, entries, [(first, first)]),
            self._paths(text, [(last, last)], exits),
        )

    def stretch(
        self, text: str, begin: int, end: int, entry_state: int, exit_state: int
    ) -> str:
        """Return the substring to backtrace, from the entry piece to just before the exit piece."""
        start, _ = self.states(text, begin)[entry_state]
        stop, _ = self.states(text, end)[exit_state]
        return text[start:stop]

    def _backtrace(self, text: str) -> list[int]:
        """Find the piece ids by following transitions back from the end, longest piece first.

        At most one path leads back to any position, so dead ends are never revisited.
        """
        pieces = self.pieces
        has_transition = self.stay_apart
        dead_ends = set()
        path, end = [""], len(text)
        while end:
            for start in range(max(end - self.longest, 0), end):
                piece = text[start:end]
                is_piece = piece in pieces or start + 1 == end
                if (
                    is_piece
                    and start not in dead_ends
                    and has_transition(piece, path[-1])
                ):
                    path.append(piece)
                    end = start
                    break
            else:
                if len(path) == 1:
                    raise ValueError(NO_PATH_MESSAGE)
                dead_ends.add(end)
                end += len(path.pop())
        return [piece_id for piece in path[:0:-1] for piece_id in self._ids(piece)]

    def _ids(self, piece: str) -> list[int]:
        """Return a piece's id, or the byte fallback ids of an out-of-vocabulary character."""
        return (
            [self.pieces[piece]]
            if piece in self.pieces
            else self.processor.encode(piece)
        )

    def _is_gap(self, text: str, pos: int) -> bool:
        return all(start == pos for start, _ in self.states(text, pos))

    def _paths(
        self, text: str, entries: Sequence[Span], exits: Sequence[Span]
    ) -> np.ndarray:
        encode = cache(self.processor.encode)

        @cache
        def score_text(substring: str) -> float:
            return sum(map(self.processor.get_score, encode(substring)))

        def piece_length(piece_id: int) -> int:
            piece = self.processor.id_to_piece(piece_id)
            return len(piece) if piece in self.pieces else 1

        @cache
        def score_path(entry_piece: str, middle: str, exit_piece: str) -> float:
            ids = encode(middle)
            second = middle[: piece_length(ids[0])] if ids else exit_piece
            penultimate = middle[-piece_length(ids[-1]) :] if ids else entry_piece
            if self.stay_apart(entry_piece, second) and self.stay_apart(
                penultimate, exit_piece
            ):
                return score_text(entry_piece) + score_text(middle)
            return -np.inf

        return np.array(
            [
                [score_path(text[a:b], text[b:c], text[c:d]) for c, d in exits]
                for a, b in entries
            ]
        )


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring."""
    return (left[:, :, None] + right).max(axis=1)


def viterbi_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at each boundary, given a single initial and final state."""
    levels = [matrices]
    while len(children := levels[-1]) > 1:
        levels.append(
            [reduce(max_plus, children[i : i + 2]) for i in range(0, len(children), 2)]
        )
    if not np.isfinite(levels.pop()[0][0, 0]):
        raise ValueError(NO_PATH_MESSAGE)
    states = [0, 0]
    for level in reversed(levels):
        refined = [0]
        for left, (start, stop) in zip(range(0, len(level), 2), pairwise(states)):
            if left + 1 < len(level):
                refined.append(
                    int(np.argmax(level[left][start] + level[left + 1][:, stop]))
                )
            refined.append(stop)
        states = refined
    return states
