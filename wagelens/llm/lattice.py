"""SentencePiece segmentation lattice with forward Viterbi scoring and backward A* search for the n-best paths."""

import heapq
from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wagelens.llm.batches import lengths_to_offsets, split_by_size
from wagelens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# SentencePiece scores an out-of-vocabulary character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21
_NO_CHARACTER = (1 << _CODE_POINT_BITS) - 1
_NO_PIECE = -1
_CHARACTERS_PER_BATCH = 1 << 18


class PieceLattice:
    """All segmentations of words into a model's pieces. Paths sum `scores`, which default to the model's own."""

    def __init__(self, model: SentencePieceProcessor, scores: np.ndarray | None = None):
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        self._pieces = {
            model.id_to_piece(i): i
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        self._longest = max(map(len, self._pieces))
        self._unknown = model.unk_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._has_bytes = self._unknown not in self._byte_ids
        self._scores = np.array(
            [*(map(model.get_score, ids) if scores is None else scores), -np.inf]
        )
        self._scores[self._unknown] = (
            self._scores[list(self._pieces.values())].min() - _UNKNOWN_PENALTY
        )
        prefixes = sorted(
            {piece[:end] for piece in self._pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._trie_edges = pa.array(
            [
                -1,
                *[
                    nodes[text[:-1]] << _CODE_POINT_BITS | ord(text[-1])
                    for text in prefixes[1:]
                ],
            ]
        )
        self._trie_pieces = np.array(
            [self._pieces.get(prefix, _NO_PIECE) for prefix in prefixes], np.int32
        )
        bigrams = np.array(
            [*{pair for piece in self._pieces for pair in pairwise(map(ord, piece))}],
            int,
        ).reshape(-1, 2)
        bigram_chars = np.unique(bigrams)
        self._letters = np.zeros(1 << _CODE_POINT_BITS, np.uint16)
        self._letters[bigram_chars] = np.arange(len(bigram_chars)) + 1
        self._separable = np.ones((len(bigram_chars) + 1,) * 2, bool)
        self._separable[*self._letters[bigrams].T] = False

    def words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split normalized texts at boundaries no piece can span. Return the words and each text's first word index.

        Boundaries fall before spaces, around most punctuation, and between most characters of scripts without spaces.
        """
        joined = "".join(texts)
        text_starts = lengths_to_offsets([len(text) for text in texts])
        char_ids = self._letters[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        is_boundary = np.ones(len(char_ids) + 1, bool)
        is_boundary[1:-1] = self._separable[char_ids[:-1], char_ids[1:]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        utf8_bytes = f"{joined} ".encode()
        byte_offsets = np.flatnonzero(
            np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80
        )[boundaries].astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)
        )
        return words, np.searchsorted(boundaries, text_starts)

    def best_paths(self, words: pa.Array) -> pa.RecordBatch:
        """Return each word's best `ids`, their `score`, and the `margin` over the second-best path (infinite if none)."""
        ranges = [
            *split_by_size(pc.binary_length(words).to_numpy(), _CHARACTERS_PER_BATCH)
        ] or [(0, 0)]
        return pa.concat_batches(
            [self._viterbi(words[start:end]) for start, end in ranges]
        )

    def ranked_paths(
        self, words: Sequence[str]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all paths through consecutive words as (score, ids per word), in descending score order.

        The A* search runs backward from the end. Forward Viterbi scores are an exact heuristic for the remaining
        prefix, so paths are completed in score order and no dead ends are expanded.
        """
        word_offsets = list(accumulate(map(len, words), initial=0))
        forward = array("d", [0])
        for word in words:
            for end in range(1, len(word) + 1):
                forward.append(
                    max(
                        [
                            forward[-length] + score
                            for length, score, _ in self._edges_to(word, end)
                        ]
                    )
                )

        counter = count()
        # Prefer the hypothesis nearest the start on equal scores; otherwise ties would be explored breadth-first.
        heap = [(0.0, word_offsets[-1], next(counter), None)]
        while heap:
            cost, position, _, tail = heapq.heappop(heap)
            if position:
                word = bisect_left(word_offsets, position) - 1
                for length, score, piece_ids in self._edges_to(
                    words[word], position - word_offsets[word]
                ):
                    edge_cost = forward[position] - (forward[position - length] + score)
                    heapq.heappush(
                        heap,
                        (
                            cost + edge_cost,
                            position - length,
                            next(counter),
                            (word, piece_ids, tail),
                        ),
                    )
            else:
                ids = [[] for _ in words]
                while tail:
                    word, piece_ids, tail = tail
                    ids[word] += piece_ids
                yield forward[-1] - cost, ids

    def _edges_to(self, word: str, end: int) -> Iterator[tuple[int, float, list[int]]]:
        """Yield the length, score and ids of every piece that ends at character offset `end` of the word."""
        for start in range(max(end - self._longest, 0), end):
            if (piece_id := self._pieces.get(word[start:end])) is not None:
                yield end - start, self._scores.item(piece_id), [piece_id]
        if word[end - 1] not in self._pieces:
            fallback_ids = (
                self._byte_ids[list(word[end - 1].encode())].tolist()
                if self._has_bytes
                else [self._unknown]
            )
            yield 1, self._scores.item(self._unknown), fallback_ids

    def _viterbi(self, words: pa.Array) -> pa.RecordBatch:
        """Run vectorized Viterbi decoding on a batch of words. A sentinel before each word serves as its start state."""
        lengths = pc.utf8_length(words).to_numpy()
        starts = lengths_to_offsets(lengths + 1)[:-1]
        code_points = np.frombuffer(
            " ".join(["", *words.to_pylist(), ""]).encode("utf-32-le"), np.uint32
        ).copy()
        code_points[starts] = code_points[-1] = _NO_CHARACTER
        piece_table = self._pieces_ending(code_points)
        forward = np.zeros(len(code_points))
        margin = np.full(len(code_points), np.inf)
        best_step = np.zeros(len(code_points), np.int64)

        cursors, depth = starts + 1, 1
        while len(cursors := cursors[code_points[cursors] != _NO_CHARACTER]):
            steps = np.arange(1, min(depth, len(piece_table)) + 1)[:, None]
            path_scores = (
                forward[cursors - steps]
                + self._scores[piece_table[: len(steps), cursors]]
            )
            best = path_scores.argmax(axis=0), np.arange(len(cursors))
            forward[cursors], best_step[cursors] = path_scores[best], best[0] + 1
            path_scores[best] = -np.inf
            margin[cursors] = np.minimum(
                margin[cursors - best_step[cursors]],
                forward[cursors] - path_scores.max(axis=0),
            )
            cursors, depth = cursors + 1, depth + 1

        ends = cursors = starts + lengths
        on_path = np.zeros(len(code_points), bool)
        while len(cursors := cursors[best_step[cursors] > 0]):
            on_path[cursors] = True
            cursors = cursors - best_step[cursors]
        positions = np.flatnonzero(on_path)
        ids, positions = self._with_bytes(
            piece_table[best_step[positions] - 1, positions], positions, code_points
        )
        offsets = np.searchsorted(positions, np.append(starts, len(code_points)))
        return pa.record_batch(
            {
                "ids": pa.ListArray.from_arrays(offsets, ids),
                "score": forward[ends],
                "margin": margin[ends],
            }
        )

    def _pieces_ending(self, code_points: np.ndarray) -> np.ndarray:
        """Return piece ids by length (row) and end position (column), traversing the trie from every position."""
        rows = []
        cursors = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        while len(cursors):
            nodes = (
                pc.index_in(
                    nodes << _CODE_POINT_BITS | code_points[cursors], self._trie_edges
                )
                .fill_null(0)
                .to_numpy()
            )
            cursors = cursors[nodes > 0]
            nodes = nodes[nodes > 0].astype(np.int64)
            rows.append(np.full(len(code_points), _NO_PIECE, np.int32))
            rows[-1][cursors] = self._trie_pieces[nodes]
            cursors = cursors + 1
        rows[0][rows[0] == _NO_PIECE] = self._unknown
        return np.stack(rows)

    def _with_bytes(
        self, ids: np.ndarray, positions: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode unknown characters as UTF-8 byte pieces if the model supports byte fallback."""
        if not self._has_bytes:
            return ids, positions
        unknown_chars = code_points[positions[ids == self._unknown]]
        widths = np.ones(len(ids), np.int64)
        widths[ids == self._unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, side="right"
        )
        ids = ids.repeat(widths)
        ids[ids == self._unknown] = self._byte_ids[
            list(unknown_chars.tobytes().decode("utf-32-le").encode())
        ]
        return ids, positions.repeat(widths)
