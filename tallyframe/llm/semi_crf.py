"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004).

A labelling cuts a sequence of tokens into typed segments of bounded length, and single tokens that
lie outside all of them. A segment scores the weights of its whole-span features, two that touch
add a weight for their pair of types, and an outside token scores 0.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 17
Segment = tuple[int, int, int]  # first token, token after the last, type

_LOG_ZERO = np.float32(-1e9)


class Candidates(NamedTuple):
    """Spans of tokens that may be segments, each with a row of hashed `features`."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class TrainingBatch(NamedTuple):
    """Sequences laid end to end between `bounds`, with their candidates and true segments."""

    bounds: np.ndarray
    candidates: Candidates
    truth: Sequence[Segment]


@dataclass(frozen=True)
class SemiCrf:
    """`weights` by feature and type, and `transitions` by the types of two touching segments."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, candidates: Candidates) -> np.ndarray:
        return sum(
            self.weights.take(feature, axis=0) for feature in candidates.features.T
        )

    def decode(self, blocks: Iterable[Candidates]) -> list[Segment]:
        """The segments of the best labelling, with boundaries and types chosen together.

        A segment that would lose to outside tokens even between its best neighbours is on no best
        path, so the dynamic program visits only the few others.
        """
        hopeless = -2 * max(float(self.transitions.max()), 0.0)
        viable = []
        for block in blocks:
            scores = self.scores(block)
            at, kinds = np.nonzero(scores > hopeless)
            columns = (block.starts[at], block.ends[at], kinds, scores[at, kinds])
            viable += zip(*(column.tolist() for column in columns))
        return _viterbi_decode(viable, self.transitions.tolist())


def fit_semi_crf(
    lessons: Sequence[TrainingBatch], types: int, epochs: int = 3, step: float = 0.5
) -> SemiCrf:
    """Maximise the conditional likelihood by AdaGrad, a lesson at a time.

    A true segment that is not among the candidates counts as outside tokens.
    """
    shapes = [(2**FEATURE_BITS, types), (types, types)]
    model = SemiCrf(*(np.zeros(shape, np.float32) for shape in shapes))
    # Starting the sums of squares at 1 keeps rare features, such as single words, small.
    weight_squares, transition_squares = (
        np.ones(shape, np.float32) for shape in shapes
    )
    prepared = [(lesson, *_observed_counts(lesson, types)) for lesson in lessons]
    for lesson, true_segments, true_pairs in prepared * epochs:
        segments, pairs = expected_counts(model, lesson)
        features = lesson.candidates.features
        used, place = np.unique(features.ravel(), return_inverse=True)
        surplus = (true_segments - segments).repeat(features.shape[1], axis=0)
        slope = np.stack(
            [np.bincount(place, column, len(used)) for column in surplus.T], axis=1
        )
        weight_squares[used] += slope**2
        model.weights[used] += step * slope / np.sqrt(weight_squares[used])
        transition_squares += (true_pairs - pairs) ** 2
        model.transitions[:] += (
            step * (true_pairs - pairs) / np.sqrt(transition_squares)
        )
    return model


def expected_counts(
    model: SemiCrf, lesson: TrainingBatch
) -> tuple[np.ndarray, np.ndarray]:
    """By forward and backward sums: the chance of each candidate and type, and of touching pairs.

    Type 0 of the lattice is an outside token. Shorter sequences are padded with those, at no cost.
    """
    starts, ends, _ = lesson.candidates
    sequence = np.searchsorted(lesson.bounds, starts, side="right") - 1
    first = starts - lesson.bounds[sequence]
    width = ends - starts
    count = len(lesson.bounds) - 1
    length = np.diff(lesson.bounds).max(initial=0)
    widest = width.max(initial=1)
    scores = model.scores(lesson.candidates)
    moves = np.pad(model.transitions, (1, 0))[:, :, None]
    lattice = np.full((length, widest, len(moves), count), _LOG_ZERO)
    lattice[:, 0, 0] = 0
    lattice[first, width - 1, 1:, sequence] = scores

    # By position and type: paths up to a segment's end or start, and on from its start or end.
    to_end, to_start, from_start, from_end = np.zeros(
        (4, length + 1, len(moves), count), "f4"
    )
    to_end[0, 1:] = _LOG_ZERO
    for at in range(length):
        to_start[at] = _logsumexp(to_end[at][:, None] + moves)
        back = np.arange(min(widest, at + 1))
        to_end[at + 1] = _logsumexp(to_start[at - back] + lattice[at - back, back])
    for at in reversed(range(length)):
        ahead = from_end[at + 1 : at + 1 + widest]
        from_start[at] = _logsumexp(lattice[at, : len(ahead)] + ahead)
        from_end[at] = _logsumexp(from_start[at][:, None] + moves.swapaxes(0, 1))

    total = _logsumexp(to_end[length])
    around = to_start[first, 1:, sequence] + from_end[first + width, 1:, sequence]
    pairs = to_end[:length, :, None] + moves + from_start[:length, None] - total
    return (
        _clipped_exp(around + scores - total[sequence, None]),
        _clipped_exp(pairs).sum(axis=(0, 3))[1:, 1:],
    )


def _observed_counts(
    lesson: TrainingBatch, types: int
) -> tuple[np.ndarray, np.ndarray]:
    """The true labelling, in the form of `expected_counts`."""
    starts, ends, _ = lesson.candidates
    places = {span: at for at, span in enumerate(zip(starts.tolist(), ends.tolist()))}
    truth = [segment for segment in lesson.truth if segment[:2] in places]
    ending = {end: kind for _, end, kind in truth}
    segments = np.zeros((len(starts), types), np.int8)
    pairs = np.zeros((types, types))
    for start, end, kind in truth:
        segments[places[start, end], kind] = 1
        if start in ending:
            pairs[ending[start], kind] += 1
    return segments, pairs


def _viterbi_decode(
    viable: list[tuple[int, int, int, float]], transitions: list[list[float]]
) -> list[Segment]:
    """Viterbi over the positions where segments start or end. A path is its score and a trail."""
    starting = defaultdict(list)
    ending = defaultdict(dict)
    for start, *rest in viable:
        starting[start].append(rest)
    outside = (0.0, None)
    for at in sorted({place for start, end, _, _ in viable for place in (start, end)}):
        arrived = ending.pop(at, {})
        for end, kind, score in starting.pop(at, ()):
            touching = (
                (s + transitions[last][kind], t) for last, (s, t) in arrived.items()
            )
            before, trail = max([outside, *touching], key=lambda path: path[0])
            if kind not in ending[end] or before + score > ending[end][kind][0]:
                ending[end][kind] = (before + score, ((at, end, kind), trail))
        outside = max([outside, *arrived.values()], key=lambda path: path[0])

    segments, trail = [], outside[1]
    while trail:
        segment, trail = trail
        segments.append(segment)
    return segments[::-1]


def _clipped_exp(logs: np.ndarray) -> np.ndarray:
    """Stays clear of subnormal numbers, which are very slow."""
    return np.exp(np.maximum(logs, -40))


def _logsumexp(logs: np.ndarray) -> np.ndarray:
    peak = logs.max(axis=0)
    return peak + np.log(_clipped_exp(logs - peak).sum(axis=0))
