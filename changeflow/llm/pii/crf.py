"""A semi-Markov conditional random field over entity segments (Sarawagi and Cohen, 2004).

A labelling segments a line into bounded-length entities and single outside (non-entity) tokens. Its
score is the sum of its entities' feature weights, plus a transition weight for each pair of
adjacent entities. Boundaries and entity kinds are therefore predicted jointly for the whole line.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from changeflow.llm.pii.patterns import Span
from changeflow.llm.pii.segments import MAX_TOKENS, N_FEATURES, Tokens

Example = tuple[str, list[Span]]


@dataclass(frozen=True)
class SemiCrf:
    """Semi-Markov CRF with segment ``weights[feature, kind]`` and ``transitions[kind, next]``."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each segment's score for each entity kind."""
        return sum(self.weights[column] for column in features.T)

    def decode(self, lines: Sequence[str]) -> Iterator[tuple[int, Span]]:
        """Yield ``(line index, span)`` for each entity in each line's highest-scoring labelling."""
        tokens = Tokens(lines)
        # Prune segments below this score: outside tokens outscore them regardless of transitions.
        min_score = -2 * self.transitions.max(initial=0)
        segments = []
        for starts, length in tokens.candidates():
            scores = self.scores(tokens.features(starts, length))
            row, kind = np.nonzero(scores > min_score)
            columns = starts[row] + length, starts[row], kind, scores[row, kind]
            segments += zip(*(column.tolist() for column in columns))
        for end, start, kind in viterbi_decode(segments, self.transitions):
            span = Span(
                self.kinds[kind], int(tokens.starts[start]), int(tokens.ends[end - 1])
            )
            yield int(tokens.line[start]), span


def viterbi_decode(
    segments: Sequence[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return the best path through ``(end, start, kind, score)`` segments, omitting the scores.

    Outside tokens score zero, so only segment boundaries are visited.
    """
    transition_scores = transitions.tolist()
    segments_by_start, paths_by_end = {}, {}
    for segment in segments:
        segments_by_start.setdefault(segment[1], []).append(segment)
        paths_by_end[segment[0]] = {}

    # A path is (total score, backpointer). ``best_outside`` is the best ending in an outside token.
    best_outside = 0.0, None
    for position in sorted(segments_by_start.keys() | paths_by_end.keys()):
        incoming = paths_by_end.pop(position, {})
        for end, start, kind, score in segments_by_start.get(position, ()):
            candidate_paths = (
                (total + transition_scores[prev_kind][kind], backpointer)
                for prev_kind, (total, backpointer) in incoming.items()
            )
            total, backpointer = max(
                [best_outside, *candidate_paths], key=lambda path: path[0]
            )
            if (
                kind not in paths_by_end[end]
                or total + score > paths_by_end[end][kind][0]
            ):
                paths_by_end[end][kind] = total + score, (
                    (end, start, kind),
                    backpointer,
                )
        best_outside = max([best_outside, *incoming.values()], key=lambda path: path[0])

    best_path, backpointer = [], best_outside[1]
    while backpointer:
        segment, backpointer = backpointer
        best_path.append(segment)
    return best_path[::-1]


def fit_crf(
    examples: Sequence[Example],
    epochs: int = 2,
    batch_size: int = 128,
    learning_rate: float = 1.0,
) -> SemiCrf:
    """Maximise the conditional likelihood of annotated lines with AdaGrad, without shuffling.

    Annotations that do not match a candidate segment cannot be learnt and are ignored.
    """
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    weights = np.zeros((N_FEATURES, len(kinds)), np.float32)
    model = SemiCrf(kinds, weights, np.zeros((len(kinds), len(kinds))))
    batches = [
        _Lattice(examples[start : start + batch_size], kinds)
        for start in range(0, len(examples), batch_size)
    ]
    sq_grad_sum = np.ones_like(weights)
    transition_sq_grad_sum = np.ones_like(model.transitions)
    for lattice in batches * epochs:
        gradient, transition_gradient = lattice.gradients(model)
        sq_grad_sum[lattice.used] += gradient**2
        weights[lattice.used] -= (
            learning_rate * gradient / np.sqrt(sq_grad_sum[lattice.used])
        )
        transition_sq_grad_sum += transition_gradient**2
        model.transitions[:] -= (
            learning_rate * transition_gradient / np.sqrt(transition_sq_grad_sum)
        )
    return model


class _Lattice:
    """Lattice of all candidate segments in a batch of training examples."""

    def __init__(self, examples: Sequence[Example], kinds: Sequence[str]):
        tokens = Tokens([line for line, _ in examples])
        candidates = list(tokens.candidates())
        starts = np.concatenate([indices for indices, _ in candidates])
        lengths = np.concatenate(
            [np.full(len(indices), n) for indices, n in candidates]
        )
        self._features = np.vstack(
            [tokens.features(*candidate) for candidate in candidates]
        )
        self.used, self._slots = np.unique(self._features.ravel(), return_inverse=True)

        line_indices = tokens.line[starts]
        self._at = (
            starts - np.searchsorted(tokens.line, line_indices),
            lengths - 1,
            line_indices,
        )
        self._shape = (
            (self._at[0] + lengths).max(initial=0),
            MAX_TOKENS,
            len(examples),
            len(kinds),
        )
        span_keys = zip(
            line_indices.tolist(),
            tokens.starts[starts],
            tokens.ends[starts + lengths - 1],
        )
        row_by_span = {key: row for row, key in enumerate(span_keys)}

        self._truth = np.zeros((len(starts), len(kinds)))
        self._true_transitions = np.zeros((len(kinds), len(kinds)))
        kind_by_end = {}
        for line_idx, (_, spans) in enumerate(examples):
            for span in sorted(spans, key=lambda span: span.start):
                if (
                    row := row_by_span.get((line_idx, span.start, span.end))
                ) is not None:
                    kind = kind_by_end[starts[row] + lengths[row]] = kinds.index(
                        span.kind
                    )
                    self._truth[row, kind] = 1
                    if starts[row] in kind_by_end:
                        self._true_transitions[kind_by_end[starts[row]], kind] += 1

    def gradients(self, model: SemiCrf) -> tuple[np.ndarray, np.ndarray]:
        """Return expected minus observed counts for the ``used`` features and the transitions."""
        potentials = np.zeros(self._shape)
        potentials[self._at] = np.exp(model.scores(self._features).astype(np.float64))
        marginals, expected_transitions = compute_marginals(
            potentials, np.exp(model.transitions), self._at
        )
        errors = np.repeat(marginals - self._truth, self._features.shape[1], axis=0)
        gradient = np.column_stack(
            [np.bincount(self._slots, error) for error in errors.T]
        )
        return gradient, expected_transitions - self._true_transitions


def compute_marginals(
    potentials: np.ndarray,
    transition_potentials: np.ndarray,
    indices: tuple[np.ndarray, np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals at ``indices`` and expected transition counts by forward-backward.

    ``potentials[start, length - 1, line, kind]`` and ``transition_potentials`` are exponentiated
    scores.
    """
    n_tokens, max_length, n_lines, n_kinds = potentials.shape
    # Forward (alpha) and backward (beta) weights at each position, split by whether the preceding
    # segment is an entity or an outside token.
    alpha_entity, beta_entity = np.zeros(
        (2, n_tokens + max_length + 1, n_lines, n_kinds)
    )
    alpha_outside, beta_outside = np.zeros((2, n_tokens + 1, n_lines, 1))
    alpha_start, beta_start = np.zeros((2, n_tokens, n_lines, n_kinds))

    alpha_outside[0] = beta_outside[n_tokens] = beta_entity[n_tokens] = 1
    for t in range(n_tokens):
        alpha_start[t] = alpha_outside[t] + alpha_entity[t] @ transition_potentials
        alpha_entity[t + 1 : t + 1 + max_length] += alpha_start[t] * potentials[t]
        alpha_outside[t + 1] = alpha_outside[t] + alpha_entity[t].sum(
            axis=1, keepdims=True
        )
    for t in reversed(range(n_tokens)):
        beta_start[t] = (potentials[t] * beta_entity[t + 1 : t + 1 + max_length]).sum(
            axis=0
        )
        beta_outside[t] = beta_outside[t + 1] + beta_start[t].sum(axis=1, keepdims=True)
        beta_entity[t] = beta_outside[t + 1] + beta_start[t] @ transition_potentials.T

    normaliser, (start, length_idx, line_idx) = beta_outside[0], indices
    segment_weights = (
        alpha_start[start, line_idx]
        * potentials[indices]
        * beta_entity[start + length_idx + 1, line_idx]
    )
    expected_transitions = (
        np.einsum("tli,tlj->ij", alpha_entity[:n_tokens] / normaliser, beta_start)
        * transition_potentials
    )
    return segment_weights / normaliser[line_idx], expected_transitions
