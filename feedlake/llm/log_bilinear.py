"""NumPy implementation of a class-factored log-bilinear language model (Mnih and Teh, ICML 2012).

Context embeddings are projected linearly to a predicted vector, and its dot products with the target embeddings are
the scores. A unit's probability is factored as P(class) * P(unit | class), so exact normalisation takes two small
matrix products instead of one over the whole vocabulary. Training skips normalisation: noise-contrastive
estimation (NCE) learns both factors by discriminating the true class and unit from noise samples.
"""

import numpy as np

from feedlake.llm.batches import offsets_to_row_indices

SCORING_ROWS = 1024
MAX_SAFE_SCORE = 70
STEP_TOKENS = 1024
NOISE_SAMPLES = 2
NOISE_POOL = 1 << 15
LEARNING_RATE = 0.1


class LogBilinear:
    """A model over unit ids 0 to ``len(frequencies) - 1``, initialised to their unigram distribution.

    ``weights`` stacks all parameters row-wise: the context embeddings (the last is start-of-text padding), the
    target embeddings of the units and then of the classes, and one projection matrix per context position. The
    last column of a target embedding is its bias.
    """

    def __init__(
        self,
        frequencies: np.ndarray,
        context: int,
        dimensions: int,
        classes: int,
        seed: int,
    ):
        self.units = len(frequencies)
        self.context = context
        # Bin by equal square-root frequency mass so that frequent units end up in small classes.
        sqrt_freqs = np.sqrt(frequencies)
        bins = (
            (np.cumsum(sqrt_freqs) - sqrt_freqs) / sqrt_freqs.sum() * classes
        ).astype(int)
        _, self._class_starts, self._class_of, self._class_sizes = np.unique(
            bins, True, True, True
        )
        self._class_shares = np.bincount(
            self._class_of, frequencies / frequencies.sum()
        )

        self._first_unit = self.units + 1
        self._first_class = self._first_unit + self.units
        self._first_matrix = self._first_class + len(self._class_sizes)
        self.weights = np.zeros(
            (self._first_matrix + context * dimensions, dimensions), np.float32
        )
        self.weights[: self._first_unit] = np.random.default_rng(seed).normal(
            0, 0.1, (self._first_unit, dimensions)
        )
        in_class_probs = (
            frequencies / np.bincount(self._class_of, frequencies)[self._class_of]
        )
        self.weights[self._first_unit : self._first_class, -1] = np.log(
            in_class_probs * self._class_sizes[self._class_of]
        )
        self.weights[self._first_matrix :] = np.tile(np.eye(dimensions), (context, 1))

    def histories(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each unit's context window: the preceding units in the same text, nearest first."""
        positions = np.arange(len(units)) - offsets[offsets_to_row_indices(offsets)]
        lagged_units = [
            np.where(positions >= n, np.roll(units, n), self.units)
            for n in range(1, self.context + 1)
        ]
        return np.stack(lagged_units, axis=1)

    def log_probabilities(self, histories: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return the natural log of each unit's normalised probability given its history."""
        class_vectors = self.weights[self._first_class : self._first_matrix].copy()
        class_vectors[:, -1] += np.log(self._class_shares)
        classes = self._class_of[units].astype(np.uint16)
        rows_by_class = np.split(
            np.argsort(classes, kind="stable"), np.cumsum(np.bincount(classes))[:-1]
        )
        log_probs = np.empty(len(units))
        for class_id, (class_rows, offset, size) in enumerate(
            zip(rows_by_class, self._class_starts, self._class_sizes)
        ):
            unit_vectors = self.weights[self._first_unit + offset :][:size]
            for start in range(0, len(class_rows), SCORING_ROWS):
                rows = class_rows[start : start + SCORING_ROWS]
                predicted = self._predict(histories.take(rows, axis=0))[1].T.copy()
                in_class_log_probs = _log_softmax_at(
                    unit_vectors, predicted, units[rows] - offset
                )
                log_probs[rows] = (
                    _log_softmax_at(class_vectors, predicted, class_id)
                    + in_class_log_probs
                )
        return log_probs

    def learn(
        self,
        histories: np.ndarray,
        units: np.ndarray,
        squared_grads: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad pass over the shuffled examples, updating the per-row accumulator ``squared_grads``."""
        order = rng.permutation(len(units))
        histories = histories.take(order, axis=0)
        targets = self.with_noise(units[order], rng)
        # Viewing each row as a single value makes the write-back several times faster.
        row_dtype = f"V{self.weights[0].nbytes}"
        for start in range(0, len(order), STEP_TOKENS):
            batch = slice(start, start + STEP_TOKENS)
            rows, gradients = self.gradients(histories[batch], targets[batch])
            squared_grads[rows] += (
                np.einsum("ij,ij->i", gradients, gradients) / gradients.shape[1]
            )
            gradients *= (LEARNING_RATE / np.sqrt(squared_grads[rows] + 1))[:, None]
            self.weights.view(row_dtype).put(
                rows, (self.weights.take(rows, axis=0) + gradients).view(row_dtype)
            )

    def with_noise(self, units: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return each example's target rows: its true class and unit, then alternating noise classes and units.

        Noise classes are sampled by frequency, and noise units uniformly from the true class.
        """
        classes = self._class_of[units]
        shape = (len(units), NOISE_SAMPLES)
        targets = np.empty((len(units), 2 + 2 * NOISE_SAMPLES), np.intp)
        targets[:, 0], targets[:, 1] = (
            self._first_class + classes,
            self._first_unit + units,
        )
        pool = self._first_class + rng.choice(
            len(self._class_shares), NOISE_POOL, p=self._class_shares
        )
        targets[:, 2::2] = pool[rng.integers(NOISE_POOL, size=shape)]
        starts = self._first_unit + self._class_starts[classes]
        sizes = self._class_sizes[classes]
        for column in targets.T[3::2]:
            column[:] = starts + (rng.random(len(units)) * sizes).astype(np.intp)
        return targets

    def gradients(
        self, histories: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``weights`` rows in use and the gradient of the NCE log-likelihood for each.

        A score is the log ratio of the model probability to the noise probability.
        """
        context_vectors, predicted = self._predict(histories)
        target_vectors = self.weights.take(targets, axis=0)
        log_odds = np.einsum("ntd,nd->nt", target_vectors, predicted) - np.float32(
            np.log(NOISE_SAMPLES)
        )
        errors = -0.5 - 0.5 * np.tanh(0.5 * log_odds)
        errors[:, :2] += 1
        grad_predicted = np.einsum("nt,ntd->nd", errors, target_vectors)
        grad_predicted[:, -1] = 0
        grad_target = np.einsum("nt,nd->ntd", errors, predicted)
        grad_context = grad_predicted @ self.weights[self._first_matrix :].T
        rows = np.concatenate(
            [
                targets.ravel(),
                histories.ravel(),
                np.arange(self._first_matrix, len(self.weights)),
            ]
        )
        grads = grad_target, grad_context, context_vectors.T @ grad_predicted
        return self._sum_by_row(
            rows,
            np.concatenate([grad.reshape(-1, predicted.shape[1]) for grad in grads]),
        )

    def _predict(self, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context_vectors = self.weights.take(histories, axis=0).reshape(
            len(histories), -1
        )
        predicted = context_vectors @ self.weights[self._first_matrix :]
        predicted[:, -1] = 1
        return context_vectors, predicted

    def _sum_by_row(
        self, rows: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row_to_index = np.empty(len(self.weights), np.intp)
        positions = np.arange(len(rows))
        row_to_index[rows] = positions
        unique_rows = rows[row_to_index[rows] == positions]
        # View the values as complex numbers to sum two columns at a time.
        sums = np.zeros((len(unique_rows), values.shape[1]), np.float32)
        pairs = values.view(np.complex64)
        row_to_index[unique_rows] = positions[: len(unique_rows)]
        flat_indices = (
            np.arange(sums.size // 2)
            .reshape(len(unique_rows), -1)
            .take(row_to_index[rows], axis=0)
        )
        np.add.at(sums.view(np.complex64).ravel(), flat_indices.ravel(), pairs.ravel())
        return unique_rows, sums


def _log_softmax_at(
    vectors: np.ndarray, predicted: np.ndarray, target_indices: np.ndarray | int
) -> np.ndarray:
    """Return the column-wise log-softmax of ``vectors @ predicted`` at ``target_indices``."""
    scores = vectors @ predicted
    # Subtracting the maximum doubles the runtime, so only do it when exp could overflow.
    if np.abs(vectors).max(axis=0) @ np.abs(predicted).max(axis=1) > MAX_SAFE_SCORE:
        scores -= scores.max(axis=0)
    target_scores = scores[target_indices, np.arange(scores.shape[1])]
    return np.minimum(
        target_scores
        - np.log(np.ones(len(vectors), np.float32) @ np.exp(scores, out=scores)),
        0,
    )
