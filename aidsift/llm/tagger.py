"""A small character-level BiLSTM-CRF sequence tagger, implemented in NumPy.

Arrays have shape (step, ..., unit, window), and both directions are computed in a single matrix
multiplication. The gates are piecewise linear and the cell activation is softsign, because
exponentials would dominate the run time when tagging every character of a corpus.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

OUTSIDE_TAG = 0
NUM_SYMBOLS = 129
# Embeddings are initialised from these classes. The last symbol represents all non-ASCII input.
_CHAR_CLASSES = (
    string.digits,
    string.ascii_letters,
    string.ascii_uppercase,
    string.whitespace,
    "@[]",
    ".:",
    "+-()",
    "=\"'_",
)
_MAX_GRADIENT_NORM = 1.0

Batch = tuple[np.ndarray, np.ndarray]
State = tuple[np.ndarray, np.ndarray]


@dataclass
class Tagger:
    """A BiLSTM-CRF tagger and its weights.

    For each direction, ``recurrent`` maps (embedding, hidden, 1) to the input, forget and output
    gates and the cell candidate. ``transitions[a, b]`` is the score of tag ``b`` following ``a``.
    """

    embeddings: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, num_tags: int, hidden_size: int, rng: np.random.Generator
    ) -> "Tagger":
        """Initialise random weights, with gates partly open and a high forget-gate bias."""
        class_flags = [
            [chr(symbol) in chars for chars in _CHAR_CLASSES]
            for symbol in range(NUM_SYMBOLS)
        ]
        recurrent = rng.normal(
            0, 0.12, (2, 4 * hidden_size, len(_CHAR_CLASSES) + hidden_size + 1)
        )
        recurrent[:, 3 * hidden_size :] *= 3
        recurrent[:, :, -1] = np.repeat([0.5, 0.8, 0.7, 0.0], hidden_size)
        weights = (
            class_flags + rng.normal(0, 0.05, np.shape(class_flags)),
            recurrent,
            rng.normal(0, 0.5, (num_tags, 2 * hidden_size)),
            np.zeros((num_tags, 1)),
            np.zeros((num_tags, num_tags)),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Return emission scores of shape (step, tag, window) for symbols of shape (step, window)."""
        return self.output @ self._read(symbols)[0] + self.output_bias

    def best_tags(self, emissions: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring tag sequence of each window, with shape (step, window).

        Viterbi decoding is skipped for windows where the outside tag wins at every step by a
        larger margin than the transition scores could offset.
        """
        max_transition_gain = 2 * (
            self.transitions.max() - self.transitions[OUTSIDE_TAG, OUTSIDE_TAG]
        )
        margin = emissions[:, OUTSIDE_TAG] - emissions[:, 1:].max(axis=1)
        needs_viterbi = (margin <= max_transition_gain).any(axis=0)
        tags = np.full(margin.shape, OUTSIDE_TAG, np.uint8)
        if needs_viterbi.any():
            tags[:, needs_viterbi] = viterbi(
                emissions[:, :, needs_viterbi], self.transitions
            )
        return tags

    def train(
        self, next_batch: Callable[[], Batch], steps: int, learning_rate: float = 0.03
    ) -> None:
        """Minimise the CRF loss with Adam, on batches of symbols and tags of shape (step, window).

        Half of each batch starts from the previous batch's final state, so that the model learns
        to handle long windows.
        """
        weights, state = list(vars(self).values()), None
        first_moments, second_moments = (
            [np.zeros_like(w) for w in weights] for _ in range(2)
        )
        # Gates saturate quickly, while the tag scores need larger updates.
        lr_multipliers = (1.0, 0.5, 4.0, 2.0, 2.0)
        for step in range(1, steps + 1):
            gradients, state = self.gradients(*next_batch(), state)
            for component in state:
                component[..., ::2] = 0
            grad_norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients)
            )
            step_size = (
                learning_rate
                * min(1.0, 2.05 - 2 * step / steps)
                * (1 - 0.98**step) ** 0.5
            )
            for weight, gradient, first_moment, second_moment, lr_multiplier in zip(
                weights, gradients, first_moments, second_moments, lr_multipliers
            ):
                gradient = gradient * min(1.0, _MAX_GRADIENT_NORM / (grad_norm + 1e-12))
                first_moment += 0.15 * (gradient - first_moment)
                second_moment += 0.02 * (gradient**2 - second_moment)
                weight -= (
                    step_size
                    * lr_multiplier
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-6)
                )

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray, state: State | None = None
    ) -> tuple[list[np.ndarray], State]:
        """Return the gradients of the per-character loss, in field order, and the final state."""
        tape, embed_dim = [], self.embeddings.shape[1]
        hidden, state = self._read(symbols, state, tape)
        d_emissions, d_transitions = _crf_gradients(
            self.output @ hidden + self.output_bias, self.transitions, tags
        )
        d_hidden = np.split(self.output.T @ d_emissions, 2, axis=1)
        d_recurrent, d_inputs = self._backward(
            np.stack([d_hidden[0], d_hidden[1][::-1]], 1), tape
        )
        d_embedded = (
            d_inputs[:, 0, :embed_dim] + d_inputs[::-1, 1, :embed_dim]
        ).transpose(1, 0, 2)
        gradients = [
            np.stack(
                [
                    np.bincount(symbols.ravel(), d.ravel(), NUM_SYMBOLS)
                    for d in d_embedded
                ],
                1,
            ),
            d_recurrent,
            (d_emissions @ hidden.transpose(0, 2, 1)).sum(axis=0),
            d_emissions.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]
        return [gradient / tags.size for gradient in gradients], state

    def _read(
        self, symbols: np.ndarray, state: State | None = None, tape: list | None = None
    ) -> tuple[np.ndarray, State]:
        """Run the BiLSTM forward pass; return hidden states (step, unit, window) and final state."""
        (steps, windows), embed_dim = symbols.shape, self.embeddings.shape[1]
        units = self.recurrent.shape[1] // 4
        dtype = self.recurrent.dtype
        embedded = self.embeddings.take(symbols, axis=0).transpose(0, 2, 1).copy()
        inputs = np.ones((2, embed_dim + units + 1, windows), dtype)
        hidden = inputs[:, embed_dim:-1]
        cell = np.zeros((2, units, windows), dtype)
        hidden[:], cell[:] = state or (0, 0)
        gates = np.empty((2, 4, units, windows), dtype)
        input_gate, forget_gate, output_gate, candidate = gates.transpose(1, 0, 2, 3)
        scratch = np.empty_like(cell)
        outputs = np.empty((steps, 2, units, windows), dtype)
        for step in range(steps):
            inputs[0, :embed_dim], inputs[1, :embed_dim] = (
                embedded[step],
                embedded[~step],
            )
            np.matmul(self.recurrent, inputs, out=gates.reshape(2, -1, windows))
            gates[:, :3].clip(0, 1, out=gates[:, :3])
            candidate.clip(-1, 1, out=candidate)
            if tape is not None:
                tape.append((inputs.copy(), gates.copy(), cell.copy()))
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=scratch)
            np.add(np.abs(cell, out=scratch), 1, out=scratch)
            np.multiply(output_gate, np.divide(cell, scratch, out=scratch), out=hidden)
            outputs[step, 0], outputs[~step, 1] = hidden
        return outputs.reshape(steps, -1, windows), (hidden, cell)

    def _backward(
        self, d_hidden: np.ndarray, tape: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return the gradients of ``recurrent`` and its inputs."""
        inputs, gates, prev_cell = map(np.stack, zip(*tape))
        input_gate, forget_gate, output_gate, candidate = gates.transpose(2, 0, 1, 3, 4)
        cell = forget_gate * prev_cell + input_gate * candidate
        scale = 1 / (1 + np.abs(cell))
        is_linear = (gates < 1) & (
            gates > np.array([0, 0, 0, -1], gates.dtype)[:, None, None]
        )
        d_gates = (
            np.stack([candidate, prev_cell, cell * scale, input_gate], axis=2)
            * is_linear
        )
        cell_slope = output_gate * scale**2
        recurrent_t = self.recurrent.transpose(0, 2, 1)
        d_inputs = np.empty_like(inputs)
        d_next = 0
        d_cell = 0
        d_gates_flat = d_gates.reshape(len(tape), 2, -1, inputs.shape[-1])
        for step in reversed(range(len(tape))):
            d_output = d_hidden[step] + d_next
            d_cell = d_cell + d_output * cell_slope[step]
            d_gates[step] *= np.stack([d_cell, d_cell, d_output, d_cell], axis=1)
            np.matmul(recurrent_t, d_gates_flat[step], out=d_inputs[step])
            d_next = d_inputs[step, :, self.embeddings.shape[1] : -1]
            d_cell = d_cell * forget_gate[step]
        return (d_gates_flat @ inputs.transpose(0, 1, 3, 2)).sum(axis=0), d_inputs


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence of each window."""
    scores = emissions.copy()
    for step in range(1, len(scores)):
        scores[step] += (scores[step - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty((len(scores), scores.shape[2]), np.uint8)
    tags[-1] = scores[-1].argmax(axis=0)
    for step in reversed(range(len(scores) - 1)):
        tags[step] = (scores[step] + transitions[:, tags[step + 1]]).argmax(axis=0)
    return tags


def _crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected minus observed tag and transition counts, using forward-backward.

    The loss includes an auxiliary per-step softmax term. It makes the outside tag score highest
    throughout plain text, which is then cheap to decode.
    """
    potentials = np.exp(
        np.maximum(emissions - emissions.max(axis=1, keepdims=True), -30)
    )
    exp_transitions = np.exp(transitions)
    num_tags = len(transitions)
    forward = potentials.copy()
    backward = potentials.copy()
    for step in range(1, len(potentials)):
        forward[step] *= exp_transitions.T @ forward[step - 1]
        forward[step] /= forward[step].sum(axis=0)
        backward[~step] *= exp_transitions @ backward[-step]
        backward[~step] /= backward[~step].sum(axis=0)
    marginals = forward * (backward / potentials)
    marginals /= marginals.sum(axis=1, keepdims=True)
    totals = (forward[:-1] * (exp_transitions @ backward[1:])).sum(
        axis=1, keepdims=True
    )
    expected = exp_transitions * (
        (forward[:-1] / totals) @ backward[1:].transpose(0, 2, 1)
    ).sum(axis=0)
    observed = np.bincount(
        (tags[:-1].astype(int) * num_tags + tags[1:]).ravel(), minlength=num_tags**2
    )
    one_hot = tags[:, None] == np.arange(num_tags)[:, None]
    softmax = potentials / potentials.sum(axis=1, keepdims=True)
    return (marginals - one_hot) + (softmax - one_hot), expected - observed.reshape(
        num_tags, num_tags
    )
