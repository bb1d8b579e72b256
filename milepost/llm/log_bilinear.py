"""A log-bilinear model of symbol sequences, trained by noise-contrastive estimation (NCE).

See Mnih and Hinton (2007) for the model and Mnih and Teh (2012) for the training method.
"""

from dataclasses import dataclass
from math import log

import numpy as np

from milepost.llm.arrays import offsets_to_group_ids
from milepost.llm.neural import Adam, Weights, random_weights, sigmoid, sum_by_row

_NOISE_SAMPLES = 16
_NOISE_GROUPS = 64
_TOKENS_PER_STEP = 32 * _NOISE_GROUPS
_TOKENS_PER_BATCH = 256


@dataclass
class LogBilinear:
    """Predicts an embedding from the context and scores it against every symbol's embedding.

    ``noise`` is the unigram distribution. Its logarithm is added to each symbol's bias, so the
    untrained model equals the unigram model and training only has to learn the effect of context.
    """

    noise: np.ndarray
    weights: Weights

    @classmethod
    def untrained(
        cls, noise: np.ndarray, context: int, dimensions: int
    ) -> "LogBilinear":
        """Initialise a context-independent model, with an extra input symbol for start padding."""
        rng = np.random.default_rng(0)
        input_dim = context * dimensions
        weights = {
            "inputs": random_weights(rng, 0.3, len(noise) + 1, dimensions),
            "positions": random_weights(rng, input_dim**-0.5, input_dim, dimensions),
            "outputs": np.zeros((len(noise), dimensions), np.float32),
            "bias": np.zeros(len(noise), np.float32),
        }
        return cls(noise, weights)

    def contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's left context, padded at the sequence boundaries in ``offsets``."""
        input_dim, dimensions = self.weights["positions"].shape
        position = np.arange(len(symbols)) - offsets[offsets_to_group_ids(offsets)]
        lagged_symbols = [
            np.where(position >= lag, np.roll(symbols, lag), len(self.noise))
            for lag in range(1, input_dim // dimensions + 1)
        ]
        return np.stack(lagged_symbols, axis=1)

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol, normalised over all symbols."""
        bias = self.weights["bias"] + np.log(self.noise).astype(np.float32)
        outputs = np.vstack([self.weights["outputs"].T, bias])
        ones = np.ones(len(bias), np.float32)
        predicted = np.ones((_TOKENS_PER_BATCH, len(outputs)), np.float32)
        log_probs = np.empty(len(symbols))
        for start in range(0, len(symbols), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            batch_size = len(symbols[batch])
            predicted[:batch_size, :-1] = (
                self._embed(contexts[batch]) @ self.weights["positions"]
            )
            logits = predicted[:batch_size] @ outputs
            target_logits = logits[np.arange(batch_size), symbols[batch]]
            # Training keeps the logits near log-probabilities, so the exponential cannot overflow.
            log_probs[batch] = target_logits - np.log(np.exp(logits, out=logits) @ ones)
        return log_probs

    def train(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        optimiser: Adam,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Train for one epoch over shuffled tokens, repeating a few to pad the last batch.

        Each small group of tokens gets its own noise samples. Sharing them across a batch would
        give rare symbols large but infrequent negative updates. Adam damps such updates, so the
        probabilities of those symbols would drift upwards.
        """
        padded_size = -(-len(symbols) // _NOISE_GROUPS) * _NOISE_GROUPS
        indices = np.resize(rng.permutation(len(symbols)), padded_size)
        batch_starts = range(0, len(indices), _TOKENS_PER_STEP)
        shape = len(batch_starts), _NOISE_GROUPS, _NOISE_SAMPLES
        noise_samples = rng.choice(len(self.noise), shape, p=self.noise)
        for start, noise_ids in zip(batch_starts, noise_samples, strict=True):
            batch = indices[start : start + _TOKENS_PER_STEP]
            gradients = self.gradients(
                contexts.take(batch, axis=0), symbols[batch], noise_ids
            )
            optimiser.step(gradients, learning_rate)

    def gradients(
        self, contexts: np.ndarray, symbols: np.ndarray, noise_ids: np.ndarray
    ) -> Weights:
        """Compute the gradients of the summed NCE loss (true symbols versus noise samples).

        Tokens are split into equal-sized groups, one per row of ``noise_ids``.
        """
        outputs = self.weights["outputs"]
        bias = self.weights["bias"] - log(noise_ids.shape[1])
        embedded = self._embed(contexts)
        predicted = embedded @ self.weights["positions"]
        grouped = predicted.reshape(len(noise_ids), -1, outputs.shape[1])
        true_outputs = outputs.take(symbols, axis=0)
        noise_outputs = outputs.take(noise_ids, axis=0)
        d_true = (
            sigmoid(np.einsum("td,td->t", predicted, true_outputs) + bias[symbols]) - 1
        )
        d_noise = sigmoid(
            noise_outputs @ grouped.swapaxes(1, 2) + bias[noise_ids, None]
        )
        d_predicted = (d_noise.swapaxes(1, 2) @ noise_outputs).reshape(predicted.shape)
        d_predicted += d_true[:, None] * true_outputs

        targets = np.append(symbols, noise_ids)
        d_noise_outputs = (d_noise @ grouped).reshape(noise_ids.size, -1)
        d_outputs = np.vstack([d_true[:, None] * predicted, d_noise_outputs])
        d_bias = np.append(d_true, d_noise.sum(2))
        d_inputs = (d_predicted @ self.weights["positions"].T).reshape(
            contexts.size, -1
        )
        return {
            "inputs": sum_by_row(contexts, d_inputs, len(outputs) + 1),
            "positions": embedded.T @ d_predicted,
            "outputs": sum_by_row(targets, d_outputs, len(outputs)),
            "bias": sum_by_row(targets, d_bias[:, None], len(outputs)).ravel(),
        }

    def _embed(self, contexts: np.ndarray) -> np.ndarray:
        return self.weights["inputs"].take(contexts, axis=0).reshape(len(contexts), -1)
