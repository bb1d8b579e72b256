"""A CNN classifier that scores a text by its most predictive words (based on Kim, 2014)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from milepost.llm.arrays import sizes_to_offsets, offsets_to_group_ids, text_slices
from milepost.llm.neural import Adam, Weights, random_weights, sigmoid
from milepost.llm.words import HashedWords

N_BUCKETS = 2**17
FILTER_WIDTHS = (1, 2, 3)
TOP_K = 3
LEAK_PROBABILITY = 0.1

_EMBEDDING_DIM = 8
_FILTERS_PER_WIDTH = 8
_PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_SHORT_WORDS = 20
_USUAL_WORDS = 150
_LONG_WORDS = 3_000
# Restricts each filter to its own width within the widest window.
_FILTER_MASK = np.arange(
    _MAX_FILTER_WIDTH * _EMBEDDING_DIM
) < _EMBEDDING_DIM * np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH).reshape(-1, 1)

_BATCH_SIZE = 16
_NEGATIVES_PER_CONCAT = 12
_WORD_DROPOUT = 0.1
_DENSE_LEARNING_RATE = 0.005
_EMBEDDING_LEARNING_RATE = 0.3
_EMBEDDING_DECAY = 0.002


def extract_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each distinct word and its byte prefixes, so inflected forms share features.

    Returns the hashes indexed by feature type and distinct word, the dictionary code of the word
    at each position, and the text offsets.
    """
    words = HashedWords(texts)
    encoded = pa.array(words.hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[codes] = np.arange(len(codes))
    prefix_hashes = [words.stems(positions, n_bytes) for n_bytes in _PREFIX_BYTES]
    return np.stack([words.hashes[positions], *prefix_hashes]), codes, words.offsets


@dataclass
class TextCnn:
    """A text CNN with hashed embeddings, multi-width filters, k-max pooling and a sigmoid output.

    Pooling keeps each filter's top three activations (Kalchbrenner et al., 2014), and the output
    layer also takes text length as a feature. This distinguishes one borderline word in a long text
    from several in a short one.

    A word's embedding is the sum of its features' bucket embeddings. Each bucket is tagged with the
    feature it was trained on and returns zero for any other. Otherwise, under max pooling, a single
    hash collision with an offensive word would cause a false positive.
    """

    tags: np.ndarray
    embeddings: np.ndarray
    weights: Weights

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, n_steps: int) -> "TextCnn":
        """Train on full texts with 0/1 labels. If either class is missing, scores are constant."""
        rng = np.random.default_rng(0)
        chunks = [
            extract_word_features(texts[text_slice])
            for text_slice in text_slices(texts)
        ]
        model = cls._primed(*_score_features(chunks, labels), rng)
        if len(np.unique(labels)) < 2:
            model.weights["output"][:] = 0
            model.weights["output_bias"][:] = np.log(
                (labels.sum() + 1) / (sum(labels == 0) + 1)
            )
            return model

        examples = []
        for features, codes, offsets in chunks:
            rows = model.rows_of(features)
            examples += [(rows, codes[start:end]) for start, end in pairwise(offsets)]
        weights = np.sqrt(1 / np.bincount(labels))[labels]
        batch_indices = rng.choice(
            len(labels), (n_steps, _BATCH_SIZE), p=weights / weights.sum()
        )
        negatives = rng.choice(
            np.flatnonzero(labels == 0), (n_steps, _NEGATIVES_PER_CONCAT)
        )
        optimiser = Adam(model.weights)
        for step, indices in enumerate(batch_indices):
            batch = [
                rows.take(codes[rng.random(len(codes)) >= _WORD_DROPOUT], axis=1)
                for rows, codes in (
                    examples[index] for index in (*indices, *negatives[step])
                )
            ]
            # Pooled maxima grow with length. Concatenate negatives into one example to offset this.
            offsets = sizes_to_offsets([rows.shape[1] for rows in batch])[
                [*range(len(indices) + 1), -1]
            ]
            targets = np.append(labels[indices], 0)
            d_weights, rows, d_rows = model.gradients(
                np.hstack(batch), offsets, targets
            )
            lr_scale = min(1, 2 * (1 - step / n_steps))
            optimiser.step(d_weights, _DENSE_LEARNING_RATE * lr_scale)
            # Repeating a toxic word must not lower the score, and length alone must not raise it.
            np.maximum(model.weights["output"], 0, out=model.weights["output"])
            np.minimum(model.weights["length"], 0, out=model.weights["length"])
            # Freeze embeddings during warm-up so they do not overfit to early dense-weight errors.
            if step >= n_steps // 4:
                model.embeddings *= 1 - _EMBEDDING_DECAY * lr_scale
                np.subtract.at(
                    model.embeddings, rows, _EMBEDDING_LEARNING_RATE * lr_scale * d_rows
                )
        return model

    @classmethod
    def _primed(
        cls, features: np.ndarray, feature_scores: np.ndarray, rng: np.random.Generator
    ) -> "TextCnn":
        """Initialise a model whose filters respond to features associated with the positive class.

        Only windows selected by pooling receive a gradient, so random initialisation would rarely
        find the few predictive words among thousands.
        """
        order = np.argsort(-feature_scores, kind="stable")
        buckets, first_indices = np.unique(
            features[order] % N_BUCKETS, return_index=True
        )
        tags = np.ones(N_BUCKETS, np.uint64)
        tags[buckets] = features[order[first_indices]]
        embeddings = random_weights(rng, 0.01, N_BUCKETS + 1, _EMBEDDING_DIM)
        embeddings[buckets, 0] = feature_scores[order[first_indices]]
        embeddings[N_BUCKETS] = 0
        filters = random_weights(rng, 0.1, *_FILTER_MASK.shape) * _FILTER_MASK
        filters[:, 0] += 1
        output = np.zeros((len(filters), TOP_K), np.float32)
        output[:, -1] = 2 / len(filters)
        weights = {
            "filters": filters,
            "filter_bias": np.zeros(len(filters), np.float32),
            "output": output,
            "length": np.zeros(1, np.float32),
            "output_bias": np.full(1, -3, np.float32),
        }
        return cls(tags, embeddings, weights)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text."""
        features, codes, offsets = extract_word_features(texts)
        vectors = self.embeddings.take(self.rows_of(features), axis=0).sum(0)
        padded_codes, bounds = _pad_sequences(codes, offsets)
        conv_out = self.weights["filters"] @ _sliding_windows(vectors, padded_codes).T
        for start, end in bounds.tolist():
            conv_out[:, start:end].partition(-TOP_K)
        top_k = conv_out[:, bounds[:, 1:] - TOP_K + np.arange(TOP_K)].swapaxes(0, 1)
        return self._classify(np.sort(top_k).astype(np.float64), offsets)[1]

    def gradients(
        self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray, np.ndarray]:
        """Compute mean cross-entropy gradients for the dense weights and the embedding rows.

        The positive-class probability is modelled as ``score + LEAK_PROBABILITY * (1 - score)``, to
        avoid overfitting to texts that are mislabelled or lost their predictive word to dropout.
        """
        padded_positions, bounds = _pad_sequences(np.arange(rows.shape[1]), offsets)
        windows = _sliding_windows(
            self.embeddings.take(rows, axis=0).sum(0), padded_positions
        )
        filters = self.weights["filters"]
        conv_out = filters @ windows.T
        top_idx = np.stack(
            [start + _top_k_indices(conv_out[:, start:end]) for start, end in bounds]
        )
        top_k = conv_out[np.arange(len(filters))[:, None], top_idx]
        pooled, scores = self._classify(top_k, offsets)

        leak_correction = 1 - labels * LEAK_PROBABILITY / (
            scores + LEAK_PROBABILITY * (1 - scores)
        )
        d_logits = ((scores - labels) * leak_correction / len(labels)).astype(
            filters.dtype
        )
        d_top_k = d_logits[:, None, None] * self.weights["output"] * (pooled > 0)
        d_weights = {
            "filters": np.einsum("tfp,tfpi->fi", d_top_k, windows[top_idx])
            * _FILTER_MASK,
            "filter_bias": d_top_k.sum((0, 2)),
            "output": np.tensordot(d_logits, pooled, 1),
            "length": (d_logits * _log_lengths(offsets)).sum(keepdims=True),
            "output_bias": d_logits.sum(keepdims=True),
        }
        words = padded_positions[
            top_idx[..., None] + np.arange(_MAX_FILTER_WIDTH)
        ].ravel()
        d_words = (d_top_k[..., None] * filters[:, None]).reshape(-1, _EMBEDDING_DIM)[
            words >= 0
        ]
        active_rows = rows[:, words[words >= 0]]
        is_trainable = active_rows < N_BUCKETS
        return (
            d_weights,
            active_rows[is_trainable],
            d_words[np.nonzero(is_trainable)[1]],
        )

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's embedding row: its bucket, or the zero row on a tag mismatch."""
        buckets = (features % N_BUCKETS).astype(np.int32)
        return np.where(self.tags[buckets] == features, buckets, N_BUCKETS)

    def _classify(
        self, top_k: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(top_k + self.weights["filter_bias"][:, None], 0)
        bias = self.weights["output_bias"] + self.weights["length"] * _log_lengths(
            offsets
        )
        return pooled, sigmoid(np.tensordot(pooled, self.weights["output"]) + bias)


def _top_k_indices(conv_out: np.ndarray) -> np.ndarray:
    """Return the window indices of each filter's top-k activations, largest last."""
    indices = np.argpartition(conv_out, -TOP_K)[:, -TOP_K:]
    return np.take_along_axis(
        indices, np.take_along_axis(conv_out, indices, 1).argsort(), 1
    )


def _log_lengths(offsets: np.ndarray) -> np.ndarray:
    """Compute the log-length feature, clipped so that filler text cannot mask a predictive word."""
    return np.log(np.diff(offsets).clip(_SHORT_WORDS, _LONG_WORDS) / _USUAL_WORDS)


def _pad_sequences(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Right-pad each text with -1 and return the padded codes and each text's window range.

    No window crosses into the next text, and even an empty text has ``TOP_K`` windows.
    """
    pad_width = _MAX_FILTER_WIDTH + TOP_K - 1
    shifts = pad_width * np.arange(len(offsets) - 1)
    padded_codes = np.full(len(codes) + pad_width * len(offsets), -1)
    padded_codes[np.arange(len(codes)) + shifts[offsets_to_group_ids(offsets)]] = codes
    return padded_codes, np.stack(
        [offsets[:-1] + shifts, offsets[1:] + shifts + TOP_K], axis=1
    )


def _sliding_windows(vectors: np.ndarray, padded_codes: np.ndarray) -> np.ndarray:
    flat = np.pad(vectors, ((0, 1), (0, 0))).take(padded_codes, axis=0).ravel()
    return np.lib.stride_tricks.sliding_window_view(
        flat, _MAX_FILTER_WIDTH * _EMBEDDING_DIM
    )[::_EMBEDDING_DIM].copy()


def _score_features(chunks: list, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return features found in multiple texts, scored by association with the positive class.

    The score is log(base negative rate / feature's negative rate at the Wilson bound), at least 0.
    """
    text_features = [
        pa.array(features[:, codes[start:end]].ravel()).unique().to_numpy()
        for features, codes, offsets in chunks
        for start, end in pairwise(offsets)
    ]
    sizes = [len(features) for features in text_features]
    flat = np.concatenate([np.zeros(0, np.uint64), *text_features])
    features, n_texts = np.unique(flat, return_counts=True)
    is_valid = (n_texts > 1) & (features > 0)
    features, n_texts = features[is_valid], n_texts[is_valid]
    positive = np.sort(flat[np.repeat(labels == 1, sizes)])
    n_positive = np.searchsorted(positive, features, "right") - np.searchsorted(
        positive, features
    )
    # Leave one positive text out so a text's own label cannot leak into its rare words' scores.
    n_positive = np.maximum(n_positive - 1, 0)
    n_texts = n_texts - 1
    margin = 2 * np.sqrt(n_positive * (n_texts - n_positive) / n_texts + 1)
    lower_bound = (n_positive + 2 - margin) / (n_texts + 4)
    base_rate = len(positive) / (len(flat) + 1)
    return features, np.maximum(np.log((1 - base_rate) / (1 - lower_bound)), 0)
