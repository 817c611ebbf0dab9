"""A small convolutional text classifier in NumPy, based on Kim's multichannel network (2014).

Each word is hashed several ways, in full and by its stems, and its embedding has two parts. One is
learned by gradient descent. The other replaces pretrained vectors: it holds each hash bucket's log
odds ratio for the positive class (``leanings``). Max pooling propagates gradient to only one word
among thousands, so without this part the filters would rarely see the informative words.
"""

import io
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shortlist.llm.words import (
    DROP_PUNCTUATION_TABLE,
    TokenizedTexts,
    hash_words,
    splitmix64,
    split_words,
)

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# In bytes. The last one hashes the whole word again, to limit the impact of a single collision.
STEM_LENGTHS = (4, 6, 64)

_HASHES = 1 + len(STEM_LENGTHS)
_LEANING_BUCKETS = 1 << 20
_LEARNED_BUCKETS = 1 << 16
_LEARNED_SIZE = 4
_EMBEDDING_SIZE = _HASHES + _LEARNED_SIZE
_WIDEST = max(FILTER_WIDTHS)
# Narrow filters are stored at the maximum width, with their trailing weights masked to zero.
_FILTER_MASK = (
    np.arange(_WIDEST * _EMBEDDING_SIZE) // _EMBEDDING_SIZE
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)
_WINDOWS_AT_ONCE = 8192
_TEXTS_PER_STEP = 32
_FEWEST_STEPS = 750
_PRIOR_COUNT = 2.0
_LEARNING_RATE = 0.02
_EMBEDDING_RATE = 0.5
_WEIGHT_DECAY = 1e-4
# Prevents the embeddings of rare words from overfitting the training texts.
_EMBEDDING_DECAY = 0.01
_SKETCH_SIZE = 16

# (text, label, *tags), where the label is 0 or 1 and the tags are not used as features.
Example = tuple


@dataclass
class TextCnn:
    """The model weights: about 10 MB, regardless of the training data."""

    leanings: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text, without truncating it."""
        words, hashes = _tokenize_and_hash(texts)
        return self.coded_scores(_bucket_indices(hashes), *_pad_word_codes(words))

    def coded_scores(
        self, buckets: np.ndarray, codes: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return positive-class probabilities for texts that are already tokenized and hashed."""
        pooled, _ = self._pool(
            self._embed(buckets, self.leanings[buckets]), codes, starts
        )
        return self._probabilities(pooled)

    def to_bytes(self) -> bytes:
        """Serialize the weights in NumPy's ``.npz`` format."""
        archive = io.BytesIO()
        np.savez(archive, **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "TextCnn":
        """Deserialize a model from the output of ``to_bytes``."""
        return cls(**np.load(io.BytesIO(serialized)))

    def gradients(self, batch: "_Batch") -> tuple[list[np.ndarray], np.ndarray]:
        """Return mean log loss gradients for the dense weights and each word's learned embedding."""
        vectors = self._embed(batch.buckets, batch.leanings)
        pooled, peaks = self._pool(vectors, batch.codes, batch.starts, find_peaks=True)
        logit_grads = (self._probabilities(pooled) - batch.labels) / len(batch.labels)
        conv_grads = logit_grads[:, None] * self.output * (pooled > 0)
        peak_codes = batch.codes[peaks[..., None] + np.arange(_WIDEST)]
        windows = vectors[peak_codes].reshape(*peaks.shape, -1)
        word_grads = np.zeros_like(vectors)
        window_grads = conv_grads[..., None] * self.filters
        np.add.at(word_grads, peak_codes, window_grads.reshape(*peak_codes.shape, -1))
        filter_grads = np.einsum("tf,tfw->fw", conv_grads, windows) * _FILTER_MASK
        return [
            filter_grads,
            conv_grads.sum(0),
            logit_grads @ pooled,
            logit_grads.sum(),
        ], word_grads[:-1, _HASHES:]

    def _embed(self, buckets: np.ndarray, leanings: np.ndarray) -> np.ndarray:
        """Return an embedding for each distinct word, followed by a zero vector for padding."""
        vectors = np.zeros((len(buckets) + 1, _EMBEDDING_SIZE), np.float32)
        vectors[:-1, :_HASHES] = leanings
        vectors[:-1, _HASHES:] = self.embeddings[buckets[:, 0] % _LEARNED_BUCKETS]
        return vectors

    def _pool(
        self,
        vectors: np.ndarray,
        codes: np.ndarray,
        starts: np.ndarray,
        find_peaks: bool = False,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation per text, and optionally its position."""
        running_max = np.full((len(starts), len(self.filters)), -np.inf, np.float32)
        peaks = np.zeros(running_max.shape, np.int64)
        windows = np.lib.stride_tricks.sliding_window_view(codes, _WIDEST)
        for offset in range(0, len(windows), _WINDOWS_AT_ONCE):
            block = windows[offset : offset + _WINDOWS_AT_ONCE]
            activations = (
                self.filters @ vectors.take(block, axis=0).reshape(len(block), -1).T
            )
            low, high = np.searchsorted(starts, [offset + 1, offset + len(block)])
            segment_starts = np.append(0, starts[low:high] - offset)
            block_max = np.maximum.reduceat(activations, segment_starts, axis=1).T
            if find_peaks:
                positions = np.array(
                    [
                        segment.argmax(1)
                        for segment in np.split(activations, segment_starts[1:], 1)
                    ]
                )
                is_new_max = block_max > running_max[low - 1 : high]
                np.copyto(
                    peaks[low - 1 : high],
                    offset + segment_starts[:, None] + positions,
                    where=is_new_max,
                )
            running_max[low - 1 : high] = np.maximum(
                running_max[low - 1 : high], block_max
            )
        return np.maximum(running_max + self.filter_biases, 0), peaks

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = (pooled.astype(np.float64) * self.output).sum(1) + self.output_bias
        return np.exp(-np.logaddexp(0, -logits))


@dataclass
class _Batch:
    """A training mini-batch. ``counts`` holds each word's document frequency per class."""

    codes: np.ndarray
    starts: np.ndarray
    labels: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    tags: tuple[tuple, ...]
    leanings: np.ndarray | None = None


@dataclass(frozen=True)
class Training:
    """Training configuration. Runs at least ``epochs`` epochs, and more on small samples.

    A text whose word bigrams have a Jaccard similarity of at least ``copy_similarity`` with an
    earlier text of the same class is skipped as a near-duplicate, since all of its words would
    otherwise appear predictive. Set it to None to disable deduplication.
    """

    epochs: int = 3
    copy_similarity: float | None = 0.5
    seed: int = 0


def train_text_cnn(
    examples: Iterable[Example], config: Training = Training()
) -> TextCnn:
    """Train the network on examples, which must already be shuffled.

    If either class is missing, training is skipped and every text scores close to 0.
    """
    return _fit_network(_make_batches(examples, config), config, _FEWEST_STEPS)


def train_and_cross_validate(
    examples: Iterable[Example], config: Training = Training(), folds: int = 3
) -> tuple[TextCnn, list[tuple]]:
    """Train the network and compute an out-of-fold score for each example.

    The scored examples are returned as ``(score, label, *tags)`` tuples.
    """
    batches = _make_batches(examples, config)
    scored_examples = []
    for fold in range(folds):
        train_batches = [batch for i, batch in enumerate(batches) if i % folds != fold]
        fold_model = _fit_network(train_batches, config, _FEWEST_STEPS // folds)
        for batch in batches[fold::folds]:
            scores = fold_model.coded_scores(batch.buckets, batch.codes, batch.starts)
            scored_examples += zip(scores.tolist(), batch.labels.tolist(), *batch.tags)
    return _fit_network(batches, config, _FEWEST_STEPS), scored_examples


def _make_batches(examples: Iterable[Example], config: Training) -> list[_Batch]:
    if config.copy_similarity is not None:
        examples = _deduplicate_examples(examples, config.copy_similarity)
    return [
        _make_batch(*zip(*chunk))
        for chunk in itertools.batched(examples, _TEXTS_PER_STEP)
    ]


def _fit_network(batches: list[_Batch], config: Training, min_steps: int) -> TextCnn:
    num_steps = max(config.epochs * len(batches), min_steps)
    rng = np.random.default_rng(config.seed)
    model = TextCnn(
        leanings=_fit_log_odds(batches),
        embeddings=np.zeros((_LEARNED_BUCKETS, _LEARNED_SIZE), np.float32),
        filters=(rng.normal(0, 0.1, _FILTER_MASK.shape) * _FILTER_MASK).astype(
            np.float32
        ),
        filter_biases=np.zeros(len(_FILTER_MASK), np.float32),
        output=np.zeros(len(_FILTER_MASK), np.float32),
        output_bias=np.full(1, -10, np.float32),
    )
    if len({label for batch in batches for label in batch.labels}) < 2:
        return model

    model.output[:], model.output_bias[:] = 0.1, -2
    dense_weights = [
        model.filters,
        model.filter_biases,
        model.output,
        model.output_bias,
    ]
    moments = [np.zeros((2, *weights.shape)) for weights in dense_weights]
    for step, batch in zip(range(1, num_steps + 1), itertools.cycle(batches)):
        dense_grads, word_grads = model.gradients(batch)
        learning_rate = _LEARNING_RATE * (1 - step / (num_steps + 1))
        for weights, gradient, moment in zip(dense_weights, dense_grads, moments):
            _adam_step(
                weights, gradient + _WEIGHT_DECAY * weights, moment, step, learning_rate
            )
        has_grad = word_grads.any(1)
        embedding_rows = batch.buckets[has_grad, 0] % _LEARNED_BUCKETS
        np.subtract.at(
            model.embeddings, embedding_rows, _EMBEDDING_RATE * word_grads[has_grad]
        )
        model.embeddings *= 1 - _EMBEDDING_DECAY
    return model


def _adam_step(
    weights: np.ndarray,
    gradient: np.ndarray,
    moments: np.ndarray,
    step: int,
    learning_rate: float,
) -> None:
    first_moment, second_moment = moments
    first_moment += 0.1 * (gradient - first_moment)
    second_moment += 0.001 * (gradient**2 - second_moment)
    weights -= (
        learning_rate
        * first_moment
        / (1 - 0.9**step)
        / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
    )


def _tokenize_and_hash(texts: pa.Array) -> tuple[TokenizedTexts, list[np.ndarray]]:
    words = split_words(texts, DROP_PUNCTUATION_TABLE)
    normalized = pc.utf8_lower(pc.utf8_trim(words.distinct, "«»„“”‘’¿¡…–—"))
    return words, hash_words(normalized, STEM_LENGTHS)


def _bucket_indices(hashes: list[np.ndarray]) -> np.ndarray:
    """Return each word's indices into the log odds table. Each hash function has its own range."""
    local_indices = (np.column_stack(hashes) & np.uint64(_LEANING_BUCKETS - 1)).astype(
        np.int32
    )
    return local_indices + np.arange(_HASHES, dtype=np.int32) * _LEANING_BUCKETS


def _pad_word_codes(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the word codes, padded so that no window spans two texts, and each text's offset."""
    pad = _WIDEST - 1
    boundaries = np.concatenate([words.bounds[:-1], words.bounds[1:]])
    codes = np.insert(words.codes, np.repeat(boundaries, pad), len(words.distinct))
    return codes, words.bounds[:-1] + 2 * pad * np.arange(len(words.counts))


def _deduplicate_examples(
    examples: Iterable[Example], threshold: float
) -> Iterator[Example]:
    """Drop near-duplicates per class, comparing in full the candidates from a bottom-k MinHash."""
    seen_bigrams, sketch_index = [], {}
    for chunk in itertools.batched(examples, _TEXTS_PER_STEP):
        words, hashes = _tokenize_and_hash(pa.array([text for text, *_ in chunk]))
        for example, word_hashes in zip(
            chunk, np.split(hashes[0][words.codes], words.bounds[1:-1])
        ):
            bigrams = np.unique(
                (splitmix64(word_hashes[:-1]) + word_hashes[1:]).astype(np.uint32)
            )
            sketch = [
                (example[1], min_hash) for min_hash in bigrams[:_SKETCH_SIZE].tolist()
            ]
            candidates = {sketch_index[key] for key in sketch if key in sketch_index}
            if all(_jaccard(bigrams, seen_bigrams[i]) < threshold for i in candidates):
                sketch_index |= dict.fromkeys(sketch, len(seen_bigrams))
                seen_bigrams.append(bigrams)
                yield example


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)


def _make_batch(texts: Iterable[str], labels: Iterable[int], *tags: tuple) -> _Batch:
    words, hashes = _tokenize_and_hash(pa.array(texts))
    labels = np.array(labels)
    has_word = np.zeros((len(labels), len(words.distinct)), bool)
    has_word[words.owners(), words.codes] = True
    counts = np.stack(
        [has_word[labels == label].sum(0, dtype=np.uint8) for label in (0, 1)]
    )
    return _Batch(
        *_pad_word_codes(words), labels, _bucket_indices(hashes), counts, tags
    )


def _fit_log_odds(batches: list[_Batch]) -> np.ndarray:
    """Return each bucket's smoothed log odds ratio for the positive class.

    Also sets each batch's ``leanings`` using only the other batches' counts. This avoids target
    leakage: the filters learn how reliable the log odds are on unseen texts, as at inference time.
    """
    totals = np.zeros((2, _HASHES * _LEANING_BUCKETS), np.float32)

    def update_totals(batch: _Batch, sign: int) -> None:
        for total, counts in zip(totals, batch.counts.astype(np.float32)):
            np.add.at(total, batch.buckets.ravel(), np.repeat(sign * counts, _HASHES))

    def compute_log_odds(counts: np.ndarray) -> np.ndarray:
        odds = counts[1] / prior[1] + 1
        odds /= counts[0] / prior[0] + 1
        return np.log(odds, out=odds).astype(np.float16)

    for batch in batches:
        update_totals(batch, 1)
    class_totals = totals.sum(1) + 1
    prior = _PRIOR_COUNT * class_totals / class_totals.sum()
    for batch in batches:
        update_totals(batch, -1)
        batch.leanings = compute_log_odds(totals[:, batch.buckets])
        update_totals(batch, 1)
    return compute_log_odds(totals)
