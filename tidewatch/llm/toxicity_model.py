"""A sentence-level support vector machine with a subsequence kernel and Nyström landmarks.

The kernel between two sentences is the sum of the string kernel over all their word pairs. With
fixed landmarks, a sentence's margin is therefore a sum of per-word contributions, each computed
once per distinct word. A text takes the score of its most toxic passage, so surrounding clean
text does not dilute it.

Labels may apply to single sentences or to longer texts. Every sentence of a clean text is labelled
clean. In a toxic text, sentences containing a discriminative substring (a cue) are labelled toxic
and the rest are excluded. Each training round adds the previous round's hard negatives.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa

from tidewatch.llm.ragged import Ragged, lengths_to_offsets
from tidewatch.llm.sentences import Sentences, match_terms_with_insertion
from tidewatch.llm.string_kernel import Landmarks, SubsequenceKernel, hash_subsequences
from tidewatch.llm.words import WordCache

# A cue is a substring of _CUE_LENGTH characters that is _CUE_CONTRAST times rarer in clean text.
_CUE_LENGTH = 5
_CUE_CONTRAST = 50
_LANDMARKS_PER_CUE = 6
# Per-word cue levels: contains a cue, or contains a cue that never occurs in clean text.
_CUE, _SURE_CUE = 1, 2
# A sentence's evidence is the amount by which its margin exceeds this threshold.
_CLEAN_MARGIN_THRESHOLD = -0.5
_PASSAGE_SENTENCES = 24


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``penalty`` weights the squared hinge loss. Training starts with up to ``sentences`` examples
    per class, and each of the ``fits`` rounds adds up to that many hard negatives. Each toxic
    sentence is augmented with ``disguises`` obfuscated variants that have one character inserted
    or replaced. A sentence whose cue never occurs in clean text has a target margin of
    ``sure_margin`` instead of 1, so that it can flag a text on its own. ``landmarks`` is the
    minimum landmark count; the actual count grows with the number of cues found.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 160
    penalty: float = 10.0
    fits: int = 2
    sentences: int = 2000
    disguises: int = 3
    sure_margin: float = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Picklable model: weighted landmarks and a linear calibration from evidence to score.

    ``suspects`` are the landmarks that are toxic words; their obfuscated spellings are matched too.
    ``innocent`` is an allowlist of words that resemble such spellings but occur in clean texts.
    """

    landmarks: Landmarks = field(compare=False)
    weights: np.ndarray = field(compare=False)
    bias: float = -1.0
    slope: float = 1.0
    intercept: float = -1.0
    suspects: tuple[str, ...] = ()
    innocent: tuple[str, ...] = ()
    identity: str = field(default_factory=lambda: uuid.uuid4().hex)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text, where 0.5 or higher means toxic."""
        sentences = Sentences.of(texts, self.suspects, self.innocent)
        margins = _build_word_margin_cache(self).lookup(sentences.vocabulary).values
        evidence = _max_passage_scores(sentences, margins, self.bias)
        return (1 + np.tanh(self.slope * evidence + self.intercept)) / 2


def fit(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on labelled texts. If no word separates the classes, the model always predicts clean."""
    sentences = Sentences.of(texts)
    sample = _Sample.of(sentences, is_toxic)
    untrained = ToxicityModel(Landmarks([], config.kernel), np.empty(0))
    if sample.may_be_toxic.all() or not sample.may_be_toxic.any():
        return untrained
    landmarks, cue_levels, margins = _select_landmarks(sample, config)
    if not cue_levels.any():
        return untrained

    whitening = landmarks.whitening()
    rng = np.random.default_rng(0)
    limit = config.sentences
    clean_idx = np.flatnonzero(~sample.may_be_toxic)
    toxic_idx = np.flatnonzero(sample.may_be_toxic & (sample.sums(cue_levels) > 0))
    positives = rng.permutation(toxic_idx)[:limit]
    negatives = rng.permutation(clean_idx)[:limit]
    toxic_examples = [sample.spelled(sentence_idx) for sentence_idx in positives]
    for sentence_idx in np.repeat(positives, config.disguises):
        toxic_examples.append(sample.disguised(sentence_idx, cue_levels, rng))
    has_sure_cue = sample.sums(cue_levels == _SURE_CUE)[positives] > 0
    target_margins = np.where(has_sure_cue, config.sure_margin, 1.0)
    target_margins = np.append(
        target_margins, np.repeat(target_margins, config.disguises)
    )

    for _ in range(config.fits):
        hard_negatives = np.argsort(-sample.sums(margins)[clean_idx], kind="stable")[
            :limit
        ]
        negatives = np.union1d(negatives, clean_idx[hard_negatives])
        examples = [[], *map(sample.spelled, negatives), *toxic_examples]
        targets = np.append(np.full(1 + len(negatives), -1.0), target_margins)
        features = _sentence_features(examples, landmarks, whitening)
        coef, bias = _fit_linear_svm(features, targets, config.penalty)
        margins = landmarks.compare(sample.vocabulary, whitening @ coef)

    evidence = _max_passage_scores(sentences, margins, bias)[:, None]
    (slope,), intercept = _fit_linear_svm(
        evidence, np.where(is_toxic, 1.0, -1.0), config.penalty
    )
    weights = whitening @ coef
    words = [string for string in landmarks.strings if string[0] + string[-1] == "^$"]
    toxic_terms = tuple(
        w[1:-1] for w in compress(words, landmarks.compare(words, weights) > -bias)
    )
    allowlist = sample.clean_lookalikes(toxic_terms)
    return ToxicityModel(
        landmarks, weights, bias, float(slope), intercept, toxic_terms, allowlist
    )


def _max_passage_scores(
    sentences: Sentences, word_margins: np.ndarray, bias: float
) -> np.ndarray:
    """Return each text's maximum passage evidence. Clearly clean sentences contribute nothing."""
    sums = sentences.sums(word_margins)
    evidence = np.maximum(sums.values + bias - _CLEAN_MARGIN_THRESHOLD, 0)
    # Fixed-point prefix sums keep a text's score independent of the other texts in the batch.
    cumsum = lengths_to_offsets(np.round(evidence * 2**20).astype(np.int64))
    text_ends = np.repeat(sums.offsets[1:], sums.lengths)
    ends = np.minimum(np.arange(len(evidence)) + _PASSAGE_SENTENCES, text_ends)
    return np.log1p(
        Ragged(cumsum[ends] - cumsum[:-1], sums.offsets).reduce(np.maximum) / 2**20
    )


@lru_cache(maxsize=1)
def _build_word_margin_cache(model: ToxicityModel) -> WordCache:
    def compute_margins(words: list[str]) -> Ragged:
        return Ragged(
            model.landmarks.compare(words, model.weights), np.arange(len(words) + 1)
        )

    return WordCache(compute_margins)


@dataclass(frozen=True)
class _Sample:
    """Deduplicated training sentences, with the word ids of each in ``words``.

    ``may_be_toxic`` flags sentences that occur in no clean text. ``text_words`` holds each text's
    distinct words, with every sentence assigned to exactly one text. This stops duplicate texts,
    or repetition within a text, from making a word look discriminative.
    """

    vocabulary: list[str]
    words: Ragged
    may_be_toxic: np.ndarray
    text_words: Ragged
    is_toxic: np.ndarray

    @classmethod
    def of(cls, sentences: Sentences, is_toxic: np.ndarray) -> "_Sample":
        text_ids = np.repeat(np.arange(len(is_toxic)), np.diff(sentences.text_offsets))
        clean_last = np.argsort(~is_toxic[text_ids], kind="stable").tolist()
        idx_by_content = {sentences.words[idx].tobytes(): idx for idx in clean_last}
        unique_idx = np.sort(np.fromiter(idx_by_content.values(), np.int64))
        words = sentences.words.take(unique_idx)
        text_ids = text_ids[unique_idx]
        text_words = words.join_rows(
            np.searchsorted(text_ids, range(len(is_toxic) + 1))
        ).as_sets()
        return cls(
            sentences.vocabulary.to_pylist(),
            words,
            is_toxic[text_ids],
            text_words,
            is_toxic,
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return Ragged(word_values[self.words.values], self.words.offsets).reduce(
            np.add, 0.0
        )

    def uses(self, text_weights: np.ndarray) -> np.ndarray:
        """Return each word's document frequency, weighted by ``text_weights``."""
        weights = np.repeat(text_weights, self.text_words.lengths)
        return np.bincount(self.text_words.values, weights, len(self.vocabulary))

    def clean_lookalikes(self, toxic_terms: tuple[str, ...]) -> tuple[str, ...]:
        """Return the words in clean texts that match a toxic term with one character inserted."""
        clean_words = compress(self.vocabulary, self.uses(~self.is_toxic))
        words = pa.array([word[1:-1] for word in clean_words], pa.string())
        return tuple(
            words.filter(
                match_terms_with_insertion(words, toxic_terms).is_valid()
            ).to_pylist()
        )

    def spelled(self, sentence_idx: int) -> list[str]:
        return [
            self.vocabulary[word_id] for word_id in self.words[sentence_idx].tolist()
        ]

    def disguised(
        self, sentence_idx: int, word_scores: np.ndarray, rng: np.random.Generator
    ) -> list[str]:
        """Return the sentence with ``*`` inserted or substituted in its highest-scoring word."""
        words = self.spelled(sentence_idx)
        top_idx = word_scores[self.words[sentence_idx]].argmax()
        pos = rng.integers(1, len(words[top_idx]))
        n_replaced = rng.integers(2) * (pos < len(words[top_idx]) - 1)
        words[top_idx] = f"{words[top_idx][:pos]}*{words[top_idx][pos + n_replaced :]}"
        return words


def _sentence_features(
    sentences: list[list[str]], landmarks: Landmarks, whitening: np.ndarray
) -> np.ndarray:
    words = pa.array(list(chain(*sentences))).dictionary_encode()
    word_features = landmarks.compare(words.dictionary.to_pylist())
    word_ids = Ragged.of_lengths(words.indices.to_numpy(), list(map(len, sentences)))
    return (
        np.array([word_features[word_ids[i]].sum(axis=0) for i in range(len(word_ids))])
        @ whitening
    )


def _select_landmarks(
    sample: _Sample, config: TrainingConfig
) -> tuple[Landmarks, np.ndarray, np.ndarray]:
    """Return discriminative landmarks, per-word cue levels and per-word similarity to the cues.

    Random landmarks would miss the few informative words. Instead, select the cues, the most
    frequent word containing each cue, both halves of that word, and similar clean words.
    """
    toxic_freq = sample.uses(sample.is_toxic)
    clean_freq = sample.uses(~sample.is_toxic)
    strings, cue_levels = [], np.zeros(len(sample.vocabulary))
    cues = list(_find_discriminative_cues(sample))
    for cue, word_ids in cues:
        top_word = sample.vocabulary[word_ids[toxic_freq[word_ids].argmax()]]
        middle = len(top_word) // 2
        strings += cue, top_word, top_word[: middle + 1], top_word[middle - 1 :]
        cue_levels[word_ids] = _CUE if clean_freq[word_ids].any() else _SURE_CUE

    strings = list(dict.fromkeys(strings))
    similarity = Landmarks(strings, config.kernel).compare(
        sample.vocabulary, np.ones(len(strings))
    )
    ranked_ids = np.argsort(-similarity * np.log1p(clean_freq), kind="stable")
    n_landmarks = max(config.landmarks, _LANDMARKS_PER_CUE * len(cues))
    strings += [
        sample.vocabulary[word_id]
        for word_id in ranked_ids[: n_landmarks - len(strings)]
    ]
    return Landmarks(strings, config.kernel), cue_levels, similarity


def _find_discriminative_cues(sample: _Sample) -> Iterator[tuple[str, np.ndarray]]:
    """Yield substrings significantly rarer in clean text, with the ids of words containing them.

    A word counts once even if it repeats a substring. Selection is greedy: the strongest cue comes
    first, and its words are excluded when scoring the rest. If the sample is too small for any cue
    to be significant, the threshold is lowered to admit the best candidates.
    """
    chars = Ragged.of_code_points(sample.vocabulary)
    starts, hashes = hash_subsequences(chars, tuple(range(_CUE_LENGTH)))
    _, first_idx, cue_ids = np.unique(hashes, return_index=True, return_inverse=True)
    word_cue_pairs = np.unique(chars.rows_at(starts) << 32 | cue_ids)
    word_ids = word_cue_pairs >> 32
    cue_ids = word_cue_pairs & 0xFFFFFFFF
    toxic_freq = sample.uses(sample.is_toxic)
    clean_freq = sample.uses(~sample.is_toxic)

    # Log-likelihood ratio (LLR) of a word being far rarer in clean text versus equally common.
    p_null = (toxic_freq.sum() + 1) / (toxic_freq.sum() + clean_freq.sum() + 2)
    p_cue = p_null / (p_null + (1 - p_null) / _CUE_CONTRAST)
    llr = toxic_freq * np.log(p_cue / p_null) + clean_freq * np.log(
        (1 - p_cue) / (1 - p_null)
    )
    cue_scores = np.bincount(cue_ids, llr[word_ids])
    threshold = min(np.log1p(len(first_idx)), 0.5 * cue_scores.max(initial=0))
    while cue_scores.max(initial=0) > threshold:
        best = cue_scores.argmax()
        matched_ids = word_ids[cue_ids == best]
        yield "".join(
            map(chr, chars.values[starts[first_idx[best]] :][:_CUE_LENGTH])
        ), matched_ids
        llr[matched_ids] = 0
        cue_scores = np.bincount(cue_ids, llr[word_ids])


def _fit_linear_svm(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the squared hinge loss, using damped Newton steps.

    The sign of each target is the example's class, and its magnitude is the required margin.
    """
    signed_x = (
        np.column_stack([features, np.ones(len(targets))]) * np.sign(targets)[:, None]
    )
    margins = np.abs(targets)

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + penalty * np.sum(
            np.maximum(margins - signed_x @ weights, 0) ** 2
        )

    weights = np.zeros(signed_x.shape[1])
    for _ in range(100):
        violates_margin = signed_x @ weights < margins
        support_vectors = signed_x[violates_margin]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / penalty
        step = (
            np.linalg.solve(hessian, margins[violates_margin] @ support_vectors)
            - weights
        )
        candidate = min(
            (weights + step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(candidate) > loss(weights) * (1 - 1e-7):
            break
        weights = candidate
    return weights[:-1], float(weights[-1])
