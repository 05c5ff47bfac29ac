"""Score texts for toxicity with a support vector machine (SVM) on a subsequence string kernel.

The SVM scores words, and a sentence or text takes the maximum score of its words. Since the kernel
matches letters across gaps, it detects toxic words obfuscated with inserted letters. Words spelled
out with spaces or punctuation are rejoined first.

Labels apply to whole documents, so training is multiple-instance learning on their sentences
(Andrews, Tsochantaridis and Hofmann, NIPS 2002): every sentence of a clean document is clean, and
the highest-scoring sentence of a toxic document is toxic. The kernel is approximated with Nystroem
landmarks, whose weighted sum is a single vector in feature space. Scoring cost is therefore
independent of the number of landmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from routewarden.llm.batches import unflatten_lists, slice_text_batches
from routewarden.llm.columns import to_valid_utf8
from routewarden.llm.string_kernel import Subsequences, zero_vector

_NOT_LETTERS = r"[^\pL\pM]+"
_SENTENCE_END = r"(?<=\p{L}{2}[.!?])\s+|\n"
_WORDS_AT_ONCE = 5000
_SAMPLE_BYTES_AT_ONCE = 1 << 20
# Minimum run of single letters treated as a word, and the window size for scoring long words.
_FEWEST_SPELLED_OUT, _WINDOW = 3, 24

# Thresholds for toxic words: the toxic-to-clean sentence frequency ratio, and the margin in nats
# by which the log-likelihood ratio must exceed the maximum expected by chance over all words.
_ONE_SIDED, _SIGNIFICANCE = 4, 2.0
# Words scoring above this fraction of their document's maximum are also selected as toxic.
_NEAR_MAX_RATIO = 0.7
# Minimum kernel value at which a toxic word counts as similar to a clean word.
_SIMILARITY_THRESHOLD = 0.6

_PASSES = 5
_NEGATIVES_PER_PASS = 600
_NEWTON_STEPS = 30
_COST, _DISGUISE_COST = 50.0, 5.0
# The bias is fixed so that a word unlike any landmark is clean, regardless of the training data.
_BIAS = -1.0
_STEEPNESS = 3.0

# The distinct words, followed by the word index and row index of each occurrence.
Occurrences = tuple[pa.StringArray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM: a word's margin is the bias plus a weighted sum of its landmark kernel values."""

    landmarks: pa.StringArray
    coefficients: np.ndarray

    def direction(self) -> np.ndarray:
        return Subsequences(self.landmarks).combine(self.coefficients)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_bytes: int = 12 << 20,
    max_landmarks: int = 600,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the ``text`` of the documents that ``labels`` marks as ``toxic`` 1 or 0.

    Each class is randomly sampled, up to ``max_documents`` whole documents and ``max_bytes`` of
    text. Null labels and IDs are ignored, and a document with several labels is toxic if any of
    them is. If either class has no examples, the model classifies everything as clean.
    """
    sentences = _sample_labelled_sentences(docs, labels, max_documents, max_bytes, seed)
    return _train_model(
        sentences.toArrow().sort_by("lot"), max_landmarks, np.random.default_rng(seed)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` for each row's full ``text``, replacing any column of that name.

    Scores range from 0 to 1, and 0.5 or more counts as toxic. A text that is null or has no
    letters scores 0. Rows are scored independently, without a shuffle.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = model.direction()
        for texts in slice_text_batches(batches):
            words, word_ids, row_ids = _extract_words(texts)
            max_margins = np.full(len(texts), -np.inf)
            np.maximum.at(
                max_margins, row_ids, _project_words(words, weights)[word_ids] + _BIAS
            )
            yield pa.array((1 + np.tanh(max_margins * _STEEPNESS / 2)) / 2)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each use of the column.
    return docs.withColumn("score", score.asNondeterministic()(to_valid_utf8("text")))


def _sample_labelled_sentences(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample documents from each class and return their ``sentences`` and ``toxic`` label."""
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max("toxic").cast("int") > 0).alias("toxic"))
    doc_labels = doc_labels.withColumn("lot", xxhash64(lit(seed), "doc_id"))
    toxic, clean = (
        doc_labels.filter(cond).orderBy("lot").limit(max_documents)
        for cond in ("toxic", "NOT toxic")
    )
    texts = docs.select("doc_id", to_valid_utf8("text").alias("text"))
    candidates = texts.join(broadcast(toxic.union(clean)), "doc_id")
    candidates = candidates.filter(octet_length("text") <= max_bytes)
    candidates = candidates.groupBy("toxic", "lot").agg(F.max("text").alias("text"))
    running_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy("lot")
    )
    sample = candidates.withColumn("so_far", running_bytes).filter(
        col("so_far") <= max_bytes
    )
    return sample.select(
        "toxic", "lot", F.split("text", _SENTENCE_END).alias("sentences")
    )


def _extract_words(texts: pa.StringArray) -> Occurrences:
    """Extract the lowercase words of the texts.

    Each whitespace-delimited token is emitted with non-letters removed, and also split on them.
    """
    split = pc.utf8_split_whitespace(texts)
    tokens = split.flatten().dictionary_encode()
    word_ids = tokens.indices.to_numpy()
    row_ids = split.value_parent_indices().to_numpy()
    lower = pc.utf8_lower(tokens.dictionary).cast(pa.string())
    spaced = pc.utf8_trim(pc.replace_substring_regex(lower, _NOT_LETTERS, " "), " ")
    joined = pc.replace_substring(spaced, " ", "")

    punctuated = np.flatnonzero(np.asarray(pc.not_equal(spaced, joined))[word_ids])
    parts = pc.split_pattern(spaced.take(word_ids[punctuated]), " ")

    letters = np.flatnonzero((pc.utf8_length(joined).to_numpy() == 1)[word_ids])
    run_starts = np.flatnonzero(np.diff(letters + row_ids[letters], prepend=-2) > 1)
    runs = unflatten_lists(
        joined.take(word_ids[letters]), np.append(run_starts, len(letters))
    )
    spelled_out = runs.value_lengths().to_numpy() >= _FEWEST_SPELLED_OUT

    forms = [joined, parts.flatten(), pc.binary_join(runs.filter(spelled_out), "")]
    words = pa.concat_arrays(forms).dictionary_encode()
    word_ids = words.indices.to_numpy()[
        np.append(word_ids, np.arange(len(joined), len(words)))
    ]
    positions = [
        punctuated[parts.value_parent_indices().to_numpy()],
        letters[run_starts[spelled_out]],
    ]
    row_ids = np.append(row_ids, row_ids[np.concatenate(positions)])
    has_letters = np.asarray(pc.not_equal(words.dictionary, ""))[word_ids]
    return _split_long_words(
        words.dictionary, word_ids[has_letters], row_ids[has_letters]
    )


def _split_long_words(
    words: pa.StringArray, word_ids: np.ndarray, row_ids: np.ndarray
) -> Occurrences:
    """Split long words into windows with 50% overlap, so that length does not dilute a match."""
    overlong = np.flatnonzero((pc.utf8_length(words).to_numpy() > _WINDOW)[word_ids])
    step = _WINDOW // 2
    extra_windows = pa.array(
        [
            [
                word[start : start + _WINDOW]
                for start in range(step, len(word) - step, step)
            ]
            for word in words.take(word_ids[overlong]).to_pylist()
        ],
        pa.list_(pa.string()),
    )
    prefixes = pc.utf8_slice_codeunits(words, 0, _WINDOW)
    windows = pa.concat_arrays([prefixes, extra_windows.flatten()]).dictionary_encode()
    word_ids = windows.indices.to_numpy()[
        np.append(word_ids, np.arange(len(prefixes), len(windows)))
    ]
    row_ids = np.append(
        row_ids, row_ids[overlong[extra_windows.value_parent_indices().to_numpy()]]
    )
    return windows.dictionary, word_ids, row_ids


def _extract_words_batched(sentences: pa.StringArray) -> Occurrences:
    """Run `_extract_words` in batches and combine the results."""
    occurrences, row_id_chunks, row_offset = [], [], 0
    for batch in slice_text_batches([sentences], _SAMPLE_BYTES_AT_ONCE):
        words, word_ids, row_ids = _extract_words(batch)
        occurrences.append(pa.DictionaryArray.from_arrays(word_ids, words))
        row_id_chunks.append(row_ids.astype(np.int32) + row_offset)
        row_offset += len(batch)
    combined = pa.chunked_array(occurrences).unify_dictionaries().combine_chunks()
    return (
        combined.dictionary,
        combined.indices.to_numpy(),
        np.concatenate(row_id_chunks),
    )


def _project_words(words: pa.StringArray, weights: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [Subsequences(words[batch]).dot(weights) for batch in _batch_slices(words)]
    )


def _sum_feature_vectors(words: pa.StringArray, counts: np.ndarray) -> np.ndarray:
    vector = zero_vector()
    for batch in _batch_slices(words):
        Subsequences(words[batch]).tally(counts[batch], vector)
    return vector


def _batch_slices(words: pa.StringArray) -> list[slice]:
    return [
        slice(i, i + _WORDS_AT_ONCE) for i in range(0, len(words) + 1, _WORDS_AT_ONCE)
    ]


def _train_model(
    sample: pa.Table, max_landmarks: int, rng: np.random.Generator
) -> ToxicityModel:
    """Train the SVM on the toxic words, with hard negative mining over the clean words."""
    model = ToxicityModel(pa.array([], pa.string()), np.zeros(0))
    if not len(sample):
        return model
    documents = sample["sentences"].combine_chunks()
    words, word_ids, sentence_ids = _extract_words_batched(documents.flatten())
    text_ids = documents.flatten().dictionary_encode().indices.to_numpy()[sentence_ids]
    doc_ids = documents.value_parent_indices().to_numpy().astype(np.int32)[sentence_ids]
    in_toxic = sample["toxic"].to_numpy()[doc_ids]

    def count_sentences(mask: np.ndarray) -> np.ndarray:
        """Count the distinct sentences containing each word, capped at twice its document count."""
        sentence_freq, doc_freq = (
            _document_frequency(word_ids[mask], ids[mask], len(words))
            for ids in (text_ids, doc_ids)
        )
        return np.minimum(sentence_freq, 2 * doc_freq)

    toxic_freq = count_sentences(in_toxic)
    clean_freq = count_sentences(~in_toxic)
    clean_ids = np.flatnonzero(
        (clean_freq > 0) & (toxic_freq <= _ONE_SIDED * clean_freq)
    )
    if not (toxic_freq.any() and len(clean_ids)):
        return model
    toxic_ids = _select_toxic_words(
        words, toxic_freq, clean_freq, word_ids[in_toxic], doc_ids[in_toxic]
    )
    if not len(toxic_ids):
        return model

    toxic_words = words.take(_top_k(toxic_ids, toxic_freq, max_landmarks // 2))
    scores = _project_words(
        words, Subsequences(toxic_words).combine(np.ones(len(toxic_words)))
    )
    negatives = _top_k(clean_ids, scores, _NEGATIVES_PER_PASS)
    obfuscated = _generate_obfuscated_examples(toxic_words, words.take(negatives), rng)
    synthetic = [
        (obfuscated, _DISGUISE_COST),
        (_generate_prefix_negatives(toxic_words), -_COST),
    ]
    hard_negatives = clean_ids[:0]
    per_pass = (max_landmarks - len(toxic_words)) // _PASSES
    for _ in range(_PASSES):
        hard_negatives = np.append(
            hard_negatives,
            _top_k(np.setdiff1d(negatives, hard_negatives), scores, per_pass),
        )
        examples = [(toxic_words, _COST), (words.take(negatives), -_COST), *synthetic]
        model = _fit_svm(
            examples, pa.concat_arrays([toxic_words, words.take(hard_negatives)])
        )
        scores = _project_words(words, model.direction())
        negatives = np.union1d(
            negatives, _top_k(clean_ids, scores, _NEGATIVES_PER_PASS)
        )
    return model


def _select_toxic_words(
    words: pa.StringArray,
    toxic_freq: np.ndarray,
    clean_freq: np.ndarray,
    word_ids: np.ndarray,
    doc_ids: np.ndarray,
) -> np.ndarray:
    """Return the indices of the words that explain the toxic labels.

    ``word_ids`` and ``doc_ids`` list the word occurrences in toxic documents. Selected words occur
    almost only in toxic sentences, and are either statistically significant themselves or score at
    or near their document's maximum on significant subsequences. A mislabelled document contains
    neither kind.
    """
    base_rate = float(toxic_freq.sum() / (toxic_freq.sum() + clean_freq.sum()))
    feature_llr = _log_likelihood_ratio(
        _sum_feature_vectors(words, toxic_freq),
        _sum_feature_vectors(words, clean_freq),
        base_rate,
    )
    threshold = min(np.log(len(words)) + _SIGNIFICANCE, feature_llr.max() / 2)
    is_candidate = toxic_freq > _ONE_SIDED * clean_freq
    is_significant = is_candidate & (
        _log_likelihood_ratio(toxic_freq, clean_freq, base_rate) > threshold
    )

    scores = (
        _project_words(words, feature_llr * (feature_llr > threshold))
        * is_candidate
        * np.sqrt(toxic_freq)
    )
    doc_max = np.zeros(doc_ids.max() + 1)
    np.maximum.at(doc_max, doc_ids, scores[word_ids])
    top_ids = word_ids[
        (scores[word_ids] > doc_max[doc_ids] * _NEAR_MAX_RATIO)
        & (scores[word_ids] > threshold)
    ]
    return np.union1d(np.flatnonzero(is_significant), top_ids)


def _log_likelihood_ratio(
    toxic_freq: np.ndarray, clean_freq: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio against ``base_rate``, or 0 unless counts skew heavily toxic."""
    llr = np.zeros(len(toxic_freq), np.float32)
    is_skewed = toxic_freq * (1 - base_rate) > _ONE_SIDED * clean_freq * base_rate
    toxic_freq = toxic_freq[is_skewed].astype(float)
    clean_freq = clean_freq[is_skewed]
    rate = np.minimum(toxic_freq / (toxic_freq + clean_freq), 1 - 1e-9)
    llr[is_skewed] = toxic_freq * np.log(rate / base_rate) + clean_freq * np.log(
        (1 - rate) / (1 - base_rate)
    )
    return llr


def _document_frequency(
    word_ids: np.ndarray, group_ids: np.ndarray, n_words: int
) -> np.ndarray:
    """Count the distinct groups (sentences or documents) that contain each word."""
    pairs = np.sort(word_ids.astype(np.int64) << 32 | group_ids)
    return np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] >> 32, minlength=n_words)


def _top_k(candidates: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _generate_obfuscated_examples(
    toxic_words: pa.StringArray, clean_words: pa.StringArray, rng: np.random.Generator
) -> pa.StringArray:
    """Generate one synthetic positive per interior position of a word by inserting a random letter.

    Toxic words that resemble a clean word are skipped, as their variants may be clean too.
    """
    max_similarity = (
        Subsequences(toxic_words).kernel(Subsequences(clean_words)).max(axis=1)
    )
    words = toxic_words.filter(max_similarity < _SIMILARITY_THRESHOLD).to_pylist()
    alphabet = sorted(set("".join(words)))
    splits = ((word[:i], word[i:]) for word in words for i in range(1, len(word)))
    return pa.array([rng.choice(alphabet).join(parts) for parts in splits], pa.string())


def _generate_prefix_negatives(toxic_words: pa.StringArray) -> pa.StringArray:
    """Generate synthetic negatives: common prefixes of toxic words that are not toxic themselves."""
    words = sorted(toxic_words.to_pylist())
    prefixes = set(map(commonprefix, pairwise(words))) - {"", *words}
    return pa.array(sorted(prefixes), pa.string())


def _fit_svm(
    examples: list[tuple[pa.StringArray, float]], landmarks: pa.StringArray
) -> ToxicityModel:
    """Minimise the squared hinge loss on Nystroem features using Newton's method.

    Each group of examples is paired with its misclassification cost, negated for clean words.
    """
    basis = Subsequences(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.kernel(basis))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    groups, costs = zip(*examples, strict=True)
    features = Subsequences(pa.concat_arrays(groups)).kernel(basis) @ whitening
    costs = np.repeat(costs, list(map(len, groups)))
    weighted_targets = costs - np.abs(costs) * _BIAS

    is_support = np.ones(len(costs), bool)
    for _ in range(_NEWTON_STEPS):
        scaled = features[is_support] * np.sqrt(np.abs(costs[is_support, None]))
        hessian = scaled.T @ scaled + np.eye(features.shape[1])
        weights = np.linalg.solve(
            hessian, weighted_targets[is_support] @ features[is_support]
        )
        is_support, was_support = (features @ weights + _BIAS) * np.sign(
            costs
        ) < 1, is_support
        if (is_support == was_support).all():
            break
    return ToxicityModel(landmarks, whitening @ weights)
