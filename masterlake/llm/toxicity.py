"""Compression-based toxicity detection: a text window is likely toxic if a toxic dictionary compresses it better.

One zstandard dictionary is trained on toxic words and one on non-toxic words, and every window of a text is
compressed with each. Held-out documents are used to calibrate the thresholds on the two compressed lengths, the log
likelihood ratio of windows that meet them, and the mapping from a text's highest-scoring span to a probability.

Most of a toxic document is ordinary prose, and at sentence level the noise between two dictionaries of such prose
exceeds the bytes saved on an insult. The toxic dictionary is therefore trained only on discriminative words, the
non-toxic one on the most similar harmless words (hard negatives), and each window is a single word.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.llm.kernels import Kernel, apply_kernel, decode_utf8, encode_utf8
from masterlake.storage.scratch import StagingArea

Words = list[bytes]

# Boundary markers let a word's start and end match. Padding is needed as zstandard skips matches in the last bytes.
_OPEN = b"\x01\x02\x03\x04"
_CLOSE = b"\x05\x06\x07\x08"
_TAIL = bytes(16)
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "search_log": 5,
    "hash_log": 17,
    "chain_log": 17,
}
_DICTIONARY_BYTES = 2**18
_NON_TOXIC_WORDS = 7_000
# Minimum toxic to non-toxic frequency ratio and log likelihood ratio for a word to count as discriminative.
_LEAST_ODDS, _LEAST_SURPRISE = 20, 8
_STEM_BYTES = range(4, 11)
# Maximum distinct words that one text contributes to a stem, so that its topic is not mistaken for an insult.
_WORDS_PER_TEXT = 2
_FOLDS = 3
# Number of one-byte bins for compressed lengths and gains. Larger values are clipped.
_LEVELS = 40
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes

    def measure(self, texts: Iterable[Words]) -> list[np.ndarray]:
        """Bin each text's windows by compressed length under the toxic dictionary and by the bytes that it saves."""
        words = pa.array(texts, pa.list_(pa.binary()))
        encoded = words.flatten().dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        length = _compressed_lengths(unique_words, self.toxic)
        gain = _compressed_lengths(unique_words, self.ordinary) - length
        bins = length.clip(0, _LEVELS - 1) * _LEVELS + gain.clip(0, _LEVELS - 1)
        return np.split(bins[encoded.indices.to_numpy()], words.offsets.to_numpy()[1:])[
            :-1
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """``evidence`` holds each bin's log likelihood ratio, and ``weights`` the logistic regression coefficients."""

    dictionaries: CompressionDictionaries
    evidence: np.ndarray
    weights: np.ndarray

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        bins = self.dictionaries.measure(map(_tokenize, texts))
        return np.where(
            list(map(len, bins)),
            _sigmoid(_extract_features(bins, self.evidence) @ self.weights),
            0.0,
        )


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = 4_000,
    sample_bytes: int = 5 * 2**20,
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 (toxic) or 0 in ``labels_df``. Null ids, labels and texts are ignored.

    The training sample is capped per label at ``sample_rows`` distinct, untruncated texts and ``sample_bytes``, and
    is selected by text hash. Only sampled texts are shuffled or collected. Class priors are computed from all
    labelled texts after deduplication.
    """
    texts_df = docs_df.select(
        F.col(id_column).alias("id"), encode_utf8(text_column).alias("text")
    )
    texts_df = texts_df.withColumn("digest", F.xxhash64("text"))
    doc_labels_df = labels_df.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    metadata_df = (
        texts_df.select("id", "digest", F.length("text").alias("size"))
        .join(doc_labels_df, "id")
        .drop("id")
        .distinct()
    )

    def sample_digests(candidates_df: DataFrame) -> list[int]:
        digests, remaining_bytes = [], sample_bytes
        for digest, size, _ in candidates_df.orderBy("digest").take(sample_rows):
            if size <= remaining_bytes:
                digests.append(digest)
                remaining_bytes -= size
        return digests

    with StagingArea(docs_df.sparkSession) as staging:
        staged_df = staging.store(metadata_df)
        toxic_count, non_toxic_count = staged_df.agg(
            *[F.count_if(F.col("label") == label) for label in (1, 0)]
        ).first()
        toxic_digests, non_toxic_digests = (
            sample_digests(staged_df.where(F.col("label") == label)) for label in (1, 0)
        )
    digests_sql = ", ".join(
        ["NULL", *(f"{digest}L" for digest in toxic_digests + non_toxic_digests)]
    )
    sample = (
        texts_df.where(f"digest IN ({digests_sql})")
        .select("digest", "text")
        .distinct()
        .collect()
    )
    text_by_digest = {digest: text.decode(errors="replace") for digest, text in sample}
    odds = (toxic_count + 1) / (non_toxic_count + 1)
    return fit_toxicity(
        map(text_by_digest.get, toxic_digests),
        map(text_by_digest.get, non_toxic_digests),
        odds=odds,
    )


def fit_toxicity(
    toxic_texts: Iterable[str], non_toxic_texts: Iterable[str], *, odds: float = 1.0
) -> ToxicityModel:
    """Train and calibrate a model on a sample. ``odds`` is the ratio of toxic to non-toxic texts in the full corpus.

    If either class has no words, the model scores every text as 0.
    """
    toxic = _drop_near_duplicates(toxic_texts)
    non_toxic = _drop_near_duplicates(non_toxic_texts)
    if not toxic or not non_toxic:
        return ToxicityModel(
            CompressionDictionaries(_TAIL, _TAIL),
            np.zeros(_LEVELS**2),
            np.array([-np.inf, 0, 0]),
        )

    toxic_bins, non_toxic_bins = [], []
    for fold in range(_FOLDS):
        train_sets = (
            [words for i, words in enumerate(texts) if i % _FOLDS != fold]
            for texts in (toxic, non_toxic)
        )
        dictionaries = _train_dictionaries(*train_sets)
        toxic_bins += dictionaries.measure(toxic[fold::_FOLDS])
        non_toxic_bins += dictionaries.measure(non_toxic[fold::_FOLDS])

    evidence = _calibrate(np.concatenate(toxic_bins), np.concatenate(non_toxic_bins))
    weights = _fit_logistic(
        _extract_features(toxic_bins, evidence),
        _extract_features(non_toxic_bins, evidence),
    )
    weights[0] += np.log(odds)
    return ToxicityModel(_train_dictionaries(toxic, non_toxic), evidence, weights)


def predict_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a whole text is toxic, calibrated to the labelled corpus, or 0 if it has no words."""

    def create_kernel() -> Kernel:
        return lambda texts: pa.array(model.scores(decode_utf8(texts)))

    return apply_kernel(encode_utf8(text), create_kernel, "double", size=8 * 2**20)


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold`` and 0 otherwise.

    Existing columns with these names are replaced. Null texts score 0, empty input stays empty, and no shuffle occurs.
    """
    scored_df = docs_df.withColumn("score", predict_toxicity(text_column, model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _tokenize(text: str) -> Words:
    return text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()


def _drop_near_duplicates(texts: Iterable[str]) -> list[Words]:
    """Tokenize the texts and drop near duplicates of earlier ones, whose rare words would otherwise look predictive."""
    seen_shingles, unique_texts = set(), []
    for words in filter(None, map(_tokenize, texts)):
        shingles = set(map(hash, zip(words, words[1:], words[2:], strict=False)))
        if 2 * len(shingles & seen_shingles) <= len(shingles):
            unique_texts.append(words)
            seen_shingles |= shingles
    return unique_texts


def _train_dictionaries(
    toxic: list[Words], non_toxic: list[Words]
) -> CompressionDictionaries:
    texts = pa.array(
        [list(dict.fromkeys(words)) for words in toxic + non_toxic],
        pa.list_(pa.binary()),
    )
    occurrences = texts.flatten().dictionary_encode()
    text_ids = pc.list_parent_indices(texts).to_numpy()
    words = occurrences.dictionary.to_numpy(zero_copy_only=False)
    word_ids = occurrences.indices.to_numpy()
    toxic_freq, non_toxic_freq = _document_frequencies(
        word_ids, text_ids, len(toxic), len(words)
    )
    toxic_dictionary = _build_dictionary(
        words[_flag_toxic_words(occurrences, text_ids, len(toxic)) & (toxic_freq > 0)]
    )

    non_toxic_words = words[
        np.argsort(-non_toxic_freq, kind="stable")[: np.count_nonzero(non_toxic_freq)]
    ]
    length = _compressed_lengths(non_toxic_words, toxic_dictionary)
    bytes_saved = _compressed_lengths(non_toxic_words, _build_dictionary([])) - length
    hard_negatives = non_toxic_words[
        np.argsort(length - bytes_saved, kind="stable")[:_NON_TOXIC_WORDS]
    ]
    return CompressionDictionaries(toxic_dictionary, _build_dictionary(hard_negatives))


def _flag_toxic_words(
    occurrences: pa.DictionaryArray, text: np.ndarray, toxic_count: int
) -> np.ndarray:
    """Flag each word if it or one of its prefixes is significantly overrepresented in toxic texts (G-test)."""
    words = occurrences.dictionary
    word_ids = occurrences.indices.to_numpy()
    toxic_share = (np.count_nonzero(text < toxic_count) + 1) / (len(text) + 2)
    is_toxic = np.zeros(len(words), bool)
    for stems in (words, *(pc.binary_slice(words, 0, size) for size in _STEM_BYTES)):
        stem_ids = stems.dictionary_encode().indices.to_numpy()
        toxic_freq, non_toxic_freq = (
            freq[stem_ids]
            for freq in _document_frequencies(
                stem_ids[word_ids], text, toxic_count, len(words)
            )
        )
        log_likelihood_ratio = sum(
            observed
            * np.log(
                np.maximum(observed, 1) / (toxic_freq + non_toxic_freq) / expected_share
            )
            for observed, expected_share in (
                (toxic_freq, toxic_share),
                (non_toxic_freq, 1 - toxic_share),
            )
        )
        is_toxic |= (log_likelihood_ratio > _LEAST_SURPRISE) & (
            toxic_freq / toxic_share > _LEAST_ODDS * non_toxic_freq / (1 - toxic_share)
        )
    return is_toxic


def _document_frequencies(
    term_ids: np.ndarray, text: np.ndarray, toxic_count: int, term_count: int
) -> list[np.ndarray]:
    """Count the toxic and non-toxic texts containing each term. ``text`` holds text indices, with toxic texts first."""
    unique_pairs, _ = np.unique(text << 32 | term_ids, return_counts=True)
    ids_by_label = np.split(
        unique_pairs & 0xFFFFFFFF, [unique_pairs.searchsorted(toxic_count << 32)]
    )
    return [np.bincount(ids, minlength=term_count) for ids in ids_by_label]


def _build_dictionary(words: Iterable[bytes]) -> bytes:
    samples = [_OPEN + word + _CLOSE for word in words]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=1024, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as a raw-content dictionary.
        return b"".join([*samples, _OPEN, _CLOSE, _TAIL])


def _compressed_lengths(words: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    """Return the compressed length of each word's window."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=19, write_content_size=False, **_COMPRESSION_PARAMS
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        compression_params=parameters, dict_data=zstd_dict
    ).compress
    suffix = _CLOSE + _TAIL
    return np.fromiter(
        (len(compress(_OPEN + word + suffix)) for word in words), np.int64, len(words)
    )


def _calibrate(toxic_bins: np.ndarray, non_toxic_bins: np.ndarray) -> np.ndarray:
    """Greedily select the (maximum length, minimum gain) thresholds that best separate the two classes' windows.

    The bins selected by each threshold pair share one log likelihood ratio, as do the bins that remain at the end.
    """
    total = len(toxic_bins) + len(non_toxic_bins)
    pseudocount = 3
    shares = [
        np.bincount(bins, minlength=_LEVELS**2) / len(bins)
        for bins in (toxic_bins, non_toxic_bins)
    ]
    histograms = total * np.reshape(shares, (2, _LEVELS, _LEVELS))
    length, gain = np.indices((_LEVELS, _LEVELS))
    evidence = np.zeros(length.shape)
    unassigned = np.ones(length.shape, bool)
    while True:
        cumulative = (histograms * (unassigned & (gain > 0))).cumsum(axis=1)[
            ..., ::-1
        ].cumsum(axis=2)[..., ::-1] + pseudocount
        max_length, min_gain = divmod(
            (np.sqrt(cumulative[0]) - np.sqrt(cumulative[1])).argmax(), _LEVELS
        )
        toxic_count, non_toxic_count = cumulative[:, max_length, min_gain]
        if toxic_count < 3 * non_toxic_count:
            break
        selected = unassigned & (length <= max_length) & (gain >= max(min_gain, 1))
        evidence[selected] = np.log(toxic_count / non_toxic_count)
        unassigned &= ~selected
    toxic_count, non_toxic_count = histograms[:, unassigned].sum(axis=1) + pseudocount
    evidence[unassigned] = np.log(toxic_count / non_toxic_count)
    return evidence.ravel()


def _extract_features(
    bins_per_text: list[np.ndarray], evidence: np.ndarray
) -> np.ndarray:
    """Return an intercept, the log of the top span score, and log length, as longer texts score higher by chance."""
    prefix_sums = [
        np.cumsum(np.concatenate([[0], evidence[bins]])) for bins in bins_per_text
    ]
    max_span_scores = [
        (sums - np.minimum.accumulate(sums)).max() for sums in prefix_sums
    ]
    return np.column_stack(
        [
            np.ones(len(bins_per_text)),
            np.log1p(max_span_scores),
            np.log(list(map(len, prefix_sums))),
        ]
    )


def _fit_logistic(positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
    """Fit a class-balanced logistic regression by Newton's method, with a small L2 penalty for separable data."""
    features = np.concatenate([positive, negative])
    labels = np.arange(len(features)) < len(positive)
    sample_weight = len(features) / 2 / np.where(labels, len(positive), len(negative))
    l2_penalty = 0.1
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weight * (probs - labels)) + l2_penalty * weights
        )
        hessian = (
            features.T * sample_weight * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
