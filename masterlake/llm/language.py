"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva 2016).

Each letter has a fixed random vector of +1 and -1. A trigram vector *binds* its letter vectors by rotating each by its
position and multiplying them elementwise. A text profile *bundles* (sums) its trigram vectors, and a language prototype
bundles its training texts. A text is assigned to the prototype with the highest cosine similarity.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.llm.columns import expand_struct
from masterlake.llm.kernels import (
    Kernel,
    apply_kernel,
    decode_utf8,
    pieces,
    encode_utf8,
)

UNDETERMINED = "und"
_SPACE = ord(" ")
_CODE_BITS = 21
# Batch sizes that limit how many texts, characters and trigram vectors a task holds in memory.
_TEXTS, _CHARACTERS, _TRIGRAMS = 64, 2**18, 512


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with one ``prototypes`` row per language, in alphabetical order."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.prototypes.shape[1]

    @property
    def chance_score(self) -> float:
        """Two standard deviations of the cosine similarity between unrelated profiles."""
        return 2 / self.dimensions**0.5


def train_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    lang_column: str = "lang",
    dimensions: int = 1024,
    most_languages: int = 2_000,
) -> LanguageModel:
    """Train one prototype per language from the full texts, skipping rows with a null label or no letters.

    Each task emits one partial sum per language, and only the prototypes are collected to the driver. Raises
    ``ValueError`` if there are more than ``most_languages`` languages.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = ProfileEncoder(dimensions)
        totals = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in batches:
            for chunk in pieces(batch["text"], 8 * _CHARACTERS):
                labels = batch["lang"][chunk].dictionary_encode()
                profiles = encoder.bundle(
                    decode_utf8(batch["text"][chunk]), labels.indices.to_numpy()
                )
                for language, profile in zip(
                    labels.dictionary.to_pylist(), profiles, strict=True
                ):
                    totals[language] += profile
        for language, total in totals.items():
            yield pa.record_batch(
                {
                    "lang": [language] * dimensions,
                    "dimension": np.arange(dimensions),
                    "sum": total,
                }
            )

    labelled = docs.where(
        F.col(lang_column).isNotNull() & F.col(text_column).rlike(r"\p{L}")
    )
    prototypes = (
        labelled.select(
            F.col(lang_column).cast("string").alias("lang"),
            encode_utf8(text_column).alias("text"),
        )
        .mapInArrow(compute_partial_sums, "lang string, dimension long, sum long")
        .groupBy("lang", "dimension")
        .agg(F.sum("sum").alias("sum"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "sum")))["sum"].alias(
                "prototype"
            )
        )
        .orderBy("lang")
        .take(most_languages + 1)
    )
    if len(prototypes) > most_languages:
        raise ValueError(
            f"{lang_column} has more than {most_languages} values; is it the right column?"
        )
    matrix = np.array([row.prototype for row in prototypes], np.int64).reshape(
        -1, dimensions
    )
    return LanguageModel(tuple(row.lang for row in prototypes), matrix)


def predict_language(
    text: Column | str, model: LanguageModel, min_score: float | None = None
) -> Column:
    """Classify the full text, returning a struct of ``lang_pred``, cosine ``score`` (0 to 1) and ``rejected``.

    Null texts and texts without letters are rejected as ``und`` with score 0. Texts scoring below ``min_score``
    (default: ``model.chance_score``) are also rejected, but still report the nearest language. Ties are broken
    alphabetically. A model with no languages predicts ``und`` and accepts every text that contains a letter.
    """
    threshold = model.chance_score if min_score is None else min_score

    def create_kernel() -> Kernel:
        encoder = ProfileEncoder(model.dimensions)
        prototypes = _normalize_vectors(
            model.prototypes if model.languages else np.zeros((1, model.dimensions))
        )
        labels = np.array(model.languages or [UNDETERMINED], object)

        def kernel(texts: pa.Array) -> pa.Array:
            profiles = encoder.bundle(decode_utf8(texts), np.arange(len(texts)))
            similarities = np.round(_normalize_vectors(profiles) @ prototypes.T, 12)
            has_letters = profiles.any(axis=1)
            scores = similarities.max(axis=1).clip(0, 1)
            predicted = pa.array(
                np.where(
                    has_letters, labels[similarities.argmax(axis=1)], UNDETERMINED
                ),
                pa.string(),
            )
            rejected = ~has_letters | (scores < (threshold if model.languages else 0))
            return pa.StructArray.from_arrays(
                [predicted, scores, rejected], ["lang_pred", "score", "rejected"]
            )

        return kernel

    return apply_kernel(
        encode_utf8(text),
        create_kernel,
        "lang_pred string, score double, rejected boolean",
        _CHARACTERS,
        _TEXTS,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add the ``predict_language`` fields as columns, replacing any of the same names. Requires no shuffle."""
    return expand_struct(docs, predict_language(text_column, model))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Drop the rows that ``predict_language`` rejects and return the rest unchanged."""
    return docs.where(~predict_language(text_column, model)["rejected"])


def letter_vector(code_point: int, dimensions: int) -> np.ndarray:
    """Derive a +1/-1 vector from the code point alone, so all tasks get the same vector for a letter in any script."""
    hash_bytes = np.frombuffer(
        shake_128(code_point.to_bytes(4)).digest(dimensions), np.uint8
    )
    return np.where(hash_bytes & 1, 1, -1).astype(np.int8)


class ProfileEncoder:
    """Encode lowercased texts as profiles, with one trigram centred on each letter. Non-letters count as spaces."""

    def __init__(self, dimensions: int):
        self._dimensions = dimensions
        codes = np.arange(0x110000, dtype=np.uint32)
        self._folded = np.where(np.strings.isalpha(codes.view("U1")), codes, _SPACE)
        self._letter = lru_cache(2**14)(
            lambda code_point: letter_vector(code_point, dimensions)
        )

    def bundle(self, texts: list[str], group_ids: np.ndarray) -> np.ndarray:
        """Return a matrix whose row ``n`` is the sum of the trigram vectors of all texts with group id ``n``."""
        texts = [text.lower() for text in texts]
        joined = f" {' '.join(texts)} "
        end_offsets = np.cumsum([len(text) + 1 for text in texts])
        profiles = np.zeros((group_ids.max() + 1, self._dimensions), np.int64)
        for start in range(0, len(joined) - 2, _CHARACTERS):
            chunk = joined[start : start + _CHARACTERS + 2]
            codes = self._folded[
                np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
            ].astype(np.int64)
            char_group_ids = np.repeat(
                group_ids,
                np.diff(end_offsets.clip(start, start + len(codes) - 2), prepend=start),
            )
            is_letter = codes[1:-1] != _SPACE
            trigrams = (
                codes[:-2] << 2 * _CODE_BITS | codes[1:-1] << _CODE_BITS | codes[2:]
            )[is_letter]
            if len(trigrams):
                profiles += self._sums(
                    trigrams, char_group_ids[is_letter], len(profiles)
                )
        return profiles

    def _sums(
        self, trigrams: np.ndarray, group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Sum trigram vectors by group, binding each distinct trigram once. The integer sums are exact in float32."""
        encoded = pa.array(trigrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        flat_indices = (
            encoded.indices.to_numpy().astype(np.int64) * n_groups + group_ids
        )
        counts = np.bincount(flat_indices, minlength=len(distinct) * n_groups).reshape(
            -1, n_groups
        )

        codes = np.stack(
            [distinct >> pos * _CODE_BITS & 2**_CODE_BITS - 1 for pos in range(3)]
        )
        letters, letter_indices = np.unique(codes, return_inverse=True)
        vectors = np.stack([self._letter(letter) for letter in letters.tolist()])
        rotated = [np.roll(vectors, pos, axis=1) for pos in range(3)]

        sums = np.zeros((n_groups, self._dimensions), np.float32)
        for start in range(0, len(distinct), _TRIGRAMS):
            last, middle, first = letter_indices[:, start : start + _TRIGRAMS]
            trigram_vectors = rotated[2][first] * rotated[1][middle] * rotated[0][last]
            sums += counts[start : start + _TRIGRAMS].T.astype(
                np.float32
            ) @ trigram_vectors.astype(np.float32)
        return sums.astype(np.int64)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
