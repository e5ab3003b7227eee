"""Language identification using ranked n-gram profiles.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (SDAIR 1994). A profile ranks the most
frequent letter n-grams, and each text is assigned the language whose profile has the smallest
out-of-place distance to its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct

from skyledger.llm.tasks import (
    BYTES_AT_ONCE,
    flat_map_batches,
    apply_row_udf,
    to_utf8_bytes,
)

UNDETERMINED = "und"
PROFILE_SIZE = 400
MIN_SCORE = 0.15

CHARACTERS_AT_ONCE = 1 << 17
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 1-, 2- and 3-grams of the lowercased words in ascending order, with their counts.

    A word is a run of letters, padded with a space on each side. Each n-gram is encoded by packing its
    code points into one integer.
    """
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    ngrams, counts = [], []
    for start in range(0, len(characters) - 2, CHARACTERS_AT_ONCE):
        chunk = characters[start : start + CHARACTERS_AT_ONCE + 2]
        code_points = np.where(
            np.char.isalpha(chunk), chunk.view("<u4"), _SPACE_CODE_POINT
        ).astype(np.int64)
        positions = np.flatnonzero(code_points[1:-1] != _SPACE_CODE_POINT)
        prev_char = code_points[positions]
        letter = code_points[positions + 1]
        next_char = code_points[positions + 2]
        bigrams = letter << _CODE_POINT_BITS | next_char
        leading_bigrams = (
            _SPACE_CODE_POINT << _CODE_POINT_BITS
            | letter[prev_char == _SPACE_CODE_POINT]
        )
        histogram = np.unique(
            np.concatenate(
                [
                    letter,
                    leading_bigrams,
                    bigrams,
                    prev_char << 2 * _CODE_POINT_BITS | bigrams,
                ]
            ),
            return_counts=True,
        )
        ngrams.append(histogram[0])
        counts.append(histogram[1])
    if len(ngrams) == 1:
        return ngrams[0], counts[0]
    empty = np.empty(0, np.int64)
    distinct, inverse = np.unique(np.concatenate([empty, *ngrams]), return_inverse=True)
    return distinct, np.bincount(inverse, np.concatenate([empty, *counts])).astype(
        np.int64
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram ranks by language: ``ranks[g, l]`` is the rank of ``grams[g]`` in ``languages[l]``, or -1 if absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: bytes) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - out-of-place distance / maximum possible distance."""
        ngrams, counts = count_ngrams(text.decode(errors="replace"))
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        row_indices = np.minimum(
            np.searchsorted(self.grams, profile), len(self.grams) - 1
        )
        ranks = self.ranks[row_indices]
        is_known = (self.grams[row_indices] == profile)[:, None] & (ranks >= 0)
        distances = np.where(
            is_known, np.abs(ranks - np.arange(len(profile))[:, None]), self.size
        ).sum(axis=0)
        best_idx = distances.argmin()
        return self.languages[best_idx], 1 - distances[best_idx] / (
            len(profile) * self.size
        )


def _count_ngrams_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, int, int]]:
    sizes = pc.binary_length(batch["text"]).to_numpy()
    for language in batch["lang"].unique().to_pylist():
        row_indices = np.flatnonzero(
            pc.equal(batch["lang"], language).to_numpy(zero_copy_only=False)
        )
        chunk_ids = np.cumsum(sizes[row_indices]) // BYTES_AT_ONCE
        for chunk_indices in np.split(
            row_indices, np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            ngrams, counts = count_ngrams(
                b" ".join(batch["text"].take(chunk_indices).to_pylist()).decode(
                    errors="replace"
                )
            )
            yield from (
                (language, ngram, count)
                for ngram, count in zip(ngrams.tolist(), counts.tolist())
            )


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams for each ``lang``, using the full ``text`` of every row.

    Rows with a null in either column are ignored, and duplicate rows are each counted. Frequency ties are
    broken by n-gram length, then by code points. Only ``size`` rows per language are collected to the driver.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), to_utf8_bytes().alias("text")
    )
    partial_counts = flat_map_batches(
        labelled, _count_ngrams_by_language, "lang string, gram long, n long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    top_ngrams = (
        totals.select("lang", "gram", rank.alias("place"))
        .filter(col("place") <= size)
        .toArrow()
    )

    languages, language_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_indices = np.unique(
        top_ngrams["gram"].to_numpy(), return_inverse=True
    )
    ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
    ranks[ngram_indices, language_indices] = top_ngrams["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to each row, based only on its full ``text``.

    Existing columns with those names are replaced. Null texts and texts without letters get ``und`` with
    score 0, as do all texts if ``profiles`` has no languages. Ties are broken by language name.
    """
    prediction = apply_row_udf(
        profiles.nearest, "lang_pred string, score double", to_utf8_bytes()
    )
    rows = docs.drop("lang_pred", "score").select(
        struct("*").alias("row"), prediction.alias("guess")
    )
    return rows.select("row.*", "guess.*")


def keep_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the unmodified rows whose text has letters and scores at least ``min_score`` for a profiled language."""
    predictions = identify_language(
        docs.select(struct("*").alias("document"), "text"), profiles
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("document.*")
