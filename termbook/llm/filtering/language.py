"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text or language in descending order of count.
Each document is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit

from termbook.llm.support.arrays import concat_ranges, find_runs, chunk_texts
from termbook.llm.support.executors import Batches, arrow_function, map_batches
from termbook.llm.support.frames import (
    store,
    sanitize_text,
    with_struct_fields,
    working_space,
)
from termbook.operators.ranking import running_totals

UNDETERMINED = "und"

# Each n-gram packs up to four 16-bit code units into one integer. Words are padded with spaces.
_MAX_NGRAM_LENGTH = 4
_SPACE = ord(" ")
_SURROGATES = range(0xD800, 0xE000)
_BLOCK_CHARS = 1 << 18

_Counts = tuple[np.ndarray, np.ndarray]
_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("margin", pa.float64())]
)


@dataclass(frozen=True)
class LanguageProfiles:
    """All language profiles, stored as parallel (n-gram, language, rank) arrays sorted by n-gram."""

    languages: list[str]
    size: int
    grams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray

    def closeness(self, profile: np.ndarray) -> np.ndarray:
        """Return 1 minus the normalized out-of-place distance per language. A missing n-gram costs ``size``."""
        starts = np.searchsorted(self.grams, profile)
        match_counts = np.searchsorted(self.grams, profile, "right") - starts
        matches = concat_ranges(starts, match_counts)
        distances = np.abs(
            self.ranks[matches] - np.repeat(np.arange(len(profile)), match_counts)
        )
        scores = np.bincount(
            self.language_numbers[matches],
            np.maximum(self.size - distances, 0),
            len(self.languages),
        )
        return scores / (self.size * len(profile))


def learn_profiles(
    docs: DataFrame,
    size: int = 2000,
    max_languages: int = 500,
    text: str = "text",
    label: str = "lang",
) -> LanguageProfiles:
    """Build language profiles from labelled texts, keeping the ``size`` most frequent n-grams per language.

    The model has at most ``size * max_languages`` entries. If there are more than ``max_languages`` labels,
    those with the most text are kept. Rows with a null label or no letters are ignored, and duplicate rows
    are counted each time. Ties are broken by the n-gram's characters. Empty input returns an empty model.
    """
    labelled = docs.select(
        col(label).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).dropna()
    with working_space(docs.sparkSession):
        partial_counts = map_batches(
            labelled, _count_by_language, "lang string, gram long, count long"
        )
        counts = store(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")),
            "gram-counts",
        )
        language_totals = (
            counts.groupBy("lang")
            .agg(F.sum("count").alias("total"))
            .orderBy(desc("total"), "lang")
        )
        counts = counts.join(
            broadcast(language_totals.limit(max_languages)), "lang", "left_semi"
        )
        entries = (
            _rank_ngrams(counts).filter(col("rank") < size).toArrow().sort_by("gram")
        )
    languages = sorted(entries["lang"].unique().to_pylist())
    language_ids = pc.index_in(
        entries["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    return LanguageProfiles(
        languages,
        size,
        entries["gram"].to_numpy(),
        language_ids,
        entries["rank"].to_numpy(),
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, size: int = 300, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and its ``margin`` over the second-best language.

    Predictions use only the ``size`` most frequent n-grams of the full text. Null texts and texts without
    letters are labelled 'und' with score 0, as are all texts if the model is empty. Ties are broken by
    language name. Duplicate rows get identical results, and empty input returns an empty result. Output
    columns overwrite existing columns of the same name; all other columns are preserved.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_predict_language(doc.as_py(), profiles_bc.value, size) for doc in texts],
            _PREDICTION_TYPE,
        )

    predict_udf = arrow_function(
        docs.sparkSession,
        predict_batch,
        "lang_pred string, score double, margin double",
    )
    return with_struct_fields(docs, predict_udf(sanitize_text(text)))


def _rank_ngrams(counts: DataFrame) -> DataFrame:
    """Return each n-gram's zero-based ``rank`` per language. A global sort avoids sending a language to one task."""
    sort_order = [col("lang"), desc("count"), col("gram")]
    numbered = store(
        running_totals(counts, sort_order, {"place": lit(1)}), "gram-places"
    )
    language_offsets = numbered.groupBy("lang").agg(F.min("place").alias("first"))
    rank = (col("place") - col("first")).alias("rank")
    return numbered.join(broadcast(language_offsets), "lang").select(
        "lang", "gram", rank
    )


def _predict_language(
    text: str, profiles: LanguageProfiles, size: int
) -> tuple[str, float, float]:
    if not profiles.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, 0.0
    ngrams, counts = count_grams(text)
    scores = profiles.closeness(ngrams[np.argsort(-counts, kind="stable")[:size]])
    *_, second_best, best = 0.0, *sorted(scores.tolist())
    return profiles.languages[scores.argmax()], best, best - second_best


def _count_by_language(batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            blocks = (
                " ".join(chunk.to_pylist())
                for chunk in chunk_texts(texts, _BLOCK_CHARS)
            )
            ngrams, counts = reduce(_merge_counts, map(count_grams, blocks))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )


def count_grams(text: str) -> _Counts:
    """Return the distinct n-grams of a text's lowercased, padded words in ascending order, with their counts."""
    overlap = _MAX_NGRAM_LENGTH - 1
    padded = " " + text.lower() + " " * overlap
    starts = range(0, len(padded) - overlap, _BLOCK_CHARS)
    return reduce(
        _merge_counts,
        (
            _count_block_ngrams(padded[start : start + _BLOCK_CHARS + overlap])
            for start in starts
        ),
    )


def _count_block_ngrams(block: str) -> _Counts:
    """Count the n-grams in a block, excluding those that start in the last three characters."""
    code_units = _build_code_unit_table()[
        np.frombuffer(block.encode("utf-32-le"), np.uint32)
    ].astype(np.int64)
    first = code_units[:-3]
    second = code_units[1:-2]
    third = code_units[2:-1]
    fourth = code_units[3:]
    in_word = code_units != _SPACE
    bigrams = first << 16 | second
    trigrams = bigrams << 16 | third
    ngrams = np.concatenate(
        [
            first[in_word[:-3]],
            bigrams[in_word[:-3] | in_word[1:-2]],
            trigrams[in_word[1:-2]],
            (trigrams << 16 | fourth)[in_word[1:-2] & in_word[2:-1]],
        ]
    )
    ngrams.sort()
    starts, counts = find_runs(ngrams)
    return ngrams[starts], counts


def _merge_counts(one: _Counts, other: _Counts) -> _Counts:
    ngrams, counts = map(np.concatenate, zip(one, other))
    order = np.argsort(ngrams, kind="stable")
    starts, _ = find_runs(ngrams[order])
    return ngrams[order[starts]], np.add.reduceat(counts[order], starts)


@cache
def _build_code_unit_table() -> np.ndarray:
    """Build a lookup table from code points to 16-bit code units.

    Letters and combining marks map to themselves, or are hashed into the surrogate range if above U+FFFF.
    All other characters map to a space.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype=np.int32)
    in_word = np.fromiter(
        (unicodedata.category(chr(cp))[0] in "LM" for cp in range(len(code_points))),
        bool,
    )
    code_units = np.where(
        code_points <= 0xFFFF,
        code_points,
        _SURROGATES.start + code_points % len(_SURROGATES),
    )
    return np.where(in_word, code_units, _SPACE).astype(np.uint16)
