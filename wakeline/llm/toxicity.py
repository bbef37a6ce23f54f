"""Scores toxicity by comparing how well toxic and non-toxic zstandard dictionaries compress text."""

from dataclasses import astuple, dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
    zip_with,
)

from wakeline.llm.arrays import Words, enumerate_runs
from wakeline.llm.columns import apply_per_batch, text_bytes, with_struct_fields
from wakeline.sources.files import FileSystemClient

# Compression gain thresholds in bytes. A window counts towards every threshold it reaches.
GAIN_THRESHOLDS = (1, 2, 3, 4)
# Pseudo-count of clean windows added to every text, so one hit in a short text is not decisive.
_PRIOR_WINDOWS = 2
# Scales densities to match the log counts, since calibration regularises both equally.
_DENSITY_SCALE = 8
# Without trailing padding, zstandard stores short windows uncompressed regardless of matches.
_PADDING = b"\0" * 24
_ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_LAZY2,
    "window_log": 20,
    "hash_log": 17,
    "chain_log": 17,
    "search_log": 6,
    "min_match": 4,
    "write_content_size": 0,
    "write_dict_id": 0,
}


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse all but letters, marks and digits to single spaces, and trim."""
    return trim(regexp_replace(lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


@dataclass(frozen=True)
class ToxicityDictionaries:
    """The content of the two zstandard dictionaries, and the number of words in a window."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def evidence(self, words: Column) -> Column:
        """Compute features from the output of ``normalize_text``.

        The features are the density and log count of the windows reaching each gain threshold.
        """
        return apply_per_batch(
            self._evidence, text_bytes(words), result="array<double>"
        )

    def _evidence(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        window_counts = -(-np.diff(words.offsets) // self.window_words)
        text_idx, window_idx = enumerate_runs(window_counts)
        boundaries = np.append(
            words.offsets[text_idx] + window_idx * self.window_words, words.offsets[-1]
        )
        # Pad each word with its own space on both sides to match the dictionary format.
        padded = pc.binary_join_element_wise(
            b"", words.joined(boundaries, b"  "), _PADDING, b" "
        )
        windows = padded.to_numpy(zero_copy_only=False)
        gains = _lengths(self.ordinary, windows) - _lengths(self.toxic, windows)
        hits = [
            np.bincount(text_idx[gains >= threshold], minlength=len(texts))
            for threshold in GAIN_THRESHOLDS
        ]
        densities = _DENSITY_SCALE * np.sqrt(hits / (window_counts + _PRIOR_WINDOWS))
        features = np.vstack([densities, np.log1p(hits)]).T
        return pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1])


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and the logistic regression weights that map their features to a probability."""

    dictionaries: ToxicityDictionaries
    weights: tuple[float, ...]
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Score a text from 0 to 1 over all its windows. Null or wordless text has all-zero features."""
        features = self.dictionaries.evidence(normalize_text(text))
        terms = zip_with(
            features, lit(list(self.weights)), lambda value, weight: value * weight
        )
        logit = aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
        return 1 / (1 + exp(-logit))

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if ``score >= threshold``), based only on ``text``.

        Existing columns with these names are overwritten; all others are preserved. Duplicate rows
        get the same score.
        """
        scored_df = with_struct_fields(docs, struct(self.score().alias("score")))
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.filter(self.score() < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single JSON file, with the dictionaries hex-encoded."""
        toxic, non_toxic, window_words = astuple(self.dictionaries)
        dictionaries = [toxic.hex(), non_toxic.hex(), window_words]
        FileSystemClient(spark).write_json(
            path, vars(self) | {"dictionaries": dictionaries}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        payload = FileSystemClient(spark).read_json(path)
        *contents, window_words = payload["dictionaries"]
        dictionaries = ToxicityDictionaries(*map(bytes.fromhex, contents), window_words)
        return cls(dictionaries, tuple(payload["weights"]), payload["intercept"])


def _lengths(dictionary: bytes, windows: np.ndarray) -> np.ndarray:
    return np.fromiter(
        map(len, map(_compressor(dictionary).compress, windows)), np.int64
    )


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Pad both ends, since zstandard skips a dictionary's first and last few bytes when matching.
    padded = b"\n" * 8 + content + b"\n" * 16
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMETERS)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
