"""Trains the two dictionaries on labelled texts and calibrates compression gains on a holdout set.

Toxic texts consist mostly of non-toxic words, so dictionaries of each class's most frequent strings
would differ by little more than noise. Content is therefore selected discriminatively. Toxic texts
supply the words that indicate toxicity. Non-toxic texts identify the benign substrings of those
words, which form the ``ordinary`` dictionary. The toxic dictionary includes these substrings too,
so a window's compression gain comes only from strings that non-toxic text lacks.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    length,
    lit,
    log,
    octet_length,
    pmod,
    split,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.functions.literals import create_local_df
from wakeline.llm.toxicity import (
    GAIN_THRESHOLDS,
    ToxicityDictionaries,
    ToxicityModel,
    normalize_text,
)
from wakeline.operators.balance import join_lookup
from wakeline.operators.ordering import top_n_per_key
from wakeline.sources.workspace import materialize

_MAX_WORD_BYTES = 32
_MIN_STEM_BYTES = 5
_MIN_MATCH_BYTES = 4
_MIN_LOG_LIKELIHOOD = 5.0
_VOTES_PER_TEXT = 3
_NUM_FOLDS = 4
_RIDGE_PENALTY = 0.3


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. Up to about ``sample_texts`` distinct texts per class are sampled by hash.

    A string indicates toxicity if it is over ``min_lift`` times as frequent in toxic texts as in
    non-toxic ones. The toxic dictionary contains the ``dictionary_words`` most frequent such words.
    """

    sample_texts: int = 20_000
    dictionary_words: int = 4_000
    min_lift: float = 12.0
    window_words: int = 6


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null ids, null labels and texts with no words are ignored. Texts are deduplicated, and an id or
    text with conflicting labels is treated as toxic. Without toxic examples, every text scores
    below 0.5.
    """
    sample_df = _sample_per_class(docs, labels, settings.sample_texts)
    is_holdout = pmod("text_no", lit(_NUM_FOLDS)) == 0
    fold_dictionaries = _train_dictionaries(sample_df.filter(~is_holdout), settings)
    holdout_df = sample_df.filter(is_holdout).select(
        "text_no",
        fold_dictionaries.evidence(col("words")).alias("evidence"),
        "toxic",
        "weight",
    )
    *weights, intercept = _calibrate(sorted(holdout_df.collect())).tolist()
    return ToxicityModel(
        _train_dictionaries(sample_df, settings), tuple(weights), intercept
    )


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, texts_per_class: int
) -> DataFrame:
    """Sample distinct ``words`` per class, with ``toxic`` and an inverse-probability ``weight``."""
    valid_labels_df = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic in (0, 1)"
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    counts = dict(doc_labels_df.groupBy("toxic").count().collect())
    pos_weight, neg_weight = (
        max(1.0, counts.get(label, 0) / texts_per_class) for label in (True, False)
    )
    weight = when(col("toxic"), pos_weight).otherwise(neg_weight)
    sampled_df = doc_labels_df.filter(
        pmod(xxhash64("doc_id"), lit(1 << 40)) * weight < (1 << 40)
    )
    texts_df = join_lookup(docs.select("doc_id", "text"), sampled_df, ["doc_id"])
    deduped_df = texts_df.groupBy(normalize_text("text").alias("words")).agg(
        F.max("toxic").alias("toxic")
    )
    weighted_df = deduped_df.withColumns(
        {"text_no": xxhash64("words"), "weight": weight}
    )
    return materialize(weighted_df).filter("words != ''")


def _train_dictionaries(
    sample_df: DataFrame, settings: ToxicitySettings
) -> ToxicityDictionaries:
    occurrences_df = (
        sample_df.select(
            "text_no", "toxic", explode(array_distinct(split("words", " ")))
        )
        .filter(octet_length("col") <= _MAX_WORD_BYTES)
        .selectExpr("text_no", "toxic", "cast(' ' || col || ' ' as binary) as word")
    )
    counts_df = occurrences_df.groupBy("word").agg(
        count_if("toxic").alias("in_toxic"),
        count_if(~col("toxic")).alias("in_ordinary"),
    )
    vocab_df = materialize(counts_df)
    n_toxic, n_non_toxic = (
        total or 1 for total in vocab_df.agg(*_class_count_aggregates()).first()
    )
    min_count_ratio = settings.min_lift * n_toxic / n_non_toxic
    indicates_toxicity = col("in_toxic") > min_count_ratio * col("in_ordinary")

    stemmed_df = _with_strongest_stem(
        vocab_df, indicates_toxicity, n_toxic / (n_toxic + n_non_toxic)
    )
    candidates_df = join_lookup(
        stemmed_df,
        _select_stems_by_vote(occurrences_df.filter("toxic"), stemmed_df),
        ["stem"],
    )
    top_words_df = candidates_df.orderBy(desc("in_toxic"), "word").limit(
        settings.dictionary_words
    )
    toxic_words = [bytes(row.word) for row in top_words_df.collect()]
    benign_content = b"\n".join(
        _find_benign_substrings(toxic_words, vocab_df, indicates_toxicity)
    )
    return ToxicityDictionaries(
        b"\n".join([*toxic_words, benign_content]),
        benign_content,
        settings.window_words,
    )


def _with_strongest_stem(
    vocab_df: DataFrame, indicates_toxicity: Column, prior: float
) -> DataFrame:
    """Return each toxic word with the ``stem`` that has the highest log-likelihood ``strength``.

    A stem is a prefix of a word or the whole word, which pools the counts of rare word forms.
    """
    prefix_length = expr(
        f"explode(sequence(least({_MIN_STEM_BYTES}, length(word)), length(word)))"
    )
    prefixes_df = vocab_df.withColumn("n", prefix_length).withColumn(
        "stem", expr("substr(word, 1, n)")
    )
    log_likelihood = sum(
        zeroifnull(
            col(count_col) * log(col(count_col) / expr("in_toxic + in_ordinary") / p)
        )
        for count_col, p in (("in_toxic", prior), ("in_ordinary", 1 - prior))
    )
    stems_df = (
        prefixes_df.groupBy("stem")
        .agg(*_class_count_aggregates())
        .filter(indicates_toxicity & (log_likelihood >= _MIN_LOG_LIKELIHOOD))
        .select("stem", log_likelihood.alias("strength"))
    )
    candidates_df = join_lookup(
        prefixes_df.filter(indicates_toxicity), stems_df, ["stem"]
    )
    best_stem = F.max(struct("strength", "stem")).alias("best")
    best_stems_df = candidates_df.groupBy("word", "in_toxic").agg(best_stem)
    return materialize(best_stems_df.select("word", "in_toxic", "best.*"))


def _select_stems_by_vote(
    toxic_occurrences_df: DataFrame, stemmed_df: DataFrame
) -> DataFrame:
    """Select stems ranked among the strongest in multiple toxic texts, to skip incidental words."""
    matches_df = join_lookup(toxic_occurrences_df, stemmed_df, ["word"]).select(
        "text_no", "stem", "strength"
    )
    sort_keys = [desc("strength"), "stem"]
    votes_df = top_n_per_key(
        matches_df.distinct(), ["text_no"], sort_keys, _VOTES_PER_TEXT, "place"
    )
    return votes_df.groupBy("stem").count().filter("count > 1").select("stem")


def _find_benign_substrings(
    words: list[bytes], vocab_df: DataFrame, indicates_toxicity: Column
) -> list[bytes]:
    """Return the maximal substrings of the toxic words that are common enough in non-toxic text."""
    words_df = create_local_df(
        vocab_df.sparkSession, [[word.hex()] for word in words], "word string"
    )
    # Safe to broadcast: bounded by the dictionary size.
    lookup_df = broadcast(
        _explode_substrings(words_df.select(unhex("word").alias("word"))).select("part")
    )
    counts_df = (
        _explode_substrings(vocab_df)
        .join(lookup_df, "part", "left_semi")
        .groupBy("part")
        .agg(*_class_count_aggregates())
    )
    substrings = {
        bytes(row.part) for row in counts_df.filter(~indicates_toxicity).collect()
    }
    return sorted(
        substrings - {s[1:] for s in substrings} - {s[:-1] for s in substrings}
    )


def _explode_substrings(words_df: DataFrame) -> DataFrame:
    """Explode each ``word`` into its substrings (``part``) long enough for zstandard to match."""
    eligible_df = words_df.filter(length("word") >= _MIN_MATCH_BYTES)
    lengths_df = eligible_df.selectExpr(
        "*", f"explode(sequence({_MIN_MATCH_BYTES}, length(word))) as n"
    )
    positions_df = lengths_df.selectExpr(
        "*", "explode(sequence(1, length(word) - n + 1)) as at"
    )
    return positions_df.withColumn("part", expr("substr(word, at, n)"))


def _class_count_aggregates() -> list[Column]:
    return [
        F.sum(count_col).alias(count_col) for count_col in ("in_toxic", "in_ordinary")
    ]


def _calibrate(examples: list) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method. Return the weights, then the intercept."""
    # Always include one non-toxic example with all-zero features.
    features = np.array(
        [[0.0] * 2 * len(GAIN_THRESHOLDS), *[row.evidence for row in examples]]
    )
    features = np.column_stack([features, np.ones(len(features))])
    labels = np.array([False, *[row.toxic for row in examples]])
    sample_weight = np.array([1.0, *[row.weight for row in examples]])
    sample_weight /= sample_weight.mean()
    coefficients = np.zeros(features.shape[1])
    ridge = _RIDGE_PENALTY * np.eye(features.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = (
            features.T @ (sample_weight * (probs - labels)) + ridge @ coefficients
        )
        hessian = (
            features.T * (sample_weight * probs * (1 - probs))
        ) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients
