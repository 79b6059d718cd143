"""Classify the change log's free-text reasons into categories.

Two descriptions of a takeover may have no words in common, so clustering alone cannot group them,
and the log is unlabelled. A few keywords per category therefore label the unambiguous cases, and a
naive Bayes model trained on those classifies reasons that match no category or several. Within each
category, including the fallback, reasons are then grouped by their most frequent word, which helps
identify new categories.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    length,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)

from gapwright.functions.constants import collection_literal
from gapwright.functions.dates import parse_long_date
from gapwright.functions.text import blank_to_null, normal_ticker, strip_whitespace
from gapwright.operators.skew import disable_broadcast, salted_join
from gapwright.sources.scratch import materialize

# Space-separated keywords that identify each reason category.
KEYWORDS_BY_KIND = {
    "takeover": "acquired acquisition bought buyout private purchased takeover",
    "merger": "combined joined merged merger",
    "spin_off": "separated spin spinoff split spun",
    "size_review": "capitalisation capitalization floor rebalance review size",
    "insolvency": "bankrupt bankruptcy court insolvency liquidation receivership",
    "ticker_change": "renamed symbol ticker trades",
    "index_widening": "broadened enlarged expanded widened",
}
UNSTATED, OTHER = "unstated", "other"

_TICKER_COLUMNS = ["added_ticker", "removed_ticker"]
_SECURITY_COLUMNS = ["added_security", "removed_security"]
_HASH_SLOTS = 1 << 16
# Minimum confidence and in-vocabulary word ratio required to accept a prediction.
_MIN_CONFIDENCE = 0.6
_MIN_KNOWN_WORD_RATIO = 0.5


def classify_reasons(
    raw_changes: DataFrame, keywords_by_kind: Mapping[str, str] = KEYWORDS_BY_KIND
) -> DataFrame:
    """Assign a ``kind`` and a ``theme`` to each change log row.

    ``basis`` records whether the kind came from a keyword match (``cue``) or the ``model``. Dates
    and tickers are cleaned so that the result can be joined to the turnover and gap reports.
    """
    words, label = col("words"), col("label")
    keyword_labels = (
        when(arrays_overlap(words, split(lit(keywords), " ")), index)
        for index, keywords in enumerate(keywords_by_kind.values())
    )
    reasons = materialize(
        raw_changes.select(
            "id",
            parse_long_date("effective_date").alias("effective_date"),
            *(
                blank_to_null(normal_ticker(col(name))).alias(name)
                for name in _TICKER_COLUMNS
            ),
            _tokenize_reason().alias("words"),
        )
        .withColumn("label", array_compact(array(*keyword_labels)))
        .withColumn("label", when(size(label) == 1, get(label, 0)))
        .join(_find_company_name_words(raw_changes), "id", "left")
        .withColumn("words", coalesce(array_except(words, "names"), words))
    )
    kind_index = coalesce(label, "guess")
    fallback = when(size(words) == 0, UNSTATED).otherwise(OTHER)
    classified = _with_prediction(reasons).select(
        "id",
        "effective_date",
        *_TICKER_COLUMNS,
        coalesce(get(lit(list(keywords_by_kind)), kind_index), fallback).alias("kind"),
        when(label.isNotNull(), "cue")
        .when(kind_index.isNotNull(), "model")
        .alias("basis"),
        when(kind_index == col("guess"), col("confidence")).alias("confidence"),
        words,
    )
    return _with_theme(materialize(classified))


def _tokenize_reason() -> Column:
    """Split a reason into distinct lowercase words, excluding the row's securities and tickers."""
    text = coalesce("reason", lit(""))
    for column in (*_SECURITY_COLUMNS, *_TICKER_COLUMNS):
        escaped_name = regexp_replace(
            blank_to_null(strip_whitespace(column)), r"\p{Punct}", r"\\$0"
        )
        regex_flags = "" if column in _TICKER_COLUMNS else "(?iu)"
        whole_word_pattern = concat(
            lit(rf"{regex_flags}(?<!\p{{L}})"), escaped_name, lit(r"(?!\p{L})")
        )
        text = regexp_replace(text, coalesce(whole_word_pattern, lit("^")), " ")
    return _extract_distinct_words(text)


def _extract_distinct_words(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}{2,}"), 0))


def _find_company_name_words(raw_changes: DataFrame) -> DataFrame:
    """Find the capitalized words in each reason that also appear in a company name in the log.

    These words refer to an acquirer or a parent company. They still count for keyword matching,
    but would mislead the model.
    """

    def explode_words(text: Column) -> Column:
        return explode(_extract_distinct_words(text)).alias("word")

    company_words = raw_changes.select(
        explode_words(concat_ws(" ", *_SECURITY_COLUMNS))
    )
    capitalized = regexp_extract_all("reason", lit(r"(?<!\p{L})\p{Lu}\p{L}+"), 0)
    tokens = raw_changes.select("id", explode_words(array_join(capitalized, " ")))
    matches = salted_join(
        tokens, disable_broadcast(company_words.distinct()), ["word"], "inner", "id"
    )
    return matches.groupBy("id").agg(collect_list("word").alias("names"))


def _with_prediction(reasons: DataFrame) -> DataFrame:
    """Add the predicted label as ``guess`` (null if the model abstains) and its ``confidence``."""
    training = materialize(
        reasons.filter(col("label").isNotNull())
        .groupBy("words", "label")
        .agg(count("*").alias("weight"))
    )
    labels = training.agg(sort_array(collect_set("label"))).first()[0]
    if not labels:
        return reasons.withColumns(
            {"guess": lit(None).cast("int"), "confidence": lit(None).cast("double")}
        )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_HASH_SLOTS
    )
    # Smoothing applies to every hash bucket, so scale it as if it applied only to occupied ones.
    vocabulary = materialize(training.select(explode("words").alias("word")).distinct())
    smoothing = 0.1 * min(1.0, vocabulary.count() / _HASH_SLOTS)
    model = NaiveBayes(smoothing=smoothing, weightCol="weight").fit(
        hashing_tf.transform(training)
    )
    tokens = reasons.select("id", explode("words").alias("word"))
    known_tokens = salted_join(
        tokens, disable_broadcast(vocabulary), ["word"], "inner", spread_by="id"
    )
    is_confident = (col("confidence") >= _MIN_CONFIDENCE) & (
        try_divide("known", size("words")) >= _MIN_KNOWN_WORD_RATIO
    )
    with_known_counts = reasons.join(
        known_tokens.groupBy("id").agg(count("*").alias("known")), "id", "left"
    )
    return (
        model.transform(hashing_tf.transform(with_known_counts))
        .withColumn("confidence", array_max(vector_to_array("probability")))
        .withColumn(
            "guess", when(is_confident, get(lit(labels), col("prediction").cast("int")))
        )
    )


def _with_theme(classified: DataFrame) -> DataFrame:
    """Replace ``words`` with ``theme``, the row's non-stop word most frequent within its kind."""
    stop_words = collection_literal(
        StopWordsRemover.loadDefaultStopWords("english"), "array<string>"
    )
    tokens = classified.select(
        "id", "kind", explode(array_except("words", stop_words)).alias("word")
    )
    word_counts = disable_broadcast(tokens.groupBy("kind", "word").count())
    themes = (
        salted_join(tokens, word_counts, ["kind", "word"], "inner", spread_by="id")
        .groupBy("id")
        .agg(max_by("word", struct("count", length("word"), "word")).alias("theme"))
    )
    return classified.drop("words").join(themes, "id", "left")
