"""Recurring themes in churn feedback, extracted without the reason codes, and the lost MRR attributed to each.

Each event's feedback is encoded as a TF-IDF vector of its content words, and the events are clustered with k-means.
A theme is labelled with its highest-weighted words. Vectors and centroids are stored in tables with one row per
term, so the vocabulary size is not capped.
"""

import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    first,
    isnull,
    least,
    lit,
    log1p,
    lower,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    split,
    sqrt,
    struct,
    translate,
    when,
)

from tallyfall.functions.dates import trunc_to_month
from tallyfall.functions.joins import lookup_join
from tallyfall.functions.numbers import MONEY_TYPE, coalesce_zero
from tallyfall.learning.feedback import SPACED_WORD_PATTERN, filter_events_with_feedback
from tallyfall.operators.revenue import ACCOUNT_MONTH_KEY
from tallyfall.sources.scratch import materialize

NO_THEME = "(no recurring theme)"

# In unspaced scripts, a run of ideographs or katakana is one token. Hiragana is skipped as it is mostly inflection.
_CONTENT_WORD_PATTERN = rf"\p{{IsHan}}{{2,}}+|[\p{{IsKatakana}}ー]{{2,}}+|\p{{IsThai}}++|{SPACED_WORD_PATTERN}"

# Captures the first sentence, excluding a one- or two-word introduction that ends in a comma or colon.
_FIRST_SENTENCE_PATTERN = (
    r"^\s*+(?:\p{L}++(?: \p{L}++)?[,:](?= \S++ \S++ \S))?([^.!?。！？\r\n]*+)"
)

# English suffixes removed by stemming, so that "price", "prices" and "pricing" map to one term.
_SUFFIX_PATTERN = "(?<=[a-z]{3})(?:ing|ed|es|e|(?<!s)s)$"

_STOP_WORD_LANGUAGES = ("english", "french", "german", "spanish")

# English stop words missing from Spark's default list, plus common placeholder responses.
_FILLER_WORDS = (
    "also always anyway could even ever every far fyi get got honestly kept many may much never one please quite "
    "really simply sorry still thanks us way went without comment n/a none nothing null"
)

_EVENTS_PER_SQUARED_THEME = 5
_KMEANS_ITERATIONS = 3
_LABEL_WORDS = 3


def feedback_themes(
    churn_events: DataFrame, movements: DataFrame, max_themes: int = 24
) -> DataFrame:
    """Return one row per theme with its event and account counts, lost MRR and most frequent reason code.

    The number of themes grows with the square root of the event count, from two to ``max_themes``. An account's loss
    in a month is split equally across its events with feedback. Events that share no term with any other
    event are grouped under ``NO_THEME``, so ``lost_mrr`` sums to the total loss.
    """
    events = materialize(_join_lost_mrr(churn_events, movements), "feedback")
    num_events = events.count()
    vectors = materialize(_compute_term_weights(events, num_events), "feedback-terms")
    assignments = _init_clusters(
        vectors,
        min(
            max_themes, max(2, round(math.sqrt(num_events / _EVENTS_PER_SQUARED_THEME)))
        ),
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _reassign_clusters(vectors, assignments)
    labelled = assignments.join(broadcast(_labels(vectors, assignments)), "theme_no")
    return _summarise_themes(
        events.join(labelled, "churn_event_id", "left").fillna(NO_THEME, ["theme"])
    )


def _compute_term_weights(events: DataFrame, num_events: int) -> DataFrame:
    """Return each event's L2-normalised weights for terms found in multiple events, with an unstemmed ``word`` each.

    A term's inverse document frequency is scaled by how often it appears in a first sentence. This down-weights
    greetings, sign-offs and footers.
    """
    stop_word_lists = map(StopWordsRemover.loadDefaultStopWords, _STOP_WORD_LANGUAGES)
    stop_words = " ".join(sorted(set(_FILLER_WORDS.split()).union(*stop_word_lists)))

    def extract_words(text: Column) -> Column:
        return array_distinct(
            regexp_extract_all(
                lower(translate(text, "’", "'")), lit(_CONTENT_WORD_PATTERN), 0
            )
        )

    text = col("feedback_text")
    word_arrays = array(
        extract_words(regexp_extract(text, _FIRST_SENTENCE_PATTERN, 1)),
        extract_words(text),
    )
    words = events.select("churn_event_id", posexplode(word_arrays)).withColumn(
        "word", explode("col")
    )
    is_content = col("word").rlike(r"\p{L}{2}") & ~array_contains(
        split(lit(stop_words), " "), col("word")
    )
    event_terms = materialize(
        words.filter(is_content)
        .groupBy(
            "churn_event_id", regexp_replace("word", _SUFFIX_PATTERN, "").alias("term")
        )
        .agg(F.min("word").alias("word"), bool_or(col("pos") == 0).alias("opens")),
        "feedback-words",
    )
    term_counts = event_terms.groupBy("term").agg(
        count("*").alias("events"), count_if("opens").alias("openings")
    )
    weight = (
        log1p(num_events / col("events")) * (col("openings") + 1) / (col("events") + 1)
    )
    l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("churn_event_id")))
    shared_terms = lookup_join(
        event_terms,
        term_counts.filter("events > 1"),
        ["term"],
        "inner",
        spread_by="churn_event_id",
    )
    return shared_terms.select(
        "churn_event_id", "term", "word", "openings", (weight / l2_norm).alias("weight")
    )


def _init_clusters(vectors: DataFrame, num_themes: int) -> DataFrame:
    """Seed ``theme_no`` from each event's top term by first-sentence count. Less common top terms share theme 0."""
    top_terms = vectors.groupBy("churn_event_id").agg(
        F.max(struct("openings", "term"))["term"].alias("term")
    )
    most_common = (
        top_terms.groupBy("term")
        .count()
        .orderBy(desc("count"), "term")
        .take(num_themes - 1)
    )
    seed_terms = lit([row["term"] for row in most_common]).cast("array<string>")
    assignments = top_terms.select(
        "churn_event_id", array_position(seed_terms, col("term")).alias("theme_no")
    )
    return materialize(assignments, "theme-members")


def _reassign_clusters(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Run one k-means iteration, assigning each event to the theme with the nearest centroid."""
    cluster_sizes = dict(assignments.groupBy("theme_no").count().collect())
    if len(cluster_sizes) < 2:
        return assignments
    means = (
        (
            coalesce_zero(F.sum(when(col("theme_no") == theme, col("weight")))) / size
        ).alias(f"centre_{theme}")
        for theme, size in cluster_sizes.items()
    )
    centroids = materialize(
        vectors.join(assignments, "churn_event_id").groupBy("term").agg(*means),
        "theme-centres",
    )
    sq_norms = centroids.agg(
        *(expr(f"sum(centre_{theme} * centre_{theme})") for theme in cluster_sizes)
    ).head()
    # Round so that ties do not depend on Spark's floating-point summation order.
    distances = (
        expr(
            f"struct(round({sq_norm!r}D - 2 * sum(weight * centre_{theme}), 9) as distance, {theme} as theme_no)"
        )
        for theme, sq_norm in zip(cluster_sizes, sq_norms, strict=True)
    )
    by_event = lookup_join(
        vectors, centroids, ["term"], "inner", spread_by="churn_event_id"
    ).groupBy("churn_event_id")
    return materialize(
        by_event.agg(least(*distances)["theme_no"].alias("theme_no")), "theme-members"
    )


def _labels(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Label each theme with its top terms' most common spellings, omitting terms under a third of the top weight."""
    rank_window = Window.partitionBy("theme_no").orderBy(desc("weight"), "term")
    return (
        vectors.join(assignments, "churn_event_id")
        .groupBy("theme_no", "term", "word")
        .agg(F.sum("weight").alias("weight"), count("*").alias("uses"))
        .groupBy("theme_no", "term")
        .agg(
            F.round(F.sum("weight"), 6).alias("weight"),
            expr("min_by(word, struct(-uses, word)) as word"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= _LABEL_WORDS)
        .withColumn("share", col("weight") / first("weight").over(rank_window))
        .filter("share >= 1 / 3")
        .groupBy("theme_no")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(place, word))).word, ', ') as theme"
            )
        )
    )


def _join_lost_mrr(churn_events: DataFrame, movements: DataFrame) -> DataFrame:
    events = filter_events_with_feedback(churn_events).select(
        "churn_event_id",
        "account_id",
        trunc_to_month("churn_date").alias("report_month"),
        expr("nullif(lower(trim(reason_code)), '')").alias("reason"),
        "feedback_text",
    )
    losses = (
        events.groupBy(*ACCOUNT_MONTH_KEY)
        .agg(count_distinct("churn_event_id").alias("events"))
        .join(movements.filter("mrr_change < 0"), ACCOUNT_MONTH_KEY)
        .selectExpr(*ACCOUNT_MONTH_KEY, "-double(mrr_change) / events as loss")
    )
    return lookup_join(
        events.distinct(),
        losses,
        ACCOUNT_MONTH_KEY,
        spread_by="churn_event_id",
        probe=events,
    )


def _summarise_themes(labelled_events: DataFrame) -> DataFrame:
    totals = labelled_events.groupBy("theme").agg(
        count("*").alias("event_count"),
        count_distinct("account_id").alias("account_count"),
        coalesce_zero(F.sum("loss")).cast(MONEY_TYPE).alias("lost_mrr"),
        count_if(isnull("reason")).alias("uncoded_events"),
    )
    top_reasons = (
        labelled_events.filter("reason is not null")
        .groupBy("theme", "reason")
        .count()
        .groupBy("theme")
        .agg(
            min_by("reason", struct(-col("count"), "reason")).alias("top_reason_code"),
            (F.max("count") / F.sum("count")).alias("top_reason_share"),
        )
    )
    return totals.join(top_reasons, "theme", "left").orderBy(desc("lost_mrr"), "theme")
