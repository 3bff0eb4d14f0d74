"""Match noisy user-entered addresses to localities with a model trained on user-confirmed localities.

Words are normalised and spell-corrected, n-grams are matched to unit names, and the names are
combined into the patterns that exist in the release. Localities that share a pattern cannot be
distinguished by the text, so only the most likely one is kept and common names add no extra work.
A logistic regression then scores each pattern on its matching and conflicting fields.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terranest.addresses.patterns import (
    FORM_FIELDS,
    expand_optional_fields,
    match_mentioned_patterns,
    build_name_chains,
    get_distinct_field_names,
)
from terranest.addresses.validation import deduplicate_requests
from terranest.addresses.views import address_units
from terranest.functions.text import split_normalised_words
from terranest.models.classifier import split
from terranest.operators.edit_distance import find_closest_spellings
from terranest.operators.joins import skew_safe_join
from terranest.runtime.scratch import (
    materialise,
    materialise_with_aggregate,
    materialise_with_cleanup,
)

_MIN_CORRECTION_LENGTH = 4


def predict_localities(requests: DataFrame, units: DataFrame) -> DataFrame:
    """Return ``request_id``, ``split``, ``label``, ``predicted`` and ``confidence`` for each request with an address."""
    return materialise_with_cleanup(
        requests.sparkSession, lambda: _build_predictions(requests, units)
    )


def _build_predictions(requests: DataFrame, units: DataFrame) -> DataFrame:
    normalised_fields = {
        field: F.array_join(split_normalised_words(field), " ") for field in FORM_FIELDS
    }
    chains = materialise(
        build_name_chains(address_units(units)).withColumns(normalised_fields)
    )

    addresses = requests.filter("trim(locality) != '' OR trim(free_text) != ''")
    addresses = deduplicate_requests(
        addresses, *FORM_FIELDS, "free_text", "confirmed_locality_id"
    )
    valid_labels = chains.selectExpr(
        "locality_id AS confirmed_locality_id", "locality_id AS label"
    ).distinct()
    addresses = skew_safe_join(addresses, valid_labels, "confirmed_locality_id", "left")
    addresses = materialise(
        addresses.select("*", split("request_id", "label IS NOT NULL", "unlabelled"))
    )

    train = addresses.filter("split = 'train'").select("request_id", "label")
    candidates = materialise(
        _build_candidates(
            materialise(_find_name_mentions(addresses, chains)),
            _best_locality_per_pattern(chains, train),
        )
    )
    best_matches = (
        candidates.withColumn(
            "confidence", _fit_candidate_scorer(candidates.join(train, "request_id"))
        )
        .groupBy("request_id")
        .agg(
            F.expr(
                "min(struct(-confidence, locality_id AS predicted, confidence)) AS best"
            )
        )
        .select("request_id", "best.predicted", "best.confidence")
    )
    return addresses.select("request_id", "split", "label").join(
        best_matches, "request_id", "left"
    )


def _find_name_mentions(addresses: DataFrame, chains: DataFrame) -> DataFrame:
    """Return one row per request and mentioned unit ``name``, with its ``field`` and edit distance (``edits``)."""
    names = get_distinct_field_names(chains)
    texts = addresses.unpivot(
        "request_id", [*FORM_FIELDS, "free_text"], "source", "text"
    ).filter("trim(text) != ''")
    words = materialise(
        texts.select(
            "request_id",
            "source",
            F.posexplode(split_normalised_words("text")).alias("n", "typed"),
        )
    )
    ngrams = (
        skew_safe_join(words, _correct_spellings(words, names), "typed", "left")
        .groupBy("request_id", "source")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(n, coalesce(known, typed) AS word, edits, lengths))) AS words"
            )
        )
        .selectExpr("*", "inline(words)")
        .selectExpr(
            "request_id",
            "source",
            "explode(transform(lengths, k -> slice(words, n + 1, k))) AS run",
        )
        .selectExpr(
            "request_id",
            "source",
            "array_join(run.word, ' ') AS name",
            "array_max(run.edits) AS edits",
        )
    )
    return (
        skew_safe_join(ngrams, names, "name")
        .filter("source IN (field, 'free_text')")
        .groupBy("request_id", "field", "name")
        .agg(F.min("edits").alias("edits"))
    )


def _correct_spellings(words: DataFrame, names: DataFrame) -> DataFrame:
    """Map each ``typed`` word to a ``known`` word, with the word counts (``lengths``) of names starting with it."""
    vocabulary = materialise(
        names.selectExpr("split(name, ' ') AS words")
        .selectExpr("size(words) AS length", "posexplode(words) AS (n, known)")
        .groupBy("known")
        .agg(F.expr("collect_set(IF(n = 0, length, NULL)) AS lengths"))
    )
    exact_matches = vocabulary.selectExpr("known AS typed", "known", "0 AS edits")
    correctable = (
        words.select("typed")
        .filter(F.length("typed") >= _MIN_CORRECTION_LENGTH)
        .distinct()
    )
    unknown_words = correctable.join(exact_matches, "typed", "anti")
    corrected = find_closest_spellings(
        unknown_words, vocabulary.select("known"), 1
    ).select("typed", "known", "edit_distance")
    return materialise(exact_matches.union(corrected).join(vocabulary, "known"))


def _best_locality_per_pattern(chains: DataFrame, train: DataFrame) -> DataFrame:
    """Return the most likely locality for each name pattern, with an ambiguity score (``doubt``).

    If a pattern omits the locality, unnamed localities rank first because users cannot enter their name.
    """
    confirmations = train.groupBy(F.col("label").alias("locality_id")).count()
    weighted = chains.join(confirmations, "locality_id", "left").selectExpr(
        "locality_id",
        *FORM_FIELDS,
        "locality != '' AS is_named",
        "coalesce(count, 0) + 1 AS weight",
    )
    return materialise(
        expand_optional_fields(weighted, FORM_FIELDS)
        .groupBy(*FORM_FIELDS)
        .agg(
            F.expr("min(struct(is_named, -weight, locality_id, weight)) AS best"),
            F.sum("weight").alias("total"),
        )
        .selectExpr(
            *FORM_FIELDS,
            "best.locality_id",
            "best.is_named",
            "rint(log2(total / best.weight) * 2) AS doubt",
        )
    )


def _build_candidates(mentions: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return ``locality_id``, ``features`` and field coverage (``explained``) for each pattern a request mentions."""
    features = ["doubt", "int(NOT is_named)"]
    coverage_terms = []
    for depth, field in enumerate(FORM_FIELDS, 1):
        edits = f"array_min(filter(mentions, m -> m.field = '{field}' AND m.name = {field}).edits)"
        has_longer_match = f"exists(mentions, m -> m.field = '{field}' AND m.edits = 0 AND length(m.name) > length({field}))"
        features += [
            f"int({edits} <=> 0)",
            f"int({field} != '')",
            f"int({has_longer_match})",
        ]
        coverage_terms.append(f"IF({field} = '', 0, {0.5**depth}d)")
    mentions_by_request = mentions.groupBy("request_id").agg(
        F.expr("collect_list(struct(field, name, edits)) AS mentions")
    )
    return (
        match_mentioned_patterns(mentions, patterns)
        .withColumn("explained", F.expr(" + ".join(coverage_terms)))
        .filter("explained > 0")
        .join(mentions_by_request, "request_id", "left")
        .selectExpr(
            "request_id",
            "locality_id",
            "explained",
            f"array({', '.join(features)}) AS features",
        )
    )


def _fit_candidate_scorer(labelled: DataFrame) -> Column:
    """Fit a model and return a candidate's match probability. Features are discrete, so training uses their counts.

    Falls back to field coverage (``explained``) unless there are both positive and negative examples.
    """
    feature_counts = labelled.groupBy(
        "features", F.expr("int(locality_id = label) AS hit")
    ).count()
    examples, has_both_classes = materialise_with_aggregate(
        feature_counts.orderBy("features", "hit"), F.expr("min(hit) < max(hit)")
    )
    if not has_both_classes:
        return F.col("explained")
    estimator = LogisticRegression(
        labelCol="hit", weightCol="count", regParam=1e-3, maxIter=30
    )
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    weighted_sum = " + ".join(
        f"features[{i}] * {float(weight)!r}d"
        for i, weight in enumerate(model.coefficients)
    )
    return F.expr(
        f"rint(1e6 / (1 + exp(-({weighted_sum} + {model.intercept!r}d)))) / 1e6"
    )
