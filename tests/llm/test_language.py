"""Tests of language identification on synthetic languages and held-out documents."""

import random

import numpy as np
import pytest

from terranest.llm import queries
from terranest.llm.language import LanguageModel, filter_by_language, select_mixtures
from tests.llm.support import EDGE_CASE_TEXTS, read_column, corpus, random_text

SYLLABLES = {
    "aa": "ka lo mi ne ru",
    "bb": "sch ei tz ung ne",
    "cc": "ца жи до ры",
    "dd": "eau qué oi lo",
}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(1)
    languages = [*SYLLABLES] * 10
    texts = [random_text(rng, 100, SYLLABLES[language]) for language in languages]
    return LanguageModel.fit(
        corpus(spark, [*texts, None, "zzz", "123"], lang=[*languages, "aa", None, "ee"])
    )


def identify(spark, model: LanguageModel, texts: list) -> list:
    return [
        prediction
        for _, prediction in sorted(
            corpus(spark, texts).select("doc_id", model.identify("text")).collect()
        )
    ]


def test_recovers_mixture_languages_and_proportions(spark, model):
    rng = random.Random(2)
    mixtures = [
        {"aa": 1.0},
        {"bb": 0.7, "aa": 0.3},
        {"cc": 0.5, "dd": 0.3, "bb": 0.2},
        {"dd": 0.95, "cc": 0.05},
    ]
    texts = [
        " ".join(
            random_text(rng, int(600 * s), SYLLABLES[name])
            for name, s in shares.items()
        )
        for shares in mixtures
    ]
    assert model.languages == tuple(SYLLABLES)
    for shares, prediction in zip(mixtures, identify(spark, model, texts)):
        assert prediction.mixture == pytest.approx(shares, abs=0.02)
        assert (prediction.lang, prediction.score) == (
            next(iter(shares)),
            pytest.approx(max(shares.values()), abs=0.02),
        )


def test_single_foreign_word_is_ignored_and_ambiguous_word_has_low_confidence(
    spark, model
):
    with_foreign_word, ambiguous = identify(
        spark,
        model,
        [random_text(random.Random(3), 50, SYLLABLES["aa"]) + " цажи", "ne"],
    )
    assert with_foreign_word.mixture == {"aa": 1.0}
    assert ambiguous.lang in ("aa", "bb") and 0.4 < ambiguous.score < 0.8


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(4)
    text = f"{random_text(rng, 150_000, SYLLABLES['aa'])} {random_text(rng, 250_000, SYLLABLES['bb'])}"
    assert identify(spark, model, [text])[0].mixture == pytest.approx(
        {"aa": 0.375, "bb": 0.625}, abs=0.01
    )


def test_mixture_shares_match_grid_search():
    rng = np.random.default_rng(1)
    likelihoods = np.where(np.arange(300) < [[100], [0]], 1, 0.01).astype(np.float32)
    likelihoods[1] = 1.01 - likelihoods[0]
    likelihoods *= rng.uniform(0.2, 1, likelihoods.shape)
    best_share = max(
        np.linspace(0, 1, 1001),
        key=lambda share: np.log([share, 1 - share] @ likelihoods).sum(),
    )
    assert select_mixtures(likelihoods, np.array([300]), 10)[0][0, 0] == pytest.approx(
        best_share, abs=0.003
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    predictions = identify(spark, model, EDGE_CASE_TEXTS * 2)
    assert predictions[: len(EDGE_CASE_TEXTS)] == predictions[len(EDGE_CASE_TEXTS) :]
    for text, (language, score, mixture) in zip(EDGE_CASE_TEXTS, predictions):
        if any(map(str.isalpha, text or "")):
            assert (
                language in SYLLABLES
                and 0 <= score <= 1
                and sum(mixture.values()) == pytest.approx(1)
            )
        else:
            assert (language, score, mixture) == ("und", 0, {})
    documents = corpus(spark, [None, "42", "kalo mine ruka", "\u0301"])
    assert [
        prediction.lang
        for prediction in identify(spark, model, ["\u0301 \u0301", "цажи", "kalo"])
    ] == ["und", "cc", "aa"]
    assert (
        filter_by_language(documents, model).collect()
        == documents.filter("doc_id = 2").collect()
    )


def test_unknown_language_scores_low_and_gets_undetermined_share(spark, model):
    greek = random_text(random.Random(5), 60, "κα λη με ρα")
    greek_only, mixed = identify(
        spark,
        model,
        [greek, f"{greek} {random_text(random.Random(6), 40, SYLLABLES['aa'])}"],
    )
    assert greek_only.lang in SYLLABLES and (greek_only.score, greek_only.mixture) == (
        0,
        {"und": 1},
    )
    assert mixed.lang == "aa" and mixed.mixture == pytest.approx(
        {"aa": 0.4, "und": 0.6}, abs=0.02
    )


def test_filter_keeps_texts_whose_selected_languages_together_reach_min_share(
    spark, model
):
    rng = random.Random(7)
    aa, bb, cc, greek = (
        random_text(rng, 100, syllables)
        for syllables in (*[*SYLLABLES.values()][:3], "κα λη με ρα")
    )
    documents = corpus(
        spark, [f"{aa} {bb} {cc}", f"{aa} {greek} {greek}", greek, cc, None]
    )

    def get_retained_ids(**kwargs) -> list[int]:
        return sorted(
            row.doc_id
            for row in filter_by_language(documents, model, **kwargs).collect()
        )

    assert get_retained_ids() == get_retained_ids(min_share=1) == [0, 3]
    assert get_retained_ids(languages=["aa", "bb"]) == [0] and get_retained_ids(
        languages=["cc"]
    ) == [3]
    with pytest.raises(ValueError):
        get_retained_ids(languages=["zz"])


def test_model_without_languages_keeps_texts_with_letters(spark):
    documents = corpus(spark, ["text", "42"], lang=[None, None])
    model = LanguageModel.fit(documents)
    assert identify(spark, model, ["text"])[0].lang == "und"
    assert [row.text for row in filter_by_language(documents, model).collect()] == [
        "text"
    ]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(
        zip(
            *(read_column(sample_dir, "documents", name) for name in ("doc_id", "lang"))
        )
    )
    rows = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in rows
        if row.held_out and row.lang_pred != "und"
    ]
    assert (
        len(rows) == len(labels)
        and len(is_correct) > 150
        and np.mean(is_correct) > 0.97
    )
