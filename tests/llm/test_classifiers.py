"""Tests for the classifiers on held-out texts. All languages, toxic terms and low-quality texts are synthetic."""

import math
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm import language, quality, toxicity
from fleetgauge.llm.training import sample_labelled_documents
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import generate_words, table, with_clashing_columns

LABELLED_SCHEMA = "doc_id long, text string, label int"
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "12 ... 34"),
    (4, "ab"),
    (4, "ab"),
    (None, "ab"),
]
# The first two languages share an alphabet, so only letter order distinguishes them.
SYLLABLES = {
    "xa": ["ta", "ko", "mi", "su"],
    "xb": ["ti", "ku", "mo", "sa"],
    "xc": ["да", "но", "ли", "ту"],
}


def generate_language_text(rng: Random, lang: str, num_words: int) -> str:
    """Generate random text in one of the synthetic languages."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def test_sampling_respects_size_limits_and_keeps_minority_class(spark):
    rows = [(n, f"text {n:04}", int(n < 5)) for n in range(200)]
    rows += [(n, "text 0000", 1) for n in range(200, 300)] + [
        (300, "x" * 999, 1),
        (301, None, 1),
        (302, "y", None),
    ]
    documents = table(spark, rows * 2, LABELLED_SCHEMA)
    sample = sample_labelled_documents(
        documents, documents, max_rows=50, max_bytes=9 * 20
    ).collect()
    assert sorted(row.label for row in sample) == [0] * 15 + [1] * 5
    assert sum(row.weight for row in sample if row.label) == pytest.approx(20 * 6 / 201)


@pytest.fixture(scope="module")
def languages(spark) -> language.LanguageModel:
    """A language identification model trained on the three languages, one of which is underrepresented."""
    rng = Random(1)
    rows = [
        (n, generate_language_text(rng, lang, 30), lang)
        for n, lang in enumerate(["xa"] * 90 + ["xb"] * 10 + ["xc"] * 20)
    ]
    rows += [(200, None, "xd"), (201, "...", "xd"), (202, "unlabelled", None)]
    documents = with_clashing_columns(
        table(spark, rows, "doc_id long, text string, lang string")
    )
    return language.fit_language_model(documents, steps=200)


def test_identifies_language_from_full_text(languages):
    rng = Random(2)
    texts = [
        generate_language_text(rng, lang, 4) for lang in SYLLABLES for _ in range(30)
    ]
    texts.append(
        f"{generate_language_text(rng, 'xa', 30_000)} {generate_language_text(rng, 'xb', 90_000)}"
    )
    predicted, scores = languages.predict(pa.array(texts))
    assert predicted.to_pylist() == [lang for lang in SYLLABLES for _ in range(30)] + [
        "xb"
    ]
    assert all(0.5 < score <= 1 for score in scores.to_pylist())


def test_language_is_undetermined_for_texts_without_letters(spark, languages):
    predictions = language.identify_languages(
        with_clashing_columns(table(spark, EDGE_CASE_ROWS)), languages
    )
    assert collect_sorted_rows(
        predictions.where("lang_pred = 'und'"), "doc_id", "score", "row"
    ) == [(n, 0.0, "row") for n in (1, 2, 3)]
    assert predictions.count() == len(EDGE_CASE_ROWS)


def test_language_scores_match_reference_and_ties_resolve_to_first_language(languages):
    def compute_log_probs(window: bytes) -> np.ndarray:
        window, pooled = window.ljust(64, b"\xff"), []
        for kernel in languages.kernels:
            positions = range(65 - len(kernel))
            activations = [
                sum(tap[window[start + offset]] for offset, tap in enumerate(kernel))
                for start in positions
            ]
            pooled += [max(0, *channel) for channel in zip(*activations)]
        exp_logits = np.exp(
            np.array(pooled, float) @ weak_model.weights + weak_model.biases
        )
        return np.log(exp_logits / exp_logits.sum() + 1e-4)

    weak_model = replace(languages, weights=languages.weights / 100)
    rng = Random(7)
    texts = [
        "t",
        *(
            f"{generate_language_text(rng, 'xc', num_words)} {generate_language_text(rng, 'xb', 20)}"
            for num_words in (1, 9, 30)
        ),
    ]
    for text, predicted, score in zip(texts, *weak_model.predict(pa.array(texts))):
        data = f"{text}\n".encode()
        posterior = np.exp(
            weak_model.log_priors
            + sum(
                compute_log_probs(data[start : start + 64])
                for start in range(0, len(data), 60)
            )
        )
        assert predicted.as_py() == weak_model.languages[posterior.argmax()]
        assert score.as_py() == pytest.approx(
            posterior.max() / posterior.sum(), rel=1e-4
        )
    uniform_model = replace(
        languages,
        weights=0 * languages.weights,
        biases=np.zeros(3),
        log_priors=np.zeros(3),
    )
    assert uniform_model.predict(pa.array(["да"]))[0].to_pylist() == ["xa"]


def test_language_model_gradients_match_finite_differences(languages):
    rng = np.random.default_rng(1)
    kernels = [rng.normal(size=kernel.shape) for kernel in languages.kernels]
    model = replace(
        languages,
        kernels=kernels,
        weights=0.05 * rng.normal(size=languages.weights.shape),
    )
    windows = rng.integers(256, size=(language.WINDOW_BYTES, 5))
    labels = rng.integers(3, size=5)

    def compute_loss() -> float:
        return -np.log(
            model.forward(model.responses(windows))[1][np.arange(5), labels]
        ).mean()

    for parameter, gradient in zip(
        [*model.kernels, model.weights], model.gradients(windows, labels)
    ):
        step = 1e-7 * rng.normal(size=parameter.shape)
        base_loss = compute_loss()
        parameter += step
        assert compute_loss() - base_loss == pytest.approx(
            (step * gradient).sum(), rel=1e-3
        )


def generate_toxicity_text(rng: Random, is_toxic: bool) -> str:
    """Generate text that, if toxic, contains a toxic unigram, bigram or skip-gram. Reversed pairs are non-toxic."""
    toxic_phrases = ["Grumbox!", "utter wibble", f"go {rng.randrange(10**6)} yourself"]
    phrase = rng.choice(
        toxic_phrases if is_toxic else ["wibble utter", "yourself go", "", "", "", ""]
    )
    return " ".join(
        [
            *generate_words(rng, rng.randrange(30)),
            phrase,
            *generate_words(rng, rng.randrange(30)),
        ]
    )


def test_sparse_model_detects_toxic_phrases_at_any_position(spark):
    rng = Random(3)
    train_df = table(
        spark,
        (
            (n, generate_toxicity_text(rng, n % 4 == 0), int(n % 4 == 0))
            for n in range(600)
        ),
        LABELLED_SCHEMA,
    )
    model = toxicity.fit_toxicity_model(train_df, train_df)
    assert 3 <= len(model.features) < 20
    long_text = " ".join(generate_words(rng, 150_000))
    held_out = [(n, generate_toxicity_text(rng, n % 2)) for n in range(10, 210)] + [
        (210, long_text),
        (211, f"{long_text} “GRUMBOX”"),
    ]
    scored = toxicity.score_toxicity(
        with_clashing_columns(table(spark, EDGE_CASE_ROWS + held_out)), model
    ).collect()
    assert sorted(row.doc_id for row in scored if row.predicted) == list(
        range(11, 212, 2)
    )
    assert len(scored) == len(EDGE_CASE_ROWS + held_out)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )


def test_toxicity_model_learns_long_tail_of_rare_terms(spark):
    rng = Random(5)

    def generate_text(doc_id: int) -> str:
        words = generate_words(rng, 40)
        words.insert(
            rng.randrange(40), f"grumbox{doc_id // 2 % 300}" if doc_id % 2 else ""
        )
        return " ".join(words)

    train_df = table(
        spark, ((n, generate_text(n), n % 2) for n in range(3000)), LABELLED_SCHEMA
    )
    _, predicted = toxicity.fit_toxicity_model(train_df, train_df).predict(
        pa.array(map(generate_text, range(3000)))
    )
    assert predicted[1::2].mean() >= 0.95 and predicted[::2].mean() <= 0.02


def test_ftrl_follows_update_rule_and_zeroes_weights_below_l1_threshold():
    optimizer = toxicity.Ftrl(alpha=1, beta=1, l1=0.3, l2=0.5, dropout=0, max_epochs=1)
    weights = optimizer.fit([(np.arange(3), 1, 1.0)], np.array([2, 0.5, 1]), np.ones(3))
    assert weights == pytest.approx(
        [(1 - 0.3) / (1 + 1 + 0.5), 0, 0.5 / (1 + 0.5 + 0.5)]
    )


def test_ftrl_weights_match_reference_over_multiple_epochs():
    rng = Random(6)
    feature_values = [2.0, -1.0, 0.5, 3.0, 0.1, 1.0]
    examples = [
        ([*sorted(rng.sample(range(5), 2)), 5], rng.randrange(2), rng.random())
        for _ in range(60)
    ]
    z, grad_sq_sums = [0.0] * 6, [0.0] * 6

    def compute_weight(i: int) -> float:
        shrunk_z = max(abs(z[i]) - (0 if i == 5 else 1.5), 0)
        return -math.copysign(shrunk_z, z[i]) / (
            (1 + math.sqrt(grad_sq_sums[i])) / 0.5 + 0.1
        )

    for indices, label, sample_weight in examples * 3:
        error = (
            1
            / (
                1
                + math.exp(-sum(compute_weight(i) * feature_values[i] for i in indices))
            )
            - label
        )
        for i in indices:
            gradient = sample_weight * error * feature_values[i]
            z[i] += (
                gradient
                - compute_weight(i)
                * (
                    math.sqrt(grad_sq_sums[i] + gradient**2)
                    - math.sqrt(grad_sq_sums[i])
                )
                / 0.5
            )
            grad_sq_sums[i] += gradient**2
    optimizer = toxicity.Ftrl(alpha=0.5, l1=1.5, dropout=0, max_epochs=3)
    actual = optimizer.fit(
        [(np.array(indices), *rest) for indices, *rest in examples],
        np.array(feature_values),
        np.full(6, 99),
    )
    assert (
        actual == pytest.approx([compute_weight(i) for i in range(6)])
        and 0 < np.count_nonzero(actual) < 6
    )


def test_toxicity_threshold_is_inclusive():
    scores, predicted = toxicity.ToxicityModel(
        np.empty(0, np.uint64), np.empty(0), 0.0
    ).predict(pa.array(["a", None]))
    assert (scores.tolist(), predicted.tolist()) == ([0.5, 0.5], [1, 1])


def generate_graded_text(rng: Random, grade: int) -> str:
    """Generate text for a quality grade from 1 to 5. Higher grades contain fewer noisy words."""
    return " ".join(
        f"{word}###" if rng.random() < (5 - grade) / 5 else word
        for word in generate_words(rng, 150)
    )


def test_quality_model_learns_five_grades_with_ordered_thresholds(spark):
    rng = Random(4)
    train_df = table(
        spark,
        ((n, generate_graded_text(rng, n % 5 + 1), n % 5 + 1) for n in range(500)),
        LABELLED_SCHEMA,
    )
    model = quality.fit_quality_model(train_df, train_df)
    assert (
        model.grades.tolist() == [1, 2, 3, 4, 5]
        and (np.diff(model.thresholds) > 0).all()
    )
    held_out = [(n, generate_graded_text(rng, n % 5 + 1)) for n in range(10, 210)]
    mostly_noisy_text = " ".join(
        generate_graded_text(rng, 5 if n < 50 else 1) for n in range(1000)
    )
    documents = with_clashing_columns(
        table(spark, [*held_out, (0, mostly_noisy_text), *EDGE_CASE_ROWS])
    )
    graded = quality.grade_quality(documents, model, min_grade=4).collect()
    assert (
        np.mean([abs(row.expected_grade - row.doc_id % 5 - 1) for row in graded[:200]])
        < 0.25
    )
    assert (
        np.mean([row.selected == (row.doc_id % 5 >= 3) for row in graded[:200]]) > 0.93
    )
    assert (
        graded[200].expected_grade < 2.5
        and graded[201].expected_grade == graded[202].expected_grade
    )
    assert len(graded) == 207 and all(0 <= row.tail_probability <= 1 for row in graded)


def test_grades_match_reference_and_selection_threshold_is_inclusive(spark):
    rng = Random(8)
    weights = np.random.default_rng(8).normal(size=1 << quality.HASH_BITS) / 4
    model = quality.QualityModel(
        np.array([1.0, 2.0, 5.0]), np.array([0.0, 1.0]), weights
    )
    texts = ["", *(generate_graded_text(rng, grade) for grade in range(1, 6))]
    graded = quality.grade_quality(
        table(spark, enumerate(texts)), model, min_grade=2
    ).collect()
    for row in graded:
        _, indices, values = quality._extract_features(pa.array([row.text]))
        latent_score = sum(weights[i] * value for i, value in zip(indices, values))
        p_at_least_2, p_at_least_5 = (
            1 / (1 + math.exp(threshold - latent_score)) for threshold in (0, 1)
        )
        expected = (
            (1 - p_at_least_2) + 2 * (p_at_least_2 - p_at_least_5) + 5 * p_at_least_5
        )
        assert (row.expected_grade, row.tail_probability) == pytest.approx(
            (expected, p_at_least_2)
        )
    assert (graded[0].tail_probability, graded[0].selected) == (0.5, True)


def test_ordinal_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    sparse_features = (
        rng.integers(30, size=90),
        rng.integers(6, size=90),
        rng.normal(size=90),
    )
    loss_args = 3, sparse_features, rng.integers(4, size=30), rng.random(30), 0.1
    params = rng.normal(size=9)
    step = 1e-7 * rng.normal(size=9)
    base_loss, gradient = quality.ordinal_loss(params, *loss_args)
    assert quality.ordinal_loss(params + step, *loss_args)[
        0
    ] - base_loss == pytest.approx(step @ gradient, rel=1e-4)


@pytest.mark.parametrize(
    "rows", [[], [(1, "only text", 1)]], ids=["nothing", "one text"]
)
def test_models_predict_after_training_on_zero_or_one_row(spark, rows):
    train_df = table(spark, rows, LABELLED_SCHEMA).selectExpr("*", "'xa' AS lang")
    language_model = language.fit_language_model(train_df)
    toxicity_model = toxicity.fit_toxicity_model(train_df, train_df)
    quality_model = quality.fit_quality_model(train_df, train_df)
    for documents in (table(spark, [(1, "some words")]), table(spark, [])):
        scored = toxicity.score_toxicity(
            language.identify_languages(documents, language_model), toxicity_model
        )
        scored = quality.grade_quality(scored, quality_model, min_grade=1)
        expected = ("xa", 1, 1.0, True) if rows else ("und", 0, 0.0, False)
        assert (
            collect_sorted_rows(
                scored, "lang_pred", "predicted", "expected_grade", "selected"
            )
            == [expected] * documents.count()
        )
