import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    document,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import tuples
from tillroll.llm.byte_network import ByteNetwork
from tillroll.llm.language import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tillroll.llm.queries import document_languages, read_documents

LANGUAGES = ("de", "en", "ru")
LABELLED_DOCS = [
    document(seed, generate_prose(seed, 120, lang), lang)
    for seed in range(15)
    for lang in LANGUAGES
]
FAST_TRAINING_CONFIG = TrainingConfig(steps=120, examples_per_language=12)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(spark, LABELLED_DOCS), FAST_TRAINING_CONFIG
    )


def make_small_network():
    rng = np.random.default_rng(1)
    network = ByteNetwork(classes=3, widths=(1, 3), filters=2, dimensions=2, rng=rng)
    network.weights = {
        name: values.astype(np.float64) for name, values in network.weights.items()
    }
    return network, rng.integers(0, 257, (20, 9)), rng.integers(0, 3, 20)


def test_forward_pass_matches_reference():
    network, windows, _ = make_small_network()
    weights = network.weights
    for window, actual in zip(windows, network.probabilities(windows)):
        embedded = weights["embedding"][window]
        max_pooled = [
            max(
                embedded[start : start + width].ravel()
                @ weights["filters"][: 2 * width, i]
                for start in range(7)
            )
            for i, width in enumerate((1, 1, 3, 3))
        ]
        exp_logits = np.exp(np.maximum(max_pooled, 0) @ weights["output"])
        assert actual == pytest.approx(exp_logits / exp_logits.sum())


def test_gradients_match_finite_differences():
    network, windows, labels = make_small_network()

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[np.arange(len(labels)), labels]
        ).mean()

    for name, gradient in network.gradients(windows, labels).items():
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        initial_loss = compute_loss()
        network.weights[name][index] += 1e-7
        assert (compute_loss() - initial_loss) / 1e-7 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_classifies_unseen_texts_using_all_windows(model):
    texts = [generate_prose("new", 12, lang) for lang in LANGUAGES]
    mostly_russian = generate_prose(1, 400, "en") + " " + generate_prose(1, 700, "ru")
    probs = model.probabilities(pa.array([*texts, texts[0].upper(), mostly_russian]))
    assert [model.languages[class_id] for class_id in probs.argmax(axis=1)] == [
        *LANGUAGES,
        "de",
        "ru",
    ]
    assert probs[-1, 2] == pytest.approx(
        len(generate_prose(1, 700, "ru").encode()) / len(mostly_russian.encode()),
        abs=0.03,
    )


def test_handles_edge_cases(spark, model):
    input_rows = make_edge_case_documents(200_000) + make_documents(["12 + 34 = 46 ☃"])
    rows = identify_languages(make_documents_df(spark, input_rows), model).collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row["doc_id"]) for row in input_rows
    )
    undetermined = [row for row in rows if row.lang_pred == "und"]
    assert {row.doc_id for row in undetermined} == {0, 9001, 9002, 9003, None}
    assert all(
        row.score == 0 if row in undetermined else 1 / 3 <= row.score <= 1
        for row in rows
    )
    assert {
        row.lang_pred for row in rows if row.doc_id in (9006, 9007, 9008, 9009)
    } == {"en"}


def test_training_depends_only_on_distinct_labelled_texts(spark, model):
    noise = [
        document(1, None),
        document(2, "123", "xx"),
        document(3, generate_prose(3, 50), None),
    ]
    modified_docs = [
        row | {"doc_id": None, "source": "other"} for row in LABELLED_DOCS[::-1]
    ]
    retrained = train_language_model(
        make_documents_df(spark, noise + modified_docs + LABELLED_DOCS[:1] * 40),
        FAST_TRAINING_CONFIG,
    )
    assert retrained.languages == LANGUAGES
    assert all(
        np.array_equal(retrained.network.weights[name], values)
        for name, values in model.network.weights.items()
    )


def test_language_is_undetermined_without_training_examples(spark, folder_of):
    assert document_languages(spark, folder_of([])).isEmpty()
    result_df = document_languages(spark, folder_of([document(None, "some text")]))
    assert tuples(result_df) == {(None, False, "und", 0.0): 1}


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    held_out_df = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(read_documents(spark, sample_dir), "doc_id")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 150 and accuracy > 0.97
