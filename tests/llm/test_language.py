import zlib

import numpy as np
import pytest

from matchledger.llm.kernels.string_kernel import Landmarks, Spectrum
from matchledger.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from matchledger.llm.queries import language_id
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_text,
    read_sample_rows,
    to_string_array,
    collect_sorted_tuples,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
LABELLED_DOCS = [
    (seed, generate_text(seed, 40, lang), lang)
    for seed in range(20)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "xx"),
        (None, "123 !", "yy"),
        (2, generate_text(99, 30), None),
    ]
    return fit_language_model(
        documents(spark, LABELLED_DOCS + invalid_rows, DOCUMENT_SCHEMA),
        texts_per_language=10,
    )


def test_kernel_equals_normalized_shared_ngram_count():
    def ngrams(text: str) -> set[str]:
        padded = f"   {text}   "
        return {padded[i : i + n] for i in range(len(padded) - 3) for n in range(1, 5)}

    texts = ["banana bandana", "cabana", "xyz"]
    expected = [
        [
            len(ngrams(a) & ngrams(b)) / (len(ngrams(a)) * len(ngrams(b))) ** 0.5
            for b in texts
        ]
        for a in texts
    ]
    actual = Landmarks(Spectrum(bits=20), texts).kernels(to_string_array(texts))
    np.testing.assert_allclose(actual, expected, rtol=1e-5)


def test_classifies_held_out_documents_accurately(spark, sample_folder):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_rows(sample_folder, "documents")
    }
    rows = language_id(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_training_ignores_ids_duplicates_and_invalid_rows(spark, model):
    reordered = [(None, text, lang) for _, text, lang in reversed(LABELLED_DOCS * 2)]
    refitted_model = fit_language_model(
        documents(spark, reordered, DOCUMENT_SCHEMA), texts_per_language=10
    )
    assert refitted_model.languages == model.languages == ["aa", "bb", "cc"]
    np.testing.assert_allclose(refitted_model.weights, model.weights, atol=1e-4)


def test_learns_languages_despite_long_shared_header(spark):
    # Synthetic boilerplate header.
    header = "home news contact " * 30
    labelled = [(seed, header + text, lang) for seed, text, lang in LABELLED_DOCS]
    fitted_model = fit_language_model(documents(spark, labelled, DOCUMENT_SCHEMA))
    docs = documents(
        spark, [(n, generate_text(70, 40, lang)) for n, lang in enumerate(SYLLABLES)]
    )
    confident_predictions = identify_languages(docs, fitted_model).where("score > 0.7")
    assert collect_sorted_tuples(confident_predictions, "doc_id", "lang_pred") == list(
        enumerate(SYLLABLES)
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    mixed_language_text = "tata " * 200_000 + generate_text(50, 300, "bb")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !?"),
        (4, mixed_language_text),
        (None, generate_text(51, 9, "cc")),
    ]
    docs = documents(spark, rows + [(5, generate_text(52, 3))] * 2)
    predictions = identify_languages(docs, model)
    assert collect_sorted_tuples(predictions, "doc_id", "lang_pred") == [
        (None, "cc"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "bb"),
        (5, "aa"),
        (5, "aa"),
    ]
    assert (
        collect_sorted_tuples(predictions.where("lang_pred = 'und'"), "score")
        == [(0.0,)] * 3
    )


def test_filter_drops_only_texts_without_a_known_language(spark, model):
    cjk_text = "".join(chr(0x4E00 + 7 * i) for i in range(300))
    docs = documents(
        spark,
        [
            (1, None),
            (2, "42"),
            (3, cjk_text),
            (4, generate_text(60, 50)),
            (None, "tata"),
        ],
    )
    filtered = filter_by_language_score(docs, model)
    assert filtered.columns == docs.columns
    assert collect_sorted_tuples(filtered, "doc_id") == [(None,), (4,)]
    assert filter_by_language_score(documents(spark, []), model).collect() == []


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = fit_language_model(documents(spark, [], DOCUMENT_SCHEMA))
    docs = documents(spark, [(1, "words"), (2, "42")])
    assert collect_sorted_tuples(identify_languages(docs, empty_model)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert collect_sorted_tuples(
        filter_by_language_score(docs, empty_model), "doc_id"
    ) == [(1,)]
