import math
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchledger.llm.kernels import ngrams
from matchledger.llm.kernels.text_measures import measure
from matchledger.llm.kneser_ney import (
    N_CODE_POINTS,
    fit_models,
    compute_log_probabilities,
)
from matchledger.llm.quality import QUALITY_METRICS, evaluate_quality
from matchledger.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    to_string_array,
    collect_sorted_tuples,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def plain_measures(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {
        i + offset
        for i, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.followers = defaultdict(list)
        for counts in self.counts.values():
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)

    def grams(self, text: str) -> list[str]:
        padded = "\0" * (self.order - 1) + text + "\0" * (self.order - 1)
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def discounts(self, length: int) -> list[float]:
        n = Counter(self.counts[length].values())
        result = [0.0]
        for k in (1, 2, 3):
            estimate = (
                n[1]
                and n[k]
                and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            )
            result.append(estimate if 0 < estimate < k else k / 2)
        return result

    def probability(self, ngram: str) -> float:
        if not ngram:
            return 1 / N_CODE_POINTS
        backoff_prob = self.probability(ngram[1:])
        successor_counts = self.followers.get(ngram[:-1])
        if not successor_counts:
            return backoff_prob
        discounts = self.discounts(len(ngram))
        count = self.counts[len(ngram)][ngram]
        discounted_mass = sum(discounts[min(c, 3)] for c in successor_counts)
        return (
            count - discounts[min(count, 3)] + discounted_mass * backoff_prob
        ) / sum(successor_counts)

    def log_probability(self, text: str) -> float:
        return sum(math.log(self.probability(ngram)) for ngram in self.grams(text))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"a#é \n\r ", "a b c d "])).map("".join), min_size=1
    )
)
def test_quality_metrics_match_reference(texts):
    actual = [
        tuple(row[name] for name in QUALITY_METRICS)
        for row in measure(to_string_array(texts)).to_pylist()
    ]
    assert actual == list(map(plain_measures, texts))


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel([generate_text(1, 60)], 3)
    alphabet = set(generate_text(1, 60)) | {"\0"}
    unseen_mass = (N_CODE_POINTS - len(alphabet)) * model.probability("ta?")
    assert unseen_mass + sum(
        model.probability(f"ta{c}") for c in alphabet
    ) == pytest.approx(1)


def test_scores_match_reference_model_across_broadcast_limits(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "_MAX_HELD_GRAMS", 64)
    corpora = {
        "a": [generate_text(1, 40), generate_text(2, 25), ""],
        "b": [generate_text(3, 60, "cc"), "😀"],
        "c": [],
    }
    eval_texts = [
        generate_text(1, 40),
        generate_text(4, 12),
        generate_text(5, 12, "cc"),
        "",
        "😀 Z\x00",
    ]

    def make_model_input(rows):
        texts_df = documents(spark, rows, "name string, text string")
        return texts_df.withColumn("model", F.xxhash64("name"))

    models = fit_models(
        make_model_input((name, text) for name in corpora for text in corpora[name]), 3
    )
    expected = {
        (name, text): ReferenceKneserNeyModel(corpora[name], 3).log_probability(text)
        for name in corpora
        for text in eval_texts
    }
    for broadcast_budget in 10**6, 60, 0:
        scored_df = compute_log_probabilities(
            make_model_input(expected), models, ["name", "text"], broadcast_budget
        )
        assert {
            row[:2]: row[2] for row in collect_sorted_tuples(scored_df)
        } == pytest.approx(expected, abs=2e-3)


def test_rejects_documents_outside_per_language_perplexity_bounds(spark):
    clean = [
        (n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 50)
    ]
    # Deliberately low-quality text: random letters, the wrong language, and only the shortest words.
    letters = "".join(random.Random(1).choices("qwxyzjvdfg  ", k=400))
    filler = " ".join(random.Random(1).choices("tata nana kaka mama".split(), k=120))
    low_quality = [(200, letters, "aa"), (201, generate_text(7, 60, "bb"), "aa")]
    low_quality += [(210 + n, f"{filler} {'ta' * (n + 2)}", "aa") for n in range(12)]
    edge_cases = [(300 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    others = [
        *[(None, letters, "rare")] * 2,
        (400, generate_text(8, 30_000, "bb"), "bb"),
        (401, "la " * 99, "aa"),
    ]
    rows = evaluate_quality(
        documents(spark, clean + low_quality + edge_cases + others, DOCUMENT_SCHEMA),
        order=3,
    ).collect()
    assert len(rows) == len(clean + low_quality + edge_cases + others)
    assert {row.doc_id for row in rows if row.kept} == {*range(100), None, 400}
    assert {row.doc_id for row in rows if row.base_failed} == {
        401,
        *(row[0] for row in edge_cases),
    }
    results_by_id = {row.doc_id: row for row in rows}
    assert results_by_id[200].perplexity > results_by_id[200].max_perplexity
    assert results_by_id[210].perplexity < results_by_id[210].min_perplexity


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(documents(spark, [], DOCUMENT_SCHEMA), order=2).collect() == []
    )


def test_sample_document_quality_matches_labels(spark, sample_folder):
    results_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, sample_folder).collect()
    }
    for document in read_sample_rows(sample_folder, "documents"):
        row, expected = results_by_id[document["doc_id"]], plain_measures(
            document["text"]
        )
        assert tuple(row[name] for name in QUALITY_METRICS) == expected
        assert row.base_failed == (
            expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        )
    kept_by_label = defaultdict(list)
    for label in read_sample_rows(sample_folder, "labels"):
        if not results_by_id[label["doc_id"]].base_failed:
            kept_by_label[label["quality"]].append(results_by_id[label["doc_id"]].kept)
    assert sum(kept_by_label[1]) > 0.97 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) < 0.1 * len(kept_by_label[0])
