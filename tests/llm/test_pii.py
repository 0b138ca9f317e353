"""All addresses, numbers and codes in these tests are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm import pii, queries, tables, tagger
from gridtally.llm.pii_patterns import PII_KINDS, find_pattern_spans
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

LABELLED_SCHEMA = "text string, spans array<struct<start: int, end: int, kind: string>>"
FRAGMENTS = [*"@._+ -(é0", "a@b.c", "1.2", "256", "0" * 6, "4242"]
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    for kind, pattern in PII_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            weighted_digits = "".join(
                str(digit * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
            )
            luhn_sum = sum(map(int, weighted_digits))
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield *match.span(), kind


def make_badge_example(seed, prefix_length):
    """Return (text, spans) with a badge code, possibly longer than a window, and a non-badge number."""
    rng = random.Random(seed)
    n_groups = rng.choice([2, 3, 5, 50])
    badge = "#" + "/".join(str(rng.randint(10, 999)) for _ in range(n_groups))
    text = f"{generate_text(seed, 99)[:prefix_length]} {badge} {generate_text(-seed, 9)} {seed} {generate_text(seed + 1, 40)}"
    return text, [(prefix_length + 1, prefix_length + 1 + len(badge), "badge")]


@pytest.fixture(scope="module")
def badge_model(table):
    rows = [make_badge_example(seed, seed) for seed in range(1, 300)]
    rows += [
        (None, None),
        ("", [(0, 5, "badge")]),
        ("text", [None, (None, 2, "x"), (3, 1, "x")]),
    ]
    return pii.fit(table(LABELLED_SCHEMA, rows), steps=120)


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25))
def test_linear_time_patterns_match_reference_regexes(parts):
    text = "".join(parts)
    assert find_pattern_spans(text) == list(reference_pii_spans(text))


def test_long_runs_do_not_cause_catastrophic_backtracking_or_overflow():
    assert find_pattern_spans(f"{'a' * 10**6}@ {'1' * 10**6} {'9' * 10**4}.1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = tagger.Tagger.untrained(n_kinds=2, hidden=3).weights
    weights = {
        name: weight + rng.normal(0, 0.3, weight.shape)
        for name, weight in weights.items()
    }
    model = tagger.Tagger(weights)
    windows = rng.integers(47, 51, (5, 2))
    tags = np.array([[0, 1, 2, 0, 3], [4, 4, 1, 0, 0]]).T
    loss, gradients = model.gradients(windows, tags)
    for name, weight in model.weights.items():
        delta = rng.normal(0, 1e-6, weight.shape)
        perturbed_loss, _ = tagger.Tagger(
            model.weights | {name: weight + delta}
        ).gradients(windows, tags)
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        ), name


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 3, 20))
    transitions = rng.normal(size=(3, 3))
    for window_emissions, decoded_path in zip(
        np.moveaxis(emissions, 2, 0), tagger.viterbi(emissions, transitions).T
    ):
        paths = product(range(3), repeat=5)
        scores = {
            path: window_emissions[range(5), path].sum()
            + transitions[(0, *path), (*path, 0)].sum()
            for path in paths
        }
        best_path = max(scores, key=scores.get)
        assert tuple(decoded_path) == best_path


def test_detects_learned_pii_kind_across_window_boundaries(documents, badge_model):
    rows = [
        make_badge_example(1_000 + prefix_length, prefix_length)
        for prefix_length in range(300)
    ]
    detected_df = pii.detect_pii(
        documents(enumerate(text for text, _ in rows)), badge_model
    ).sort("doc_id")
    is_correct = [
        [span[:3] for span in row.spans] == example[1]
        for row, example in zip(detected_df.collect(), rows)
    ]
    assert badge_model.kinds == ["badge"] and np.mean(is_correct) >= 0.97


def test_preserves_edge_case_rows_and_redacts_all_spans(documents, badge_model):
    padding = generate_text(1, 30_000)
    rows = [*EDGE_CASE_ROWS, (1, f"😀 {padding} 10.0.0.1@a.test and #123/456/78 too")]
    redacted_df = pii.detect_pii(documents(rows), badge_model, redact=True)
    unchanged_rows = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(
        redacted_df.drop("spans"),
        [*unchanged_rows, (1, f"😀 {padding} <email> and <badge> too")],
    )
    spans_df = redacted_df.selectExpr("inline(spans)")
    spans_df = spans_df.selectExpr(f"start - {len(padding)}", "kind", "by_pattern")
    assert_same_rows(
        spans_df, [(3, "email", True), (3, "ip", True), (23, "badge", False)]
    )


def test_patterns_apply_without_training_examples(documents):
    model = pii.fit_to_patterns(documents([]))
    assert pii.detect_pii(documents([(1, "a@b.test")]), model).first().spans == [
        (0, 8, "email", True)
    ]
    assert pii.detect_pii(documents([]), model).isEmpty()


def test_query_extends_pattern_spans_without_flagging_clean_text(spark, market_dir):
    result = queries.personal_data(spark, market_dir)
    n_extended_docs = 0
    for row in result.join(
        tables.read_documents(spark, market_dir), "doc_id"
    ).collect():
        spans = sorted(reference_pii_spans(row.text), key=lambda span: span[0])
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [span[2] for span in spans].count(kind)
            for kind in PII_KINDS
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", row.text) or not row.spans
        n_extended_docs += row.spans != ",".join(formatted_spans)
    assert n_extended_docs
