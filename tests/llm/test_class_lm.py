import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from gridtally.llm import class_lm, word_classes
from gridtally.llm.frames import select_texts
from gridtally.llm.words import Words
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS

CLUSTERING_PARAMS = {"n_classes": 5, "sequential_words": 12, "min_count": 5}
TRAINING_FILTER = "doc_id % 7 != 2"


def generate_sentences():
    """Yield sentences that cycle through three word categories, not inferable from suffixes."""
    rng = random.Random(1)
    weights = [1 / rank**1.5 for rank in range(1, 21)]
    for doc_id in range(200):
        words = [
            f"{category}-{rng.choices(range(10, 30), weights)[0]}"
            for category in "Abc" * 15
        ]
        yield doc_id, " ".join(words) + f" rare{doc_id}" * (doc_id % 5 == 0)


ROWS = [
    *generate_sentences(),
    *((9 if row[0] == 9004 else row[0], row[1]) for row in EDGE_CASE_ROWS),
]


def is_training_doc(doc_id):
    return doc_id is not None and math.copysign(abs(doc_id) % 7, doc_id) != 2


def tokenize(text):
    return [*(word.decode() for word in (text or "").encode().lower().split()), None]


@pytest.fixture(scope="module")
def class_of(documents):
    clustering = word_classes.cluster_words(
        select_texts(documents(ROWS).filter(TRAINING_FILTER)), **CLUSTERING_PARAMS
    )
    distinct_words = sorted({word for _, text in ROWS for word in tokenize(text)[:-1]})
    words = Words.cut(pa.array(distinct_words))
    hashes = word_classes.hash_words(words)
    class_by_hash = {
        row.word: row.word_class for row in clustering.vocabulary.collect()
    }
    fallback_classes = clustering.unit_classes[
        clustering.units.of(words, hashes)
    ].tolist()
    return {None: 0} | dict(
        zip(distinct_words, map(class_by_hash.get, hashes, fallback_classes))
    )


def test_exchange_clustering_converges_to_local_optimum():
    bigrams = np.random.default_rng(0).poisson(2, (14, 14)).astype(float)
    bigrams += bigrams.T

    def log_likelihood(classes):
        class_bigrams = word_classes.aggregate_class_bigrams(bigrams, classes, 4)
        return sum(
            weight * count * math.log(count)
            for weight, counts in [
                (1, class_bigrams.ravel()),
                (-2, class_bigrams.sum(axis=0)),
            ]
            for count in counts[counts > 0]
        )

    classes = word_classes.run_exchange_clustering(bigrams, 4, max_sweeps=50)
    units = np.arange(14)
    moves = [
        np.where(units == unit, target, classes)
        for unit in units[1:]
        for target in (1, 2, 3)
    ]
    assert max(map(log_likelihood, moves)) == pytest.approx(log_likelihood(classes))


def test_rare_words_cluster_with_frequent_words_of_same_category(class_of):
    classes = [
        {class_of[f"{category}-{suffix}"] for suffix in range(10, 30)}
        for category in "abc"
    ]
    assert len(set.union(*classes)) == sum(map(len, classes))


def test_smoothed_transitions_are_distributions():
    counts = np.random.default_rng(0).poisson(0.2, (4, 4, 4))
    smoothed = class_lm.smooth_witten_bell(counts)
    assert (smoothed > 0).all() and np.allclose(smoothed.sum(axis=-1), 1)


@pytest.mark.parametrize("broadcast_words", [0, 20])
def test_scores_match_reference_implementation(documents, class_of, broadcast_words):
    training_docs = [tokenize(text) for doc_id, text in ROWS if is_training_doc(doc_id)]
    counts = Counter(token for tokens in training_docs for token in tokens)

    def class_trigrams(tokens):
        classes = [0, 0, *map(class_of.get, tokens)]
        return zip(classes, classes[1:], classes[2:])

    seen_counts, unseen_counts, transitions = (
        np.zeros(5),
        np.array([0, 1, 1, 1, 1]),
        np.zeros((5, 5, 5)),
    )
    for token, count in counts.items():
        seen_counts[class_of[token]] += count
        unseen_counts[class_of[token]] += count == 1
    for tokens in training_docs:
        for trigram in class_trigrams(tokens):
            transitions[trigram] += 1
    transitions = class_lm.smooth_witten_bell(transitions)

    expected = []
    for doc_id, text in ROWS:
        tokens, total = tokenize(text), counts.total()
        baseline = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        score = sum(
            math.log10(
                transitions[trigram]
                * (counts[token] or 0.5)
                / (seen_counts + unseen_counts)[token_class]
            )
            for token, trigram, token_class in zip(
                tokens, class_trigrams(tokens), map(class_of.get, tokens)
            )
        )
        num_in_vocab = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                is_training_doc(doc_id),
                len(tokens),
                num_in_vocab,
                total,
                baseline,
                score,
            )
        )

    scores_df = class_lm.score_texts(
        documents(ROWS),
        expr(TRAINING_FILTER),
        broadcast_words=broadcast_words,
        **CLUSTERING_PARAMS,
    )
    assert_same_rows(scores_df.drop("perplexity"), expected)
    held_out = [row for row in expected[:200] if not row[1]]
    assert sum(row[-1] for row in held_out) > 0.75 * sum(row[-2] for row in held_out)
    out_of_vocab_row = scores_df.filter("n_tokens > 10000").first()
    assert out_of_vocab_row.perplexity > 10 * max(
        10 ** (-row[-1] / row[2]) for row in held_out
    )


def test_handles_empty_training_set_and_empty_input(documents):
    row = class_lm.score_texts(documents([(1, "a b")]), lit(False)).first()
    assert row[:6] == (1, False, 3, 0, 0, 0)
    assert row.score == pytest.approx(math.log10((1 / 64) ** 3 * 0.5**2))
    assert class_lm.score_texts(documents([])).isEmpty()
