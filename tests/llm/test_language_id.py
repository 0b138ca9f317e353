from itertools import product

import numpy as np
import pytest

from gridtally.llm import language_id, queries, tables
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages; adjacent ones share most of their syllables.
SYLLABLES = "ba de ki lo mu na pe ri so tu ga zi ве жу ко ля 山 川 の".split()
SYLLABLES_BY_LANGUAGE = {f"l{i}": " ".join(SYLLABLES[i * 2 :][:5]) for i in range(8)}


def generate_labelled_rows(seed, rows_per_language):
    combinations = product(range(rows_per_language), SYLLABLES_BY_LANGUAGE.items())
    labelled_texts = [
        (generate_text((seed, i), 40, syllables), lang)
        for i, (lang, syllables) in combinations
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(labelled_texts)]


@pytest.fixture(scope="module")
def training_rows():
    return [
        *generate_labelled_rows("train", 40),
        *((*row, None) for row in EDGE_CASE_ROWS),
        (None, None, "l9"),
    ]


@pytest.fixture(scope="module")
def model(table, training_rows):
    return language_id.fit(table(LABELLED_SCHEMA, training_rows), sample_rows=240)


@pytest.mark.parametrize("languages", [4, 6, 30])
def test_decoding_corrects_bit_errors(languages):
    codewords = language_id.build_codewords(languages)
    hamming_distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    num_bit_errors = (hamming_distances.min() - 1) // 2
    assert num_bit_errors >= 1
    bit_weights = np.full(codewords.shape, 1 / codewords.shape[1])
    model = language_id.LanguageModel(
        [*map(str, range(languages))], codewords, None, bit_weights
    )
    margins = (
        3 * codewords * np.where(np.arange(codewords.shape[1]) < num_bit_errors, -1, 1)
    )
    assert model.decode(margins).argmax(axis=1).tolist() == [*range(languages)]


def test_prediction_uses_full_text_and_ignores_labels(table, model):
    rows = generate_labelled_rows("test", 10)
    prefix = generate_text(1, 2_000, SYLLABLES_BY_LANGUAGE["l0"])
    body = generate_text(2, 40_000, SYLLABLES_BY_LANGUAGE["l7"])
    rows.append((99, f"{prefix} {body}", "l7"))
    mislabelled_df = table(
        LABELLED_SCHEMA, [(doc_id, text, "l1") for doc_id, text, _ in rows]
    )
    predictions = dict(
        language_id.identify_languages(mislabelled_df, model)
        .select("doc_id", "lang_pred")
        .collect()
    )
    assert predictions == {doc_id: lang for doc_id, _, lang in rows}


def test_fit_is_invariant_to_row_order_and_duplicates(table, training_rows, model):
    refitted_model = language_id.fit(
        table(LABELLED_SCHEMA, training_rows[::-1] * 2, 5), sample_rows=240
    )
    assert refitted_model.languages == model.languages == list(SYLLABLES_BY_LANGUAGE)
    assert np.array_equal(refitted_model.weights, model.weights)


def test_drops_undetermined_and_ambiguous_texts(documents, model):
    mixed_rows = [
        (
            num_l0_words,
            f"{generate_text(1, num_l0_words, SYLLABLES_BY_LANGUAGE['l0'])} {generate_text(2, 400 - num_l0_words, SYLLABLES_BY_LANGUAGE['l3'])}",
        )
        for num_l0_words in range(400)
    ]
    docs_df = documents([*EDGE_CASE_ROWS, (9010, "12 + 3 …"), *mixed_rows])
    predictions = language_id.identify_languages(docs_df, model).collect()
    undetermined_ids = [
        row.doc_id for row in predictions if row.lang_pred == "und" and row.score == 0
    ]
    ambiguous_ids = [row.doc_id for row in predictions if row.ambiguous]
    assert sorted(undetermined_ids, key=str) == [9001, 9002, 9003, 9010, None]
    assert set(ambiguous_ids) & set(range(100, 300)) and not set(ambiguous_ids) & {
        0,
        20,
        380,
        399,
    }
    assert len(predictions) == docs_df.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    identified_df = language_id.drop_unidentified(docs_df, model)
    assert identified_df.dtypes == docs_df.dtypes and identified_df.count() == len(
        predictions
    ) - len(undetermined_ids + ambiguous_ids)


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(1, "abc", "xx")], ("xx", 1))]
)
def test_handles_zero_or_one_training_language(table, documents, rows, expected):
    model = language_id.fit(table(LABELLED_SCHEMA, rows))
    assert language_id.identify_languages(documents([(1, "z")]), model).first() == (
        1,
        *expected,
        False,
    )
    assert language_id.identify_languages(documents([]), model).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, market_dir):
    held_out_df = queries.document_languages(spark, market_dir).filter("held_out")
    rows = held_out_df.join(
        tables.read_documents(spark, market_dir), "doc_id"
    ).collect()
    assert (
        len(rows) > 150 and np.mean([row.lang == row.lang_pred for row in rows]) >= 0.98
    )
