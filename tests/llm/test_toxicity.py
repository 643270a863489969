"""Toxicity scoring. The insults and their misspellings are synthetic test data."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from nichescope.llm.arrays import lengths_to_offsets
from nichescope.llm.levenshtein import LexiconAutomaton, Term
from nichescope.llm.queries import toxicity_scores
from nichescope.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from nichescope.llm.toxicity_training import fit_toxicity
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, make_df, sample_folder

WORDS = st.text("abé", min_size=1, max_size=6)


def edit_distance(term: Term, word: str) -> int:
    row = list(range(len(word) + 1))
    for term_char in term.text:
        prev_row, row = row, [row[0] + 1]
        for i, word_char in enumerate(word):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (term_char != word_char),
                )
            )
    return min(*row[:-1], row[-1] + 1) if term.is_stem else row[-1]


def predict_toxicity(
    model: ToxicityModel, texts: list[str | None]
) -> dict[str | None, int]:
    return dict(
        score_toxicity(make_documents_df(texts), model)
        .select("text", "predicted")
        .collect()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(Term, WORDS, st.booleans(), st.integers(0, 2)),
        max_size=5,
        unique_by=lambda term: term[:2],
    ),
    st.lists(st.text("abéx", min_size=1, max_size=12), max_size=20),
)
def test_automaton_matches_reference_edit_distance(terms, words):
    offsets = lengths_to_offsets(list(map(len, words)))
    code_points = np.array(list(map(ord, "".join(words))), np.uint32)
    matches = zip(
        *LexiconAutomaton(terms).match(code_points, offsets[:-1], offsets[1:])
    )
    expected = {}
    for word_idx, word in enumerate(words):
        distances = [
            (edit_distance(term, word), term_idx) for term_idx, term in enumerate(terms)
        ]
        if candidates := [
            (edits, term_idx)
            for edits, term_idx in distances
            if edits <= terms[term_idx].max_edits
        ]:
            expected[word_idx] = min(candidates)
    assert {
        word_idx: (edits, term_idx) for word_idx, term_idx, edits in matches
    } == expected


def test_flags_misspellings_but_not_quotations(spark):
    model = ToxicityModel.from_words(["dolt", "nincompoop"], lookalikes=["bolt"])
    expected = {
        "What a DOLT.": 1,
        "what a d0lt": 1,
        "what a d*lt": 1,
        "such a ninconpop": 1,
        '"Stop!" you dolt, "now"': 1,
        "It's a dolt, that's all": 1,
        "They said so.\nYou dolt.": 1,
        generate_text(0, 50_000) + " dolt": 1,
        'The review had "what a dolt" in it.': 0,
        "Sie schrieb „you dolt“ dazu.": 0,
        "The word 'dolt' is old.": 0,
        "Tighten the bolt, doltish anecdote.": 0,
        "": 0,
        None: 0,
    }
    assert predict_toxicity(model, list(expected)) == expected


def test_fit_learns_lexicon_stems_and_lookalikes(spark):
    duplicated_text = generate_text(7, 80)
    examples = [
        *(
            (f"{generate_text(seed, 40)} {'grumble' if seed % 9 == 0 else ''}", 0)
            for seed in range(100, 500)
        ),
        *((f"{generate_text(seed, 40)} grumple", 1) for seed in range(500, 520)),
        *(
            (f"{generate_text(seed, 40)} wrzq{generate_text(seed, 1)}", 1)
            for seed in range(520, 540)
        ),
        *(
            (f"{replace_random_words(duplicated_text, seed, 1)} grumple", 1)
            for seed in range(15)
        ),
        (None, 0),
        ("grumple", None),
    ]
    labels_df = make_df(
        "doc_id long, toxic int",
        [(None, 1), (400, 0), *enumerate(label for _, label in examples)],
    )
    model = fit_toxicity(make_documents_df(text for text, _ in examples), labels_df)
    expected = {
        "a grumple": 1,
        "a gruumple": 1,
        "wrzqxyz": 1,
        "a grumble": 0,
        duplicated_text: 0,
    }
    assert predict_toxicity(model, list(expected)) == expected, [
        term.text for term in model.terms
    ]


def test_term_with_many_lookalikes_matches_misspellings_without_false_positives(spark):
    lookalikes = [
        f"{'grumple'[:i]}{letter}{'grumple'[i + 1 :]}"
        for i in range(7)
        for letter in "abcdfhijknoqstv"
    ]
    clean = [
        f"{generate_text(seed, 40)} {word}" for seed, word in enumerate(lookalikes * 4)
    ]
    toxic = [f"{generate_text(seed, 40)} grumple" for seed in range(500, 530)]
    labels_df = make_df(
        "doc_id long, toxic int", enumerate([0] * len(clean) + [1] * len(toxic))
    )
    model = fit_toxicity(make_documents_df(clean + toxic), labels_df)
    expected = dict.fromkeys(
        ["grumple", "gruumple", "grmple", "grump1e", "gr*mple"], 1
    ) | dict.fromkeys(lookalikes, 0)
    assert predict_toxicity(model, list(expected)) == expected
    assert len(lookalikes) == 105 and model.lookalikes.issuperset(lookalikes)


def test_obfuscated_words_count_toward_cooccurrence_like_exact_matches(spark):
    model = ToxicityModel(
        [Term("wrozq", True, 1)], [2.0], [0.5], [5.0], frozenset(["wro2qs"])
    )
    expected = {
        "wrozqa wrozqb": 1,
        "wr0zqa wr*zqb": 1,
        "wr0zqa": 0,
        "wrozqa wro2qs": 0,
        "wrozqa wrazqb": 0,
    }
    assert predict_toxicity(model, list(expected)) == expected


def test_fit_learns_stem_from_few_examples_even_if_stem_is_a_benign_word(spark):
    clean = [
        f"{generate_text(seed, 40)} {'wrzq' if seed % 4 == 0 else ''}"
        for seed in range(100)
    ]
    toxic = [
        f"{generate_text(seed, 40)} wrzq{a} wrzq{b} wrzq{c}"
        for seed, (a, b, c) in enumerate(["abc", "def", "ghi"], 100)
    ]
    labels_df = make_df(
        "doc_id long, toxic int",
        [(doc_id, int(doc_id >= 100)) for doc_id in range(103)],
    )
    expected = {"wrzqx and wrzqy": 1, "a wrzq": 0}
    assert (
        predict_toxicity(
            fit_toxicity(make_documents_df(clean + toxic), labels_df), list(expected)
        )
        == expected
    )


def test_recall_and_precision_on_held_out_sample(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    scored = toxicity_scores(spark, sample_folder("sf0.1")).collect()
    assert len(scored) == 10_000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    tp, fn, fp = (outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1)))
    # Recall is limited because 5% of toxic labels are on junk text with no abusive word left in it.
    assert tp / (tp + fn) > 0.93 and tp / (tp + fp) > 0.97, (tp, fn, fp)


def test_model_fit_without_labels_leaves_rows_unchanged(spark):
    model = fit_toxicity(make_documents_df([]), make_df("doc_id long, toxic int", []))
    documents_df = make_documents_df(["a", "a", None], [1, 1, None]).selectExpr(
        "*", "'own' AS score", "1 AS predicted"
    )
    assert_rows(drop_toxic(documents_df, model), documents_df.collect())
    assert score_toxicity(make_documents_df([]), model).collect() == []
