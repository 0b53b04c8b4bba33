"""Test fuzzy matching against edit distance, and toxicity scores against held-out labels. All insults are synthetic."""

import random
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from leadflow.llm import levenshtein
from leadflow.llm.levenshtein import NO_TERM, LexiconAutomaton, max_edit_distance
from leadflow.llm.queries import toxicity_scores
from leadflow.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.support import TextGenerator, collect_by_doc_id, documents


@cache
def distance(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def find_nearest_term(word, terms):
    prefix_matches = [
        (1, index)
        for index, term in enumerate(terms)
        if term[-1] == "*" and word.startswith(term[:-1])
    ]
    term_distances = [
        (distance(word, term), index)
        for index, term in enumerate(terms)
        if term[-1] != "*"
    ]
    return min(
        prefix_matches
        + [
            match
            for match in term_distances
            if match[0] <= max_edit_distance(terms[match[1]])
        ],
        default=(0, NO_TERM),
    )


def score_texts(spark, model, *texts):
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, enumerate(texts)), model), "score"
    )
    return [scores[doc_id] for doc_id in range(len(texts))]


def test_automaton_finds_nearest_term_within_max_edit_distance(monkeypatch):
    monkeypatch.setattr(levenshtein, "_MAX_STATES", 100)
    rng = random.Random(1)
    terms = ["".join(rng.choices("abé", k=rng.randint(3, 11))) for _ in range(25)] + [
        "abba*",
        "ééé*",
    ]
    automaton = LexiconAutomaton(terms)
    for _ in range(2):
        words = [
            "".join(rng.choices("aabbééz", k=rng.randint(0, 12))) for _ in range(500)
        ] + terms[:25]
        code_points = np.array(list(map(ord, "".join(words))))
        term_indices, edit_distances = automaton.match(
            code_points, np.cumsum([0, *map(len, words)])
        )
        assert list(zip(edit_distances, term_indices)) == [
            find_nearest_term(word, terms) for word in words
        ]


def test_flags_misspelt_insults_but_not_quotations(spark):
    model = ToxicityModel({"numbskull": 1.0, "dimwit": 1.0})
    toxic_texts = [
        "What a NUMBSKULL!",
        "you numskul",
        "you d1mw1t",
        "you dimwitt",
        'An open " mark, dimwit',
    ]
    benign_texts = [
        'He typed "you numbskull" and left',
        "He typed “dimwit”.",
        "The report says dimwit was in it",
        "dim",
        "",
        None,
    ]
    assert (
        min(score_texts(spark, model, *toxic_texts))
        > 0.3
        > max(score_texts(spark, model, *benign_texts))
    )


def test_matches_cover_long_texts_and_ignore_adjacent_documents(spark):
    texts = ['you said "', "dimwit", '" you', "fine " * 300_000 + "you dimwid"]
    scored_df = score_toxicity(
        documents(spark, enumerate(texts)).orderBy("doc_id").coalesce(1),
        ToxicityModel({"dimwit": 1.0}),
    )
    assert collect_by_doc_id(scored_df, "matches") == {
        0: [],
        1: [(0, "dimwit", 0, 1.0)],
        2: [],
        3: [(300_001, "dimwit", 1, 2.0)],
    }


def test_fit_learns_toxic_terms_but_not_benign_near_matches_or_words_from_duplicates(
    spark,
):
    generator = TextGenerator(2)
    rows = [(f"{generator.text(30)} grumbo {generator.text(30)}", 1) for _ in range(40)]
    rows += [
        (f"{generator.text(30)} crumbo {generator.text(30)}", 0) for _ in range(300)
    ]
    rows += [("a bystander saw the grumbo", 1)] * 30 + [(None, 1), ("unlabelled", None)]
    model = ToxicityModel.fit(spark.createDataFrame(rows, "text string, label int"))
    assert {"grumbo"} <= model.terms.keys() <= {
        "grumbo",
        "grum*",
    } and "crumbo" in model.harmless
    exact_score, misspelt_score, benign_score = score_texts(
        spark, model, "a grumbo", "a grombo", "a crumbo"
    )
    assert exact_score > misspelt_score > 0.3 > benign_score


def test_held_out_precision_and_recall_are_at_least_90_percent(spark, large):
    result = collect_by_doc_id(
        toxicity_scores(spark, large.folder), "held_out", "score", "predicted"
    )
    assert all(
        row == (zlib.crc32(b"%d" % doc_id) % 4 == 2, row[1], row[1] >= 0.3)
        for doc_id, row in result.items()
    )
    label_pred_pairs = [
        (label.toxic, result[label.doc_id][2])
        for label in large.table("labels")
        if result[label.doc_id][0]
    ]
    assert label_pred_pairs.count((1, 1)) >= 9 * max(
        label_pred_pairs.count((1, 0)), label_pred_pairs.count((0, 1)), 1
    )


def test_held_out_labels_and_other_columns_do_not_leak_into_scores(
    spark, sample, tmp_path
):
    labels = [vars(label) for label in sample.table("labels")]
    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    texts = pq.read_table(
        f"{sample.folder}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert collect_by_doc_id(
        toxicity_scores(spark, str(tmp_path)), "score"
    ) == collect_by_doc_id(toxicity_scores(spark, sample.folder), "score")
