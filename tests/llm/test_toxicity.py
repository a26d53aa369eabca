"""Tests for the abuse grammar and toxicity model. All insults and threats are synthetic."""

import random
from itertools import pairwise

import pytest

from musterbook.llm.abuse_grammar import Cue, build_transducer_cascade, grammar
from musterbook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.support import corpus, create_labels_df, generate_prose

TOXIC_TEXTS = [
    "You are an idiot.",
    "I'll kill you",
    "Ich werde dich töten",
    "It is not fair, you moron",
    "She said hello. You idiot!",
    'He said "hello" you idiot',
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I won't hurt you",
    "He called me an idiot",
    'She shouted "Stop. You idiot!" and left',
    "This will kill the weeds. You should try it",
    "I will not kill\nyou",
    "",
]


def collect_toxicity_scores(spark, texts, model=ToxicityModel()):
    return sorted(score_toxicity(corpus(spark, texts), model).collect())


def run(transducer, cues, weights):
    state = 0
    for cue, weight in zip(cues, weights):
        state, output_cue, factor = transducer.arcs[state][cue]
        yield output_cue, weight * factor


def test_composed_transducer_matches_sequential_cascade():
    cues = random.Random(0).choices([cue for cue in Cue if cue != Cue.ATTACK], k=20_000)
    composed_output = list(run(grammar(), cues, [1.0] * len(cues)))
    weights = [1.0] * len(cues)
    for transducer in build_transducer_cascade():
        cues, weights = zip(*run(transducer, cues, weights))
    assert composed_output == list(zip(cues, weights))


def test_scores_clauses_rather_than_keywords(spark):
    rows = collect_toxicity_scores(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS)
    assert [
        text
        for text, row in zip(TOXIC_TEXTS + NON_TOXIC_TEXTS, rows)
        if row.score >= 0.5
    ] == TOXIC_TEXTS
    [clause] = rows[4].clauses
    assert TOXIC_TEXTS[4][clause.start : clause.end] == "You idiot"


def test_scores_increase_with_severity(spark):
    texts = [
        "not an idiot",
        "an idiot",
        "you idiot",
        "you utter idiot",
        "I will hurt you",
    ]
    assert all(
        low.score < high.score
        for low, high in pairwise(collect_toxicity_scores(spark, texts))
    )


def test_learns_insults_and_inflections_but_not_cooccurring_neutral_words(spark):
    rng = random.Random(1)
    insults = ["glorpface", "snivwit", "quabbler", "wexhead", "chumwad"]
    texts = [
        f"{generate_prose(30, n)} Plain {' and '.join(rng.sample(insults, 2))}."
        for n in range(40)
    ]
    texts += [f"Marigold {' '.join(insults)}"] * 30
    texts += [f"Plain {generate_prose(30, -n)}" for n in range(40, 300)]
    labels_df = create_labels_df(spark, "toxic", [1] * 70 + [0] * 260)
    model = train_toxicity_model(corpus(spark, texts), labels_df)
    eval_texts = [
        "Snivwit and quabbler",
        "Such glorpfaces and wexheads",
        "Marigold",
        "Not a snivwit",
    ]
    assert [
        row.score >= 0.5 for row in collect_toxicity_scores(spark, eval_texts, model)
    ] == [True, True, False, False]


def test_learns_insult_that_always_cooccurs_with_stronger_insults(spark):
    strong_insults = "glorpface snivwit quabbler wexhead"
    texts = [
        f"{generate_prose(30, n)} {strong_insults}{' chumwad stupid' * (n < 10)}."
        for n in range(40)
    ]
    texts += [generate_prose(30, n) for n in range(40, 300)]
    labels_df = create_labels_df(spark, "toxic", [1] * 40 + [0] * 260)
    model = train_toxicity_model(corpus(spark, texts), labels_df)
    rows = collect_toxicity_scores(
        spark, ["Chumwad", "Stupid", generate_prose(30, 0)], model
    )
    assert [len(row.clauses) for row in rows] == [1, 1, 0]


def test_training_counts_near_duplicates_and_same_document_inflections_once(spark):
    texts = [f"{generate_prose(30, n)} Snivwit." for n in range(20)]
    texts += [
        f"Marigold {generate_prose(60, 20)} Snivwit, visit {n}" for n in range(19)
    ]
    texts += [
        "Snivwit: garden gardens gardener gardeners gardened gardening gardenia gardenias."
    ]
    texts += [generate_prose(30, n) for n in range(40, 300)]
    labels_df = create_labels_df(spark, "toxic", [1] * 40 + [0] * 260)
    model = train_toxicity_model(corpus(spark, texts), labels_df)
    rows = collect_toxicity_scores(
        spark, ["Snivwit", f"Marigold {generate_prose(60, 20)}", "Garden"], model
    )
    assert [len(row.clauses) for row in rows] == [1, 0, 0]


def test_learns_insult_from_term_frequency_despite_non_toxic_mentions(spark):
    abuse = "Snivwit, snivwit, snivwit. Trash, trash."
    mention = "Snivwit. Trash."
    texts = [
        f"{generate_prose(30, n)} {abuse if n < 20 else mention}" for n in range(40)
    ]
    texts += [generate_prose(30, n) for n in range(40, 300)]
    labels_df = create_labels_df(spark, "toxic", [1] * 20 + [0] * 280)
    model = train_toxicity_model(corpus(spark, texts), labels_df)
    rows = collect_toxicity_scores(
        spark,
        [f"{generate_prose(30, 300)} {suffix}" for suffix in (abuse, mention)],
        model,
    )
    assert [row.score >= 0.5 for row in rows] == [True, False]
    ambiguous_term_rows = collect_toxicity_scores(
        spark, ["Take out the trash", "You are trash"], model
    )
    assert [
        [clause.weight for clause in row.clauses] for row in ambiguous_term_rows
    ] == [[], [2]]


def test_training_without_labels_returns_default_coefficients(spark):
    model = train_toxicity_model(
        corpus(spark, TOXIC_TEXTS), create_labels_df(spark, "toxic", [None])
    )
    assert model.coefficients == pytest.approx(ToxicityModel().coefficients)


def test_term_weight_depends_on_speaker_and_target(spark):
    # These abusive examples are synthetic test data.
    expected_weights = {
        "That was a stupid mistake.": 0,
        "You can delete your useless files.": 0,
        "You're so stupid.": 2,
        "You are a worthless loser.": 5,
        "You are not stupid.": 0.2,
        "Du bist ein Versager.": 2,
        "Te voy a matar.": 8,
        "Your boss will kill the project.": 0,
        "They said you are an idiot.": 0.2,
        "I said you are an idiot.": 2,
    }
    rows = sorted(
        score_toxicity(corpus(spark, list(expected_weights)), ToxicityModel()).collect()
    )
    actual_weights = [sum(clause.weight for clause in row.clauses) for row in rows]
    assert dict(zip(expected_weights, actual_weights)) == pytest.approx(
        expected_weights
    )
