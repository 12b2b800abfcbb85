"""Test opinion extraction on synthetic, hand-labelled sentences."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelake.functions.clauses import extract_clauses
from cinelake.models.opinions import (
    discover_aspects,
    extract_opinion_triples,
    extract_explicit_opinions,
)
from cinelake.queries.predictions import opinion_extraction_accuracy
from cinelake.schemas import DOUBLE, TEXT, record
from cinelake.sources.inputs import InputFolder, create_metadata_df
from cinelake.sources.workspace import materialize
from tests.support import settings, collect_sorted_tuples, write_tables

# Triple format: aspect/opinion followed by the polarity (+ positive, - negative, = neutral).
SIMPLE_SENTENCES = {
    "Acting was superb.": "acting/superb+",
    "I loved the music.": "music/loved+",
    "Great acting, terrible script.": "acting/great+, script/terrible-",
    "Nolan's direction is brilliant.": "direction/brilliant+",
    "The plot is thin and predictable.": "plot/thin-, plot/predictable-",
    "The film was released in May.": "",
    "The story is anything but dull.": "story/dull+",
    "The second big final night courtroom scene is dull.": "second big final night courtroom scene/dull-",
}
VARIED_SENTENCES = {
    "What a beautiful film!": "film/beautiful+",
    "Sadly the dialogue is wooden and the jokes are stale.": "dialogue/wooden-, jokes/stale-",
    "My kids adored the songs.": "songs/adored+",
    "It's a clever premise with a weak ending.": "premise/clever+, ending/weak-",
    "Was the ending good?": "",
    "We went on a dark winter evening.": "",
    "Two hours of boring dialogue.": "dialogue/boring-",
    "The costumes (all hand-made) look stunning.": "costumes/stunning+",
    "I didn't enjoy the ending at all.": "ending/enjoy-",
    "Cinematography: stunning.": "cinematography/stunning+",
    "The car chases were excellent but the romance was awful.": "car chases/excellent+, romance/awful-",
    "He plays a brilliant surgeon.": "",
    "The third act is a complete mess.": "third act/mess-",
    "Go for the haunting score, stay for the sharp script.": "score/haunting+, script/sharp+",
    "Her performance is never convincing.": "performance/convincing-",
    "The editing and the lighting are clumsy.": "editing/clumsy-, lighting/clumsy-",
    "Everyone in our row hated the twist.": "twist/hated-",
    "It runs for 140 minutes.": "",
    "Despite a lazy script, the cast is charming.": "script/lazy-, cast/charming+",
    "The pacing is slow.": "pacing/slow=",
    "THE SOUNDTRACK IS EXCELLENT!!!": "soundtrack/excellent+",
    "Not a bad story.": "story/bad+",
    "The villain could have been more memorable.": "villain/memorable-",
    "I think the animation is flawless.": "animation/flawless+",
    "The sets were built in Prague.": "",
    "A tedious film that wastes a superb cast.": "film/tedious-, cast/superb+",
    "The humour isn’t subtle, yet the finale is moving.": "humour/subtle-, finale/moving+",
    "She found the narration confusing.": "narration/confusing-",
    "The effects have aged badly.": "effects/aged badly-",
    "Although the script is muddled, I liked the ending.": "script/muddled-, ending/liked+",
    "The opening is gripping; the rest is bland.": "opening/gripping+, rest/bland-",
    "Tickets went on sale on Friday.": "",
}


def parse_labels(sentences: dict[str, str]) -> set[tuple[str, str]]:
    return {
        (sentence, triple)
        for sentence, triples in sentences.items()
        for triple in triples.split(", ")
        if triple
    }


@pytest.fixture(scope="module")
def extracted(spark, sample_data) -> set[tuple[str, str]]:
    schema = record(review_text=TEXT, review_summary=TEXT, rating=DOUBLE)
    reviews_df = create_metadata_df(
        spark, zip(SIMPLE_SENTENCES | VARIED_SENTENCES), schema
    )
    labelled_df = InputFolder(spark, str(sample_data / "sf0.1")).read(
        "labelled_sentences"
    )
    polarity_symbols = {"positive": "+", "negative": "-", "neutral": "="}
    triples = collect_sorted_tuples(
        extract_opinion_triples(reviews_df, labelled_df, "review_text")
    )
    return {
        (text, f"{aspect}/{opinion}{polarity_symbols[polarity]}")
        for text, aspect, opinion, polarity, _ in triples
    }


def test_simple_sentences_match_labels_exactly(extracted):
    assert {pair for pair in extracted if pair[0] in SIMPLE_SENTENCES} == parse_labels(
        SIMPLE_SENTENCES
    )


def test_precision_and_recall_on_varied_sentences(extracted):
    expected = parse_labels(SIMPLE_SENTENCES | VARIED_SENTENCES)
    assert len(extracted & expected) >= 0.9 * len(extracted), extracted - expected
    assert len(extracted & expected) >= 0.8 * len(expected), expected - extracted


def test_precision_and_recall_on_held_out_annotations(spark, sample_data):
    rows = opinion_extraction_accuracy(spark, str(sample_data / "sf0.1")).collect()
    assert len(rows) == 3 and all(
        row.precision >= 0.85 and row.recall >= 0.85 for row in rows
    ), rows


def test_rare_term_is_retained_and_assigned_to_correlated_aspect(spark, tmp_path):
    def make_reviews(film: int) -> list[dict]:
        is_positive = {
            "plot": film % 2,
            "story": film % 2,
            "music": film % 4 < 2,
            "score": film % 4 < 2,
        }
        mentions = [*is_positive.items()] * 70 + [
            ("theme tune", is_positive["music"])
        ] * (film < 24)
        mentions += [("costume", 1)] * (film == 0)
        texts = [
            (
                (f"The {term} is great.", "8")
                if positive
                else (f"The {term} is dull.", "2")
            )
            for term, positive in mentions
        ]
        return [
            {"author": str(i), "review_text": text, "rating": rating}
            for i, (text, rating) in enumerate(texts)
        ]

    documents = [
        {"imdb_id": str(film), "reviews": make_reviews(film)} for film in range(40)
    ]
    input_dir = write_tables(tmp_path, movie_reviews=documents)
    aspects_df = discover_aspects(
        InputFolder(spark, input_dir).read("movie_reviews"), n_anchors=4
    )
    assert collect_sorted_tuples(aspects_df, "aspect", "term") == [
        ("costume", "costume"),
        *(("music", term) for term in ("music", "score", "theme tune")),
        *(("plot", term) for term in ("plot", "story")),
    ]


def test_extract_clauses_handles_adjacent_words_questions_and_irregular_whitespace(
    spark,
):
    expected = {
        None: [],
        "Nolan’s plot isn't very thin": ["the plot = ¬ thin"],
        "It's not not so very \tdull": ["it = ¬ ¬ dull"],
        "The cast turned really out a total mess — total chaos": [
            "the cast = a mess",
            "total chaos",
        ],
        "Dull? Is it fun. Great cast?! The hero's dog": [
            "great cast",
            "the hero's dog",
        ],
        "Plot is thin and music was fun, though long but it": [
            "plot = thin",
            "music = fun",
            "long but it",
        ],
    }
    texts_df = create_metadata_df(spark, zip(expected), record(text=TEXT))
    assert (
        dict(texts_df.select("text", extract_clauses(F.col("text"))).collect())
        == expected
    )


def test_clauses_shuffle_only_above_broadcast_limit_with_same_triples(
    spark, tmp_path, monkeypatch, capsys
):
    label = {"aspect": "sets", "opinion": "aged badly", "polarity": "negative"}
    input_dir = write_tables(
        tmp_path,
        labelled_sentences=[{"sentence": "Sets aged badly.", "labels": [label]}],
    )
    labelled_df = InputFolder(spark, input_dir).read("labelled_sentences")
    schema = record(review_text=TEXT, review_summary=TEXT, rating=DOUBLE)
    reviews_df = create_metadata_df(
        spark,
        [("The sets aged badly. The sets aged well. The sets never aged badly.",)],
        schema,
    )

    def shuffles_clauses() -> bool:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            triples_df = extract_opinion_triples(reviews_df, labelled_df)
            triples_df.explain()
            assert collect_sorted_tuples(triples_df) == [
                ("sets", "aged badly", polarity, 0.0)
                for polarity in ("negative", "positive")
            ]
        return "hashpartitioning(clause_id" in capsys.readouterr().out

    assert not shuffles_clauses()
    monkeypatch.setattr("cinelake.models.opinions.MAX_BROADCAST_PHRASES", 0)
    assert shuffles_clauses()


def test_subject_and_opinion_regexes_each_appear_once_in_plan(spark, capsys):
    clauses = [
        "the plot and the music = ¬ a mess",
        "the cast = in it",
        "it = fun",
        "the score = loud",
        "thin plot",
    ]
    opinions_df = extract_explicit_opinions(
        materialize(create_metadata_df(spark, zip(clauses), record(clause=TEXT)))
    )
    opinions_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("regexp_extract_all("), plan.count("regexp_extract(")) == (1, 1)
    assert collect_sorted_tuples(opinions_df) == [
        ("music", "mess", -1),
        ("plot", "mess", -1),
        ("score", "loud", 1),
    ]
