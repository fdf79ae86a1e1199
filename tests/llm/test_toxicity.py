"""Tests for the string-kernel toxicity classifier. The insults and their obfuscated variants are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from calmroads.llm import queries
from calmroads.llm.arrays import lengths_to_offsets
from calmroads.llm.broken_words import WordFragmentIndex
from calmroads.llm.string_kernel import DECAY, MAX_SKIPPED, Landmarks
from calmroads.llm.toxicity import (
    ToxicityScorer,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    train_on_documents,
    train_on_sentences,
)
from tests.llm.corpora import LONG_TEXT, collect_sorted_by_id, documents, generate_text

INSULTS = ["nitwit", "blockhead", "numbskull", "halfwit"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        generate_text(seed, 3)
        + (f"You {rng.choice(INSULTS)}. " if seed % 4 == 0 else "You. ")
        for seed in range(400)
    ]
    # Add label noise: one in fifty is mislabelled as toxic, and some are null, duplicated or match no document.
    labels = [(seed, int(seed % 4 == 0 or seed % 50 == 1)) for seed in range(400)] + [
        (0, 0),
        (2, None),
        (None, 1),
    ]
    return fit_toxicity(
        documents(spark, texts),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
    )


def test_kernel_matches_reference_implementation():
    def subsequence_weights(word):
        weights, padded = Counter(), b" " + word + b" "
        for first, second, third in combinations(range(len(padded)), 3):
            if third - first - 2 <= MAX_SKIPPED:
                weights[padded[first], padded[second], padded[third]] += DECAY ** (
                    third - first - 2
                )
        return weights

    def dot(left, right):
        return sum(
            weight * subsequence_weights(right)[key]
            for key, weight in subsequence_weights(left).items()
        )

    words = [
        b"a",
        b"aaaaaa",
        b"nitwit",
        b"nitxwit",
        "größe".encode(),
        b"banana",
        b"bandana",
    ]
    expected = [[dot(a, b) ** 2 / dot(a, a) / dot(b, b) for b in words] for a in words]
    assert Landmarks(words).kernel(words, np.eye(len(words))) == pytest.approx(
        np.array(expected), abs=1e-4
    )


def test_trains_classifier_on_labelled_sentences():
    sentences = [
        generate_text(seed, 1) + ("nitwit" if seed % 5 == 0 else "")
        for seed in range(100)
    ]
    classifier = train_on_sentences(pa.array(sentences), np.arange(100) % 5 == 0)
    toxic_margin, clean_margin = ToxicityScorer(classifier).worst_margins(
        pa.array(["a nitwit", generate_text(500)])
    )[:, 0]
    assert toxic_margin > 0.5 and clean_margin < -0.5


def test_detects_insults_with_inserted_characters_at_any_position(spark, model):
    obfuscations = [
        "NITWIT!",
        "n i t w i t",
        "n.i.t.w.i.t",
        "block*head",
        "blockxhead",
        "numbskuull",
        "you-halfwit",
    ]
    toxic = [f"{generate_text(900)}What a {word} there." for word in obfuscations] + [
        LONG_TEXT + "nitwit"
    ]
    clean = [LONG_TEXT, "a block of wit", "half a skull", "x" * 5000]
    predicted = [
        row.predicted
        for row in collect_sorted_by_id(
            score_toxicity(documents(spark, toxic + clean), model)
        )
    ]
    assert predicted == [1] * len(toxic) + [0] * len(clean)


def test_detects_split_and_elongated_insults_within_a_sentence(spark, model):
    split_insults = [
        f"{word[:position]} {word[position:]}"
        for word in INSULTS
        for position in range(1, len(word))
    ]
    obfuscations = [
        *split_insults,
        "Blo ck HEAD!",
        "nu mb sk ul l",
        "niiiiitwiiiiit",
        "nuuumbskulllllll",
    ]
    toxic = [f"{generate_text(900)}Look, the {word} there." for word in obfuscations]
    clean = [
        "We went round the block. Head north.",
        "the last nit",
        "wit comes first",
        "sooooo gooood",
    ]
    df = documents(spark, toxic + clean).coalesce(1).sortWithinPartitions("doc_id")
    assert [
        row.predicted for row in collect_sorted_by_id(score_toxicity(df, model))
    ] == [1] * len(toxic) + [0] * len(clean)


def test_words_from_clean_texts_are_not_merged_into_an_insult():
    endings = ["Blockhead.", "The block.", "The head.", ""]
    texts = pa.array(
        [generate_text(seed, 2) + endings[seed % 4] for seed in range(200)]
    )
    model = train_on_documents(texts, np.arange(200) % 4 == 0)
    clean_margin, split_margin = ToxicityScorer(
        model.machine, model.everyday
    ).worst_margins(pa.array(["block head", "blo ckhead"]))[:, 0]
    assert clean_margin < -0.5 and split_margin > 0.5


@given(
    st.lists(
        st.text("ab", min_size=1, max_size=5).map(str.encode), max_size=6, unique=True
    ),
    st.lists(
        st.lists(st.text("ab", max_size=2).map(str.encode), max_size=8), max_size=3
    ),
    st.sets(st.sampled_from([b"a", b"ab", b"bb"])),
)
def test_word_fragment_index_matches_brute_force(words, texts, common_words):
    index = WordFragmentIndex(words, common_words)
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], int))
    fragment_ids = np.array(
        [index.numbers.get(fragment, 0) for text in texts for fragment in text],
        np.int32,
    )
    expected = {
        (offset + last, words.index(b"".join(span)))
        for offset, text in zip(offsets, texts)
        for first, last in combinations(range(len(text)), 2)
        if all(span := text[first : last + 1])
        and b"".join(span) in words
        and not common_words.issuperset(span)
    }
    assert {
        pair for matches in index.find(fragment_ids, offsets) for pair in zip(*matches)
    } == expected


def test_held_out_accuracy_on_sample_data(spark, data_dir, sample_labels):
    scored = queries.toxicity_scores(spark, data_dir)
    assert scored.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    scored = scored.toPandas()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    held_out = scored[scored.held_out].merge(sample_labels)
    assert (held_out.predicted == held_out.toxic).mean() >= 0.97
    assert not set(
        queries.read_training_labels(spark, data_dir).toPandas().doc_id
    ) & set(held_out.doc_id)


def test_handles_edge_case_rows_and_empty_input(spark, odd, empty, model):
    filtered_df = drop_toxic(odd, model)
    assert filtered_df.columns == odd.columns and collect_sorted_by_id(
        filtered_df
    ) == collect_sorted_by_id(odd)
    assert score_toxicity(empty, model).collect() == []
    untrained_model = fit_toxicity(
        odd, spark.createDataFrame([(4, 1), (1, 0)], "doc_id bigint, toxic int")
    )
    assert [
        row.predicted for row in score_toxicity(odd, untrained_model).collect()
    ] == [0] * 8
