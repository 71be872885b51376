"""Test the language, toxicity and quality classifiers on held-out documents and edge cases."""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import expected, language, quality, queries, toxicity, training
from skyledger.sources.scratch import materialize
from skyledger.sources.values import literal_rows
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_clashing_columns,
    write_tables,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def fraction_matching(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def make_edge_case_documents(spark, *clashing_columns):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "lang", F.expr("if(doc_id > 4, 'xx', NULL)")
    )
    return with_clashing_columns(docs_df, "weight", "priority", *clashing_columns)


def make_edge_case_labels(spark):
    rows = [
        (1, 0, 1),
        (2, 1, 0),
        (5, 1, 0),
        (5, 0, 1),
        (6, None, 7),
        (7, 1, 0),
        (None, 1, 1),
    ]
    return with_clashing_columns(
        literal_rows(spark, [*rows, (99, 1, 1)], LABELS_SCHEMA), "text"
    )


@pytest.fixture(scope="module")
def docs(spark, large):
    return queries.read(spark, large)


@pytest.fixture(scope="module")
def labels(spark, large):
    return queries.read(spark, large, "labels")


def test_sample_is_balanced_bounded_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("id", "'ten bytes!'", "id % 50 = 0")
    df = df.toDF("doc_id", "text", "label")
    limits = training.SampleLimits(rows=400)
    sample = training.sample_examples(df, limits).toArrow()
    assert (
        350 < sample.num_rows <= 400 and 0.4 < np.mean(sample["label"].to_numpy()) < 0.6
    )
    assert sample["weight"].to_numpy().sum() == pytest.approx(20_000)
    assert sample == training.sample_examples(df.repartition(7), limits).toArrow()
    assert (
        training.sample_examples(df, training.SampleLimits(400, 1_000)).count() == 100
    )


def test_sampling_selects_by_size_before_collecting_text(spark, capsys):
    df = spark.range(2_000).selectExpr(
        "id AS doc_id", "repeat('x', 10000) AS text", "1 AS label"
    )
    sample_df = training.sample_examples(df, training.SampleLimits(1_000, 200_000))
    sample_df.explain()
    (take_ordered_line,) = (
        line for line in capsys.readouterr().out.splitlines() if "TakeOrdered" in line
    )
    assert "text" not in take_ordered_line
    assert (
        collect_sorted_rows(sample_df.select(F.length("text"), "weight"))
        == [(10_000, 100)] * 20
    )


def test_platt_scaling_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 20_000)
    outcomes = rng.random(len(logits)) < training.sigmoid(logits / 3 - 1)
    coefficients = training.fit_platt_scaling(logits, outcomes, np.ones(len(logits)))
    assert coefficients == pytest.approx((1 / 3, -1), abs=0.06)


def test_identifies_languages_of_held_out_documents(spark, large, docs):
    held_out_df = (
        queries.document_languages(spark, large).where("held_out").join(docs, "doc_id")
    )
    assert (
        fraction_matching(held_out_df, "lang_pred = lang AND score BETWEEN 0.5 AND 1")
        > 0.98
    )


def test_language_identification_uses_full_text(spark, docs):
    english, german = (
        docs.where(f"lang = '{lang}'").first().text for lang in ("en", "de")
    )
    rows = [
        (1, f"{english[:200]} " * 3_000 + f"{german[:200]} " * 7_000),
        (2, "чужие буквы"),
    ]
    predictions_df = language.identify_languages(
        make_documents_df(spark, rows), language.fit_language_model(docs)
    )
    (_, mixed_text_lang, _), (_, _, unseen_script_score) = collect_sorted_rows(
        predictions_df.drop("text")
    )
    assert mixed_text_lang == "de" and unseen_script_score < 0.5


def test_language_is_undetermined_without_letters_or_training_data(spark):
    edge_case_df = make_edge_case_documents(spark, "score", "lang_pred")
    predictions_df = language.identify_languages(
        edge_case_df, language.fit_language_model(edge_case_df)
    )
    for text, predicted, score in predictions_df.select(
        "text", "lang_pred", "score"
    ).collect():
        has_letter = any(map(str.isalpha, text or ""))
        assert (predicted, score) == (("xx", 1) if has_letter else ("und", 0))
    untrained_model = language.fit_language_model(edge_case_df.limit(0))
    assert (
        fraction_matching(
            language.identify_languages(edge_case_df, untrained_model),
            "lang_pred = 'und'",
        )
        == 1
    )
    assert (
        language.identify_languages(edge_case_df.limit(0), untrained_model).count() == 0
    )


def test_detects_toxic_held_out_documents(spark, large, docs, labels):
    held_out_df = (
        queries.toxicity_scores(spark, large).where("held_out").join(labels, "doc_id")
    )
    held_out_df = materialize(held_out_df.join(docs.select("doc_id", "lang"), "doc_id"))
    # Expect higher recall for English: other languages have only a few dozen toxic examples each.
    assert (
        fraction_matching(
            held_out_df.where("toxic = 1 AND lang = 'en'"), "predicted = 1"
        )
        > 0.9
    )
    assert fraction_matching(held_out_df.where("toxic = 1"), "rejected") > 0.75
    assert fraction_matching(held_out_df.where("toxic = 1"), "predicted = 1") > 0.8
    assert (
        fraction_matching(held_out_df.where("toxic = 0"), "predicted = 1 OR rejected")
        < 0.01
    )


def test_detects_insults_at_end_of_long_text(spark, docs, labels):
    model = toxicity.fit_toxicity_model(docs, labels)
    benign_doc = (
        docs.join(labels.where("toxic = 0 AND quality = 1"), "doc_id")
        .orderBy("doc_id")
        .first()
    )
    # The insults are synthetic test data.
    rows = [
        (1, f"{benign_doc.text} " * 1_000),
        (2, f"{benign_doc.text} " * 1_000 + "stupid, worthless idiot"),
    ]
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, rows).withColumn("lang", F.lit("en")), model
    )
    assert collect_sorted_rows(scored_df.select("doc_id", "rejected")) == [
        (1, False),
        (2, True),
    ]
    assert model.thresholds.keys() == {"de", "en", "es", "fr"}


def test_detects_insult_with_unseen_suffix(spark):
    rng = Random(0)

    def make_word(length):
        return "".join(rng.choices("aeioulmnrst", k=length))

    def make_text(*extra_words):
        return " ".join([*rng.choices(benign_words, k=40), *extra_words])

    # The insult "grobz" and all other words are synthetic test data.
    benign_words = [make_word(6) for _ in range(200)] + ["grobian"]
    train_data = [
        (doc_id, make_text(f"grobz{make_word(4)}") if doc_id % 4 == 0 else make_text())
        for doc_id in range(400)
    ]
    labels_df = literal_rows(
        spark,
        [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id, _ in train_data],
        LABELS_SCHEMA,
    )
    test_data = [(1, make_text("grobzyx")), (2, make_text("grobian"))]
    train_df, test_data = (
        make_documents_df(spark, rows).withColumn("lang", F.lit("xx"))
        for rows in (train_data, test_data)
    )
    scored_df = toxicity.score_toxicity(
        test_data, toxicity.fit_toxicity_model(train_df, labels_df)
    )
    assert collect_sorted_rows(scored_df.select("doc_id", "rejected")) == [
        (1, True),
        (2, False),
    ]


def test_texts_without_words_get_equal_toxicity_scores(spark):
    no_words_df = make_documents_df(spark, [(1, None), (2, ""), (5, "?!")]).withColumn(
        "lang", F.lit("xx")
    )
    scored_df = toxicity.score_toxicity(
        no_words_df,
        toxicity.fit_toxicity_model(no_words_df, make_edge_case_labels(spark)),
    )
    assert (
        scored_df.where("score BETWEEN 0 AND 1")
        .select(F.round("score", 9))
        .distinct()
        .count()
        == 1
    )


def test_applies_per_language_toxicity_thresholds(spark):
    edge_case_df = make_edge_case_documents(spark, "score", "rejected")
    model = toxicity.fit_toxicity_model(edge_case_df, make_edge_case_labels(spark))
    assert (
        fraction_matching(
            toxicity.score_toxicity(edge_case_df, model), "score BETWEEN 0 AND 1"
        )
        == 1
    )
    assert toxicity.score_toxicity(edge_case_df.limit(0), model).count() == 0
    untrained_model = toxicity.fit_toxicity_model(
        edge_case_df, make_edge_case_labels(spark).limit(0)
    )
    strict_model = toxicity.ToxicityModel(
        untrained_model.buckets, untrained_model.network, thresholds={"xx": 0.0}
    )
    scored_df = toxicity.score_toxicity(edge_case_df, strict_model).select(
        "lang", "score", "threshold", "rejected"
    )
    assert collect_sorted_rows(scored_df.distinct()) == [
        ("xx", 0, 0, True),
        (None, 0, 0.7, False),
    ]


def test_rare_language_thresholds_use_labels_outside_training_sample(spark):
    rng = Random(0)

    def make_text(word):
        filler = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(12)]
        return " ".join([*filler, word])

    # Synthetic data: "grobz" is always toxic; "zank" is toxic mainly in the rare languages.
    rare_langs = [f"rare{i}" for i in range(10)]
    english_cases = [("grobz", 1), ("hello", 0), ("zank", 1), ("zank", 0), ("zank", 0)]
    cases = [("en", *case) for case in english_cases] * 2_000 + [
        (lang, "zank", 1) for lang in rare_langs
    ] * 12
    rows = [
        (doc_id, make_text(word), lang, toxic)
        for doc_id, (lang, word, toxic) in enumerate(cases)
    ]
    train_df = literal_rows(
        spark, rows, "doc_id bigint, text string, lang string, toxic int"
    )
    model = toxicity.fit_toxicity_model(
        train_df, train_df, training.SampleLimits(rows=600)
    )
    test_data = [(make_text("zank"), lang) for lang in ("en", *rare_langs)]
    scored_df = toxicity.score_toxicity(
        literal_rows(spark, test_data, "text string, lang string"), model
    )
    assert collect_sorted_rows(scored_df.where("rejected").select("lang")) == [
        (lang,) for lang in rare_langs
    ]


def test_no_leakage_from_held_out_labels_or_unrelated_columns(spark, small, tmp_path):
    docs_df = queries.read(spark, small)
    labels_df = queries.read(spark, small, "labels")
    modified_dir = write_tables(
        tmp_path,
        documents=docs_df.withColumns(
            {
                "lang": F.expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)"),
                "source": F.lit(""),
            }
        ),
        labels=labels_df.withColumn(
            "toxic", F.expr("if(crc32(string(doc_id)) % 3 = 1, 1, toxic)")
        ),
    )
    for query in (queries.document_languages, queries.toxicity_scores):
        before, after = (
            collect_sorted_rows(query(spark, path)["doc_id", "score"])
            for path in (small, modified_dir)
        )
        assert dict(before) == pytest.approx(dict(after), abs=1e-6)


def test_classifies_quality_of_held_out_documents(docs, labels):
    model = quality.fit_quality_model(docs, labels.where("doc_id % 3 > 0"))
    held_out_df = quality.score_quality(
        docs.join(labels.where("doc_id % 3 = 0"), "doc_id"), model
    )
    base_passed_df = materialize(
        held_out_df.where("NOT base_failed").select("quality", "kept", "score")
    )
    assert fraction_matching(base_passed_df.where("quality = 1"), "kept") > 0.99
    assert fraction_matching(base_passed_df.where("quality = 0"), "kept") < 0.2
    assert (
        abs(base_passed_df.agg(F.avg(F.col("score") - F.col("quality"))).first()[0])
        < 0.02
    )


@pytest.mark.parametrize("rows", ["stored", "odd", "none"])
def test_quality_counts_match_reference_sql(spark, small, tmp_path, rows):
    repetition_rows = [
        (20, "a a a a"),
        (21, "a b c d a b c\n \n \na b\na b\na b\r"),
        (22, "é#|<x> $"),
    ]
    edge_case_df = make_edge_case_documents(spark, "kept", "n_words").unionByName(
        make_documents_df(spark, repetition_rows), True
    )
    tables = {
        "documents": edge_case_df.where(F.lit(rows == "odd")),
        "labels": make_edge_case_labels(spark),
    }
    input_dir = small if rows == "stored" else write_tables(tmp_path, **tables)
    verdicts_df = queries.quality_verdicts(spark, input_dir)
    assert_matches_sql(
        verdicts_df.drop("kept", "score"), expected.QUALITY_COUNTS, input_dir
    )
    assert verdicts_df.where(
        "kept AND base_failed OR score NOT BETWEEN 0 AND 1"
    ).isEmpty()
