"""Check the ML jobs against NumPy baselines. All notes defined here are synthetic."""

import json
import math
import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from earlybell.learning.calibration import weight_calibration
from earlybell.learning.clusters import cluster_students, engagement_clusters
from earlybell.learning.predictors import (
    note_text_risk_model,
    predict,
    profile_features,
    quiz_score_forecast,
    reengagement_model,
)
from earlybell.learning.uplift import estimate_uplift
from earlybell.learning.validation import read_tracked
from earlybell.scoring.risk import COMPONENT_COLUMNS
from earlybell.settings import COURSE_SETTINGS
from earlybell.sources.tables import EXPORT_COLUMNS, OUTCOMES
from tests.support import (
    assert_same_rows,
    run_reference_query,
    frame,
    collect_dicts,
    read_table_rows,
    write_tables,
)

COMPONENTS = list(COMPONENT_COLUMNS)
MODELS = [reengagement_model, quiz_score_forecast, note_text_risk_model]


def load_tracked_students(data_dir):
    outcomes_pdf = (
        pd.DataFrame(read_table_rows(data_dir, OUTCOMES))
        .set_index("student_id")
        .astype(float)
    )
    students_pdf = (
        pd.DataFrame(run_reference_query("score_students", data_dir))
        .set_index("student_id")
        .join(outcomes_pdf)
    )
    return students_pdf.assign(held_out=students_pdf.index.str.endswith(("0", "1")))


def collect_estimates(predictions_df):
    return pd.Series({row.student_id: row[-1] for row in predictions_df.collect()})


def split(students_pdf, label_col):
    labelled_pdf = students_pdf[students_pdf[label_col].notna()]
    return labelled_pdf[~labelled_pdf.held_out], labelled_pdf[labelled_pdf.held_out]


def auc(labels, scores):
    scores = scores[labels.index]
    return (
        np.sign(
            np.subtract.outer(scores[labels == 1].values, scores[labels == 0].values)
        ).mean()
        + 1
    ) / 2


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_calibration_converges_to_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    students_pdf = load_tracked_students(data_dir).dropna(subset="disengaged")
    features = np.c_[students_pdf[COMPONENTS] / 100, np.ones(len(students_pdf))]
    l2_penalty = np.diag([0.001] * 4 + [0])
    coefs = np.zeros(5)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ coefs))
        gradient = (
            features.T @ (probs - students_pdf.disengaged) / len(students_pdf)
            + l2_penalty @ coefs
        )
        coefs -= np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features / len(students_pdf)
            + l2_penalty,
            gradient,
        )

    terms = weight_calibration(spark, data_dir).collect()
    clipped_coefs = coefs[:4].clip(0)
    assert [term.term for term in terms] == [
        "attendance",
        "practice",
        "trend",
        "notes",
        "intercept",
    ]
    assert [term.coefficient for term in terms] == pytest.approx(coefs, abs=1e-7)
    assert [term.suggested_weight for term in terms] == pytest.approx(
        [*clipped_coefs / clipped_coefs.sum(), None], abs=1e-7
    )
    assert {term.students for term in terms} == {len(students_pdf)}


def test_calibration_requires_both_classes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, student_metadata=[(1, "S2")], student_outcomes=[("S2", 1, 1, True)]
    )
    assert weight_calibration(spark, data_dir).isEmpty()


def test_recovers_known_uplift_despite_selection_bias(spark):
    rng = random.Random(6)
    students = [("failed", 1, 0, True, 99.0)]
    for band in rng.choices([2, 3, 4, 5], k=4000):
        followed_up = rng.random() < 1.4 - band / 4
        students.append(
            (
                "failed",
                band,
                0,
                followed_up,
                6 * band + 4 * followed_up + rng.gauss(0, 5),
            )
        )
    schema = "first_quiz string, quiz_band int, attendance_band int, followed_up boolean, gain double"
    uplift = (
        estimate_uplift(frame(spark, students, schema))
        .where("first_quiz = 'ALL'")
        .first()
    )
    assert uplift.raw_difference < 0 and uplift.compared == uplift.followed_up - 1
    assert abs(uplift.adjusted_difference - 4) < 3 * uplift.standard_error < 1


def test_clustering_converges(spark, any_dir):
    points = {
        row["student_id"]: [row[name] for name in COMPONENTS]
        for row in run_reference_query("score_students", any_dir)
    }
    rows = engagement_clusters(spark, any_dir).collect()
    centroids = {row.cluster: row.centre for row in rows}
    assert len(rows) == len(points) and set(centroids) == (
        set(range(1, 7)) if points else set()
    )
    for row in rows:
        distances = {
            cluster: math.dist(points[row.student_id], centroid)
            for cluster, centroid in centroids.items()
        }
        assert (
            row.distance
            == pytest.approx(distances[row.cluster])
            == min(distances.values())
        )
    for cluster, centroid in centroids.items():
        members = [points[row.student_id] for row in rows if row.cluster == cluster]
        assert centroid == pytest.approx(np.mean(members, axis=0), abs=0.5)


@pytest.mark.parametrize("distinct", [1, 4, 7])
def test_no_empty_clusters_with_few_distinct_points(spark, distinct):
    rows = [(f"S{i}", "LOW", min(i, distinct - 1) / 100, 0, 0, 0) for i in range(500)]
    schema = ", ".join(
        [
            "student_id string",
            "risk_level string",
            *(f"{name} double" for name in COMPONENTS),
        ]
    )
    clustered_df = cluster_students(frame(spark, rows, schema))
    assert {row.cluster for row in clustered_df.collect()} == set(
        range(1, min(distinct, 6) + 1)
    )


def test_reengagement_model_outperforms_risk_score_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    probs = collect_estimates(
        reengagement_model(spark, sample_dir, output_dir=str(tmp_path))
    )
    _, holdout_pdf = split(load_tracked_students(sample_dir), "re_engaged")
    assert auc(holdout_pdf.re_engaged, probs) > auc(
        holdout_pdf.re_engaged, -holdout_pdf.risk_score
    )
    assert probs[holdout_pdf.index].mean() == pytest.approx(
        holdout_pdf.re_engaged.mean(), abs=0.1
    )

    metrics = json.loads((tmp_path / "reengagement" / "quality.json").read_text())
    assert metrics["auc"] == pytest.approx(auc(holdout_pdf.re_engaged, probs), abs=1e-4)
    loaded_model = PipelineModel.load(str(tmp_path / "reengagement" / "model"))
    students_df = read_tracked(spark, sample_dir, COURSE_SETTINGS).withColumn(
        "features", profile_features(COURSE_SETTINGS)
    )
    assert collect_estimates(
        predict(loaded_model, students_df, "chance")
    ).to_dict() == pytest.approx(probs.to_dict())


def test_quiz_forecast_outperforms_linear_baseline(spark, sample_dir):
    train_pdf, holdout_pdf = split(load_tracked_students(sample_dir), "quiz2_score")

    def build_features(students_pdf):
        imputed_quiz1 = students_pdf.quiz1_score.fillna(train_pdf.quiz1_score.mean())
        return np.c_[
            students_pdf[COMPONENTS], imputed_quiz1, np.ones(len(students_pdf))
        ]

    baseline = (
        build_features(holdout_pdf)
        @ np.linalg.lstsq(build_features(train_pdf), train_pdf.quiz2_score)[0]
    )
    forecast = collect_estimates(quiz_score_forecast(spark, sample_dir))[
        holdout_pdf.index
    ]
    assert np.linalg.norm(forecast - holdout_pdf.quiz2_score) < np.linalg.norm(
        baseline - holdout_pdf.quiz2_score
    )


def test_note_model_auc_is_competitive_with_mean_word_rate_baseline(spark, sample_dir):
    words_by_student = defaultdict(set)
    for note in run_reference_query("clean_notes", sample_dir):
        if note["note_text"] is not None:
            words_by_student[note["student_id"]] |= set(
                re.findall(r"[^\W\d_]+", note["note_text"].lower())
            )
    students_pdf = load_tracked_students(sample_dir).join(
        pd.Series(words_by_student, name="word"), how="inner"
    )
    train_pdf, holdout_pdf = split(students_pdf, "disengaged")
    word_rates = train_pdf.explode("word").groupby("word").disengaged.mean()
    baseline = (
        holdout_pdf.word.explode()
        .map(word_rates)
        .groupby(level=0)
        .mean()
        .fillna(train_pdf.disengaged.mean())
    )

    probs = collect_estimates(note_text_risk_model(spark, sample_dir))
    assert set(probs.index) == set(students_pdf.index)
    assert (
        auc(holdout_pdf.disengaged, probs)
        > auc(holdout_pdf.disengaged, baseline) - 0.02
    )


@pytest.mark.parametrize("model", MODELS)
def test_holdout_labels_do_not_leak_into_predictions(spark, odd_dir, tmp_path, model):
    overrides = {"quiz2_score": 0, "disengaged": True, "re_engaged": False}
    tables = {
        name: read_table_rows(odd_dir, name) for name in (*EXPORT_COLUMNS, OUTCOMES)
    }
    tables[OUTCOMES] = [
        row | overrides if row["student_id"].endswith(("0", "1")) else row
        for row in tables[OUTCOMES]
    ]
    relabelled_dir = write_tables(tmp_path, **tables)
    assert_same_rows(
        model(spark, relabelled_dir).drop(*overrides),
        collect_dicts(model(spark, odd_dir).drop(*overrides)),
    )


@pytest.mark.parametrize(("model", "highest"), list(zip(MODELS, [1, 100, 1])))
@pytest.mark.parametrize("labelled", [0, 1, 2])
def test_models_predict_with_little_or_no_training_data(
    spark, tmp_path, model, highest, labelled
):
    outcomes = [("S2", 50, 0, False, False), ("S3", 50, 100, True, True)][:labelled]
    roster = [(line_no, f"S{line_no}") for line_no in range(1, 5)]
    notes = [
        (line_no, None, student_id, None, None, "late" if line_no < 4 else "42")
        for line_no, student_id in roster
    ]
    data_dir = write_tables(
        tmp_path,
        student_metadata=roster,
        facilitator_notes=notes,
        student_outcomes=outcomes,
    )
    estimates = collect_estimates(model(spark, data_dir))
    assert len(estimates) == 4 and estimates.between(0, highest).all()


def test_saved_note_model_scores_raw_text_and_learns_from_notes_without_tokens(
    spark, tmp_path
):
    students = [(line_no, f"S{line_no}5") for line_no in range(60)]
    notes = [
        (line_no, None, student_id, None, None, "0/10 !!" if line_no % 2 else "Fine")
        for line_no, student_id in students
    ]
    outcomes = [
        (student_id, None, None, line_no % 2 == 1) for line_no, student_id in students
    ]
    tables = {
        "student_metadata": students,
        "facilitator_notes": notes,
        "student_outcomes": outcomes,
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    prob_by_label = dict(
        note_text_risk_model(spark, data_dir, str(tmp_path))
        .select("disengaged", "probability")
        .collect()
    )
    assert 0 < prob_by_label[False] < 0.5 < prob_by_label[True]

    new_notes_df = frame(
        spark,
        [("a", "FINE, fine."), ("b", "??"), ("b", None)],
        "student_id string, note_text string",
    )
    predictions = (
        PipelineModel.load(str(tmp_path / "note_text_risk" / "model"))
        .transform(new_notes_df)
        .collect()
    )
    assert [row.estimate[1] for row in sorted(predictions)] == pytest.approx(
        [prob_by_label[False], prob_by_label[True]]
    )


def test_saved_quiz_model_reproduces_forecasts(spark, sample_dir, tmp_path):
    forecast_df = quiz_score_forecast(
        spark, sample_dir, output_dir=str(tmp_path)
    ).select("student_id", "predicted_score")
    students_df = read_tracked(spark, sample_dir, COURSE_SETTINGS).select(
        "student_id", profile_features(COURSE_SETTINGS).alias("features")
    )
    predictions = predict(
        PipelineModel.load(str(tmp_path / "quiz_forecast" / "model")),
        students_df,
        "score",
    ).collect()
    assert {
        row.student_id: min(max(row.score, 0), 100) for row in predictions
    } == pytest.approx(dict(forecast_df.collect()))
