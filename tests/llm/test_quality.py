import numpy as np
import pytest
from pyspark.sql.functions import col, when

from newsift.llm import queries
from newsift.llm.kernels.attention import FEATURES, PASSAGE_WORDS, AttentionModel
from newsift.llm.quality import fit_quality_model, score_quality
from newsift.session import create_small_dataframe
from tests.helpers import index_by_key
from tests.llm.made_up import make_documents, generate_text

SAMPLE_SCHEMA = "text string, label int"


def make_corrupted_text(seed, num_passages, corrupt_index):
    """Generate text in which only the passage at corrupt_index is corrupted."""
    passages = [
        generate_text(seed * 1000 + n, PASSAGE_WORDS) for n in range(num_passages)
    ]
    passages[corrupt_index] = passages[corrupt_index].replace(" ", "$$$ ")
    return " ".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(n, PASSAGE_WORDS * (1 + n % 20)), 1) for n in range(100)]
    rows += [
        (make_corrupted_text(n, 1 + n % 20, n // 20 % (1 + n % 20)), 0)
        for n in range(100)
    ]
    return fit_quality_model(
        create_small_dataframe(spark, [*rows, ("x", None)], SAMPLE_SCHEMA)
    )


def test_attention_identifies_corrupted_passage(spark, model):
    rows = [(1, make_corrupted_text(500, 25, 24)), (2, generate_text(501, 200_000))]
    results = index_by_key(score_quality(make_documents(spark, rows), model), "doc_id")
    assert results[1].score < 0.1 and results[2].score > 0.9
    assert results[1].attention[24] > 0.5 and sum(
        results[1].attention
    ) == pytest.approx(1)
    assert len(results[2].attention) == -(-200_000 // PASSAGE_WORDS)


def test_scores_null_and_empty_texts(spark, model):
    results = score_quality(
        make_documents(spark, [(1, None), (1, None), (None, "")]), model
    ).collect()
    assert [row.attention for row in results] == [[1.0]] * 3
    assert (
        len({round(row.score, 9) for row in results}) == 1
        and 0 <= results[0].score <= 1
    )
    assert score_quality(make_documents(spark, []), model).isEmpty()


def test_empty_training_set_gives_neutral_score(spark):
    empty_model = fit_quality_model(create_small_dataframe(spark, [], SAMPLE_SCHEMA))
    assert (
        score_quality(make_documents(spark, [(1, "text")]), empty_model).first().score
        == 0.5
    )


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.random((7, FEATURES))
    offsets = np.array([0, 1, 4, 7])
    labels = np.array([1, 0, 1])
    model = AttentionModel.fit(features, offsets, labels[:0])
    for weights in model.weights.values():
        weights += rng.normal(0, 0.3, weights.shape)

    def compute_loss():
        scores = model.forward(features, offsets)["scores"]
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(features, offsets, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-13
        )


def test_scores_held_out_documents_without_label_leakage(spark, medium, tmp_path):
    labels = queries.table(spark, medium, "labels")
    flipped_label = when(queries.held_out(5, 0), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.table(spark, medium, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = queries.quality_scores(spark, str(tmp_path))
    results = scores.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.predicted for row in results if row.quality]) > 0.95
    assert np.mean([row.predicted for row in results if not row.quality]) < 0.1
