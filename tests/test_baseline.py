"""End-to-end tests of the baseline pipeline's results, failure handling and restarts."""

import math
from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from newsift.jobs.baseline import BaselineRun, StageFailedError
from newsift.models import TFIDF
from newsift.plans import training
from newsift.sources.corpora import LabelledFile
from tests import brute_force
from tests.helpers import index_by_key, read_json


def get_statuses(reports):
    return [report.status for report in reports]


def test_all_models_match_reference_on_returned_split(spark, medium):
    rows = index_by_key(training.run_baseline(spark, medium), "row_id")
    claims = brute_force.load_valid_claims(medium)
    assert {key: row.label for key, row in rows.items()} == {
        k: c[1] for k, c in claims.items()
    }
    counts = Counter((row.label, row.split) for row in rows.values())
    assert counts == brute_force.expected_split_counts(
        row.label for row in rows.values()
    )
    train = [claims[key] for key, row in rows.items() if row.split == "train"]
    test = [row for row in rows.values() if row.split == "test"]
    texts = [claims[row.row_id][0] for row in test]

    embed_glove = partial(brute_force.mean_vectors, medium)
    embed_bert = partial(
        brute_force.run_inference, medium, name="first_token", max_length=64
    )
    expected = {
        "p_tfidf": brute_force.fit_reference_tfidf(train)(texts, clean=False),
        "p_glove": brute_force.fit_reference_model(train, embed_glove)(
            embed_glove(texts)
        ),
        "p_bert": brute_force.fit_reference_model(train, embed_bert)(
            embed_bert(texts, max_length=256)
        ),
    }
    for column, probabilities in expected.items():
        assert [row for row in rows.values() if row[column] is not None] == test
        np.testing.assert_allclose(
            [row[column] for row in test], probabilities, atol=0.005
        )


def test_restart_reuses_completed_stages(spark, awkward):
    rows = training.restart_baseline_run(spark, awkward).collect()
    total = len(brute_force.load_article_texts(awkward))
    holdout_count = math.ceil(0.3 * total)
    assert [row[:4] for row in rows] == [
        (1, "prepare", "done", total),
        (1, "tfidf_logreg", "done", total - holdout_count),
        (1, "glove_logreg", "failed", None),
        (1, "bert", "not_run", None),
        (1, "evaluate", "not_run", None),
        (2, "prepare", "reused", total),
        (2, "tfidf_logreg", "reused", total - holdout_count),
        (2, "glove_logreg", "done", total - holdout_count),
        (2, "bert", "done", total - holdout_count),
        (2, "evaluate", "done", math.ceil(holdout_count / 2)),
    ]
    assert [i for i, row in enumerate(rows) if row.val_accuracy is not None] == [
        1,
        6,
        7,
        8,
    ]
    assert rows[1].val_accuracy == rows[6].val_accuracy


def test_stages_rerun_on_changed_inputs_or_incomplete_output(spark, tmp_path):
    input_path = tmp_path / "claims.csv"
    output_dir = tmp_path / "run"
    input_path.write_text(
        "text,label\n" + "moon made of cheese,0\nrain fell today,1\n" * 10
    )
    run = BaselineRun(
        spark, LabelledFile(str(input_path)), str(output_dir), model_names=(TFIDF,)
    )
    assert get_statuses(run.run()) == ["done", "done", "done"]
    assert (
        read_json(output_dir / "reports" / "evaluation_summary.json")[TFIDF]["accuracy"]
        == 1
    )

    mtimes = {path: path.stat().st_mtime_ns for path in output_dir.rglob("*")}
    assert get_statuses(run.run()) == ["reused", "reused", "reused"]
    assert {path: path.stat().st_mtime_ns for path in output_dir.rglob("*")} == mtimes

    (output_dir / "models" / TFIDF / "model.json").write_text('{"kind": "tf')
    assert get_statuses(run.run()) == ["reused", "done", "done"]
    rescoring_run = replace(
        run, settings=run.settings.changed("scoring", clean_text=True)
    )
    assert get_statuses(rescoring_run.run()) == ["reused", "reused", "done"]

    input_path.write_text("text,label\n" + "only one class,0\n" * 10)
    with pytest.raises(StageFailedError, match="both classes") as exc_info:
        run.run()
    assert get_statuses(exc_info.value.reports) == ["done", "failed", "not_run"]
