"""Tests for settings files and input change detection between runs."""

import math
from collections import Counter

import numpy as np
import pytest

from newsift.errors import SettingsError
from newsift.plans import training
from newsift.settings import Settings
from newsift.sources import files
from tests import brute_force
from tests.helpers import index_by_key


def test_yaml_and_toml_parse_to_equal_settings():
    yaml = "seed: 1\ndata:\n  text_col: 'a #1'\n  stratify: False\nglove:\n  max_iter: 9 # few\n"
    toml = "split = {seed = 1, stratify = false}\ndata.text_col = 'a #1'\n"
    assert Settings.from_yaml(yaml) == Settings.from_toml(
        toml + "word_vectors.max_iterations = 9"
    )


@pytest.mark.parametrize(
    "text", ["tfidf:\n  - 1", "tfidf: {C: 1}", "  C: 1", "tfidf:\n  D: 1"]
)
def test_rejects_unsupported_settings(text):
    with pytest.raises(SettingsError):
        Settings.from_yaml(text)


def test_claims_pipeline_applies_settings_file(spark, medium):
    rows = index_by_key(training.run_from_settings_file(spark, medium), "row_id")
    assert {
        key: row[1:3] for key, row in rows.items()
    } == brute_force.load_valid_claims(medium)
    holdout_count = math.ceil(3 * len(rows) / 8)
    split_sizes = Counter(row.split for row in rows.values())
    assert (split_sizes["train"], split_sizes["test"]) == (
        len(rows) - holdout_count,
        math.ceil(2 * holdout_count / 3),
    )
    assert all((row.p_real is None) == (row.split != "test") for row in rows.values())

    train, test = (
        [row for row in rows.values() if row.split == split]
        for split in ("train", "test")
    )
    idf = brute_force.fit_idf([row.text for row in train])

    def build_features(split_rows, clean):
        vectors = [
            brute_force.normalized_tfidf(row.text, idf, clean) for row in split_rows
        ]
        return np.array([[vector.get(term, 0) for term in idf] for vector in vectors])

    labels = np.array([row.label for row in train])
    weights, intercept = brute_force.fit_logistic_regression(
        build_features(train, True), labels, c=1
    )
    expected = brute_force.sigmoid(build_features(test, False) @ weights + intercept)
    np.testing.assert_allclose([row.p_real for row in test], expected, atol=0.01)


def test_same_size_edit_changes_directory_fingerprint(spark, tmp_path):
    (tmp_path / "part").mkdir()
    (tmp_path / "part" / "a.csv").write_text("text,label\nx,1\n")
    original_fingerprint = files.compute_fingerprint(spark, str(tmp_path))
    assert files.compute_fingerprint(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "part" / "a.csv").write_text("text,label\nx,0\n")
    assert files.compute_fingerprint(spark, str(tmp_path)) != original_fingerprint
