"""End-to-end CLI tests, from raw files to predictions. All headlines are synthetic."""

import json

import pytest

from newsift.cli import main
from newsift.jobs.predict import REQUEST_SCHEMA
from newsift.session import session_options, create_small_dataframe
from tests import brute_force
from tests.helpers import read_json


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments, status=0):
        assert main([str(argument) for argument in arguments]) == status
        return json.loads(capsys.readouterr().out or "null")

    with session_options(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield run_command


@pytest.fixture
def inputs(tmp_path, small):
    (tmp_path / "fake.csv").write_text("title,text\n" + "Moon,made of cheese\n" * 10)
    (tmp_path / "true.csv").write_text("title,text\n" + "Rain,fell on Monday\n" * 10)
    (tmp_path / "vectors.txt").write_text("cheese 1 0\nrain 0 1\n")
    (tmp_path / "settings.toml").write_text("[tfidf]\nngram_max = 1\n")
    (tmp_path / "encoder").mkdir()
    vocab_rows = sorted(
        brute_force.table(small, "subword_vocab"), key=lambda row: row.piece_index
    )
    (tmp_path / "encoder" / "vocab.txt").write_bytes(
        "\n".join(row.piece for row in vocab_rows).encode()
    )
    onnx_bytes = brute_force.load_saved_model(small, "bert").network
    (tmp_path / "encoder" / "model.onnx").write_bytes(onnx_bytes)
    return tmp_path


def test_subcommands_run_pipeline_end_to_end(spark, run, inputs):
    data_args = ("--data", inputs / "data")
    model_args = ("--models", inputs / "models")
    vector_args = ("--vectors", inputs / "vectors")
    encoder_args = ("--encoder", inputs / "encoder")
    source_args = ("--fake-csv", inputs / "fake.csv", "--true-csv", inputs / "true.csv")
    assert run("prepare", *source_args, *data_args)["train"] == 14
    assert [row["section"] for row in run("check", *data_args)] == ["counts"] * 2 + [
        "preview"
    ] * 5
    run(
        "import-vectors",
        "--input",
        inputs / "vectors.txt",
        *vector_args,
        "--name",
        "toy",
        "--dim",
        2,
    )

    run(
        "--config",
        inputs / "settings.toml",
        "train-tfidf",
        *data_args,
        *model_args,
        "--C",
        8,
    )
    saved_settings = read_json(inputs / "models" / "tfidf_logreg" / "model.json")[
        "training"
    ]["settings"]
    assert (saved_settings["c"], saved_settings["ngram_max"]) == (8, 1)
    run("train-word-vectors", *data_args, *model_args, *vector_args)
    run("train-encoder-head", *data_args, *model_args, *encoder_args)

    summary = run(
        "evaluate",
        *data_args,
        *model_args,
        *vector_args,
        "--reports",
        inputs / "reports",
    )
    assert [metrics["accuracy"] for metrics in summary.values()] == [1, 1, 1]
    for model in ("tfidf", "glove", "bert"):
        request_args = ("--model", model, "--text", "Moon made of cheese")
        prediction = run("predict", *model_args, *vector_args, *request_args)
        assert prediction["label_name"] == "FAKE" and prediction["score"] > 0.5

    requests_df = create_small_dataframe(
        spark, [(1, "bert", "rain"), (2, "other", "rain")], REQUEST_SCHEMA
    )
    requests_df.write.parquet(str(inputs / "requests"))
    outcome_counts = run(
        "answer",
        "--input",
        inputs / "requests",
        *model_args,
        "--output",
        inputs / "out",
    )
    assert outcome_counts == {"scored": 1, "unknown_model": 1}
    watch_args = ("--input", inputs / "requests", "--output", inputs / "live")
    assert run("watch-requests", *watch_args, *model_args) == outcome_counts


def test_settings_file_configures_paths_columns_and_hyperparameters(run, tmp_path):
    (tmp_path / "in.csv").write_text(
        "body,rating\n" + "moon cheese,fake\nrain fell,true\n" * 10
    )
    (tmp_path / "settings.yaml").write_text(
        f"seed: 7\npaths:\n  processed_dir: {tmp_path}/d\n  models_dir: '{tmp_path}/m'\n"
        f'  reports_dir: "{tmp_path}/r"\n\ndata:\n  text_col: body\n  label_col: stars  # wrong\n'
        "  test_size: 0.35\n  max_samples: null\ntfidf:\n  C: 2e0\nbert:\n  fp16: false\n"
    )
    config_args = ("--config", tmp_path / "settings.yaml")
    source_args = ("--input", tmp_path / "in.csv")
    run(*config_args, "prepare", *source_args, status=1)
    assert (
        run(*config_args, "prepare", *source_args, "--label-col", "rating")["test"] == 7
    )
    run(*config_args, "train-tfidf")
    assert (
        read_json(tmp_path / "m/tfidf_logreg/model.json")["training"]["settings"]["c"]
        == 2
    )
    assert run(*config_args, "evaluate") == read_json(
        tmp_path / "r/evaluation_summary.json"
    )


def test_watch_uploads_processes_each_file_once(run, tmp_path):
    (tmp_path / "in").mkdir()
    for count in (1, 2):
        (tmp_path / "in" / f"{count}.csv").write_text("text,label\nrain,true\n")
        totals = run(
            "watch-uploads", "--input", tmp_path / "in", "--output", tmp_path / "out"
        )
        assert (totals["files"], totals["real_count"]) == (count, count)


def test_failures_return_nonzero_exit_code_and_log_error(run, inputs, caplog):
    run(
        "prepare",
        "--fake-csv",
        inputs / "fake.csv",
        "--data",
        inputs / "data",
        status=1,
    )
    run("predict", "--models", inputs / "models", "--text", "x", status=1)
    run("run", "--input", inputs / "fake.csv", "--output", inputs / "run", status=1)
    for message in (
        "must be given together",
        "no saved model",
        "stage 'prepare' failed",
    ):
        assert message in caplog.text
