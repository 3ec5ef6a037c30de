"""Command-line interface: ``python -m newsift COMMAND``. Each command prints a JSON report."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from newsift.errors import NewsiftError, SettingsError
from newsift.jobs import train
from newsift.jobs.baseline import BaselineRun
from newsift.jobs.evaluate import evaluate, evaluate_files
from newsift.jobs.predict import (
    OFFERED_MODELS,
    REQUEST_SCHEMA,
    RequestRouter,
    run_batch_predictions,
)
from newsift.jobs.prepare import prepare
from newsift.models import GLOVE, MODEL_NAMES, ModelStore
from newsift.models.sequence import read_encoder
from newsift.operators import corpus
from newsift.session import build_session, create_small_dataframe
from newsift.settings import Settings
from newsift.sources import files
from newsift.sources.corpora import ClassFiles, CorpusSource, LabelledFile, UploadFolder
from newsift.sources.parquet import read_table
from newsift.sources.split_store import read_splits
from newsift.sources.vector_file import (
    import_word_vectors,
    read_lines,
    read_word_vectors,
)
from newsift.streaming.corpus import IngestUploads
from newsift.streaming.job import StreamingJob, read_parquet_stream
from newsift.streaming.requests import ScoreRequests

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace, Settings], object]

MODEL_CHOICES = {**OFFERED_MODELS, "glove": GLOVE}


def _build_source(args: Namespace, settings: Settings) -> CorpusSource:
    if bool(args.fake_csv) != bool(args.true_csv):
        raise SettingsError("--fake-csv and --true-csv must be given together")
    if args.fake_csv:
        return ClassFiles(args.fake_csv, args.true_csv, args.id_col)
    if args.uploads:
        return UploadFolder(args.uploads)
    return LabelledFile(
        args.input, settings.data.text_col, settings.data.label_col, args.id_col
    )


def _splits(spark: SparkSession, settings: Settings) -> DataFrame:
    return read_splits(spark, settings.paths.processed_dir, spread=True)


def _build_model_store(
    spark: SparkSession, args: Namespace, settings: Settings
) -> ModelStore:
    vectors = read_word_vectors(spark, args.vectors) if args.vectors else None
    return ModelStore(spark, settings.paths.models_dir, vectors)


def _prepare(spark: SparkSession, args: Namespace, settings: Settings) -> object:
    """Turn labelled CSV files into train, val and test splits."""
    source = _build_source(args, settings)
    return prepare(spark, source, settings.paths.processed_dir, settings.split).counts


def _preview_train_split(
    spark: SparkSession, args: Namespace, settings: Settings
) -> object:
    """Show the label counts and the first rows of the train split."""
    train_df = corpus.filter_split(
        read_splits(spark, settings.paths.processed_dir), "train"
    )
    id_cols = [name for name in train_df.columns if name not in ("text", "label")]
    overview = corpus.overview(train_df, [*id_cols, "label"]).orderBy(
        "section", "place"
    )
    return [row.asDict() for row in overview.collect()]


def _import_vectors(spark: SparkSession, args: Namespace, settings: Settings) -> object:
    """Load a word-vector text file into a table."""
    vectors = import_word_vectors(
        read_lines(spark, args.input), args.name, args.dim, args.vectors
    )
    return {"vector_name": args.name, "dim": args.dim, "words": vectors.count()}


def _train_tfidf(spark: SparkSession, args: Namespace, settings: Settings) -> object:
    """Train the TF-IDF classifier."""
    config = settings.changed("tfidf", c=args.c).tfidf
    return train.train_tfidf(
        _splits(spark, settings), settings.paths.models_dir, config
    ).metrics


def _train_word_vectors(
    spark: SparkSession, args: Namespace, settings: Settings
) -> object:
    """Train the classifier over mean word vectors."""
    config = settings.changed("word_vectors", c=args.c).word_vectors
    vectors = read_word_vectors(spark, args.vectors)
    splits = _splits(spark, settings)
    return train.train_word_vectors(
        splits, vectors, settings.paths.models_dir, config
    ).metrics


def _train_encoder_head(
    spark: SparkSession, args: Namespace, settings: Settings
) -> object:
    """Train a binary classification head on a frozen encoder."""
    config = settings.changed("encoder", c=args.c).encoder
    encoder = read_encoder(spark, args.encoder)
    splits = _splits(spark, settings)
    return train.train_encoder_head(
        splits, encoder, settings.paths.models_dir, config
    ).metrics


def _evaluate(spark: SparkSession, args: Namespace, settings: Settings) -> object:
    """Compare the saved models on the test split, or on a folder of labelled CSV files."""
    store = _build_model_store(spark, args, settings)
    reports_dir = settings.paths.reports_dir
    if args.uploads:
        return evaluate_files(
            args.uploads, store, reports_dir, settings.scoring
        ).summary
    return evaluate(
        _splits(spark, settings), store, reports_dir, settings.scoring
    ).summary


def _predict(spark: SparkSession, args: Namespace, settings: Settings) -> object:
    """Classify a single text."""
    model = _build_model_store(spark, args, settings).load(MODEL_CHOICES[args.model])
    request = create_small_dataframe(
        spark, [(args.model, args.text)], "model string, text string"
    )
    return model.for_scoring(settings.scoring).predict(request).first().asDict()


def _answer(spark: SparkSession, args: Namespace, settings: Settings) -> object:
    """Score a Parquet table of requests, routing each to its requested model."""
    files.require_path(spark, args.input, "requests")
    requests = read_table(spark, args.input, REQUEST_SCHEMA)
    store = ModelStore(spark, settings.paths.models_dir)
    results = run_batch_predictions(requests, store, args.output, settings.scoring)
    return dict(results.groupBy("status").count().collect())


def _run_streaming_job(
    job: StreamingJob, stream: DataFrame, trigger_interval: str | None
) -> DataFrame:
    if trigger_interval:
        job.wait_for(job.start(stream, trigger_interval))
    else:
        job.catch_up(stream)
    return job.result()


def _watch_requests(spark: SparkSession, args: Namespace, settings: Settings) -> object:
    """Stream requests from a folder of Parquet files and score each request once."""
    files.require_path(spark, args.input, "folder")
    router = RequestRouter(
        ModelStore(spark, settings.paths.models_dir), settings.scoring
    )
    stream = read_parquet_stream(spark, args.input, REQUEST_SCHEMA)
    results = _run_streaming_job(
        ScoreRequests(spark, args.output, router), stream, args.every
    )
    return dict(results.groupBy("status").count().collect())


def _watch_uploads(spark: SparkSession, args: Namespace, settings: Settings) -> object:
    """Ingest labelled CSV files into a corpus as they arrive in a folder."""
    files.require_path(spark, args.input, "folder")
    job = IngestUploads(spark, args.output)
    ingest_log = _run_streaming_job(job, job.watch(args.input), args.every)
    totals = [
        F.sum(name).alias(name)
        for name in ingest_log.columns
        if name.endswith("_count")
    ]
    return ingest_log.agg(count("*").alias("files"), *totals).first().asDict()


def _run(spark: SparkSession, args: Namespace, settings: Settings) -> object:
    """Prepare, train and evaluate, reusing stages completed by a previous run."""
    source = _build_source(args, settings)
    names = tuple(name for name in MODEL_NAMES if name not in args.skip)
    pipeline = BaselineRun(
        spark, source, args.output, args.vectors, args.encoder, settings, names
    )
    return [report._asdict() for report in pipeline.run()]


_OPTIONS = {
    "--data": {"dest": "processed_dir", "help": "folder of the prepared splits"},
    "--models": {"dest": "models_dir", "help": "folder of the saved models"},
    "--reports": {"dest": "reports_dir", "help": "folder for the summary"},
    "--vectors": {
        "help": "folder of imported word vectors, or a Parquet table of them"
    },
    "--encoder": {"help": "folder with model.onnx and vocab.txt or vocab.json"},
    "--input": {"required": True, "help": "the file or folder to read"},
    "--output": {"required": True, "help": "the folder to write to"},
    "--C": {"dest": "c", "type": float, "help": "inverse strength of the penalty"},
    "--every": {
        "help": "keep watching, with a batch at this interval, such as '1 minute'"
    },
}


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--input", help="one CSV file or folder with a text and a label column"
    )
    group.add_argument(
        "--uploads", help="a folder of CSV files whose headers may differ"
    )
    group.add_argument("--fake-csv", help="the CSV file or folder of the FAKE articles")
    parser.add_argument(
        "--true-csv", help="the CSV file or folder of the REAL articles"
    )
    parser.add_argument("--text-col", help="the text column of --input")
    parser.add_argument("--label-col", help="the label column of --input")
    parser.add_argument(
        "--id-col", help="a column of distinct ids; else records are numbered"
    )
    parser.add_argument("--max-samples", type=int, help="draw at most this many rows")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="newsift", description="Class news as FAKE or REAL."
    )
    parser.add_argument(
        "--config", help="a TOML or YAML file of settings, which options override"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    _add_source_options(add_command("prepare", _prepare, "--data"))
    add_command("check", _preview_train_split, "--data")
    vectors_parser = add_command("import-vectors", _import_vectors, "--input")
    vectors_parser.add_argument(
        "--vectors", required=True, help="the folder to write to"
    )
    vectors_parser.add_argument(
        "--name", required=True, help="the name that models will record"
    )
    vectors_parser.add_argument("--dim", type=int, default=100, help="numbers per word")
    add_command("train-tfidf", _train_tfidf, "--data", "--models", "--C")
    add_command(
        "train-word-vectors",
        _train_word_vectors,
        "--data",
        "--models",
        "--vectors",
        "--C",
    )
    add_command(
        "train-encoder-head",
        _train_encoder_head,
        "--data",
        "--models",
        "--encoder",
        "--C",
    )
    eval_parser = add_command(
        "evaluate", _evaluate, "--data", "--models", "--reports", "--vectors"
    )
    eval_parser.add_argument(
        "--uploads", help="a folder of CSV files to use instead of the test split"
    )
    predict_parser = add_command("predict", _predict, "--models", "--vectors")
    predict_parser.add_argument("--model", choices=MODEL_CHOICES, default="tfidf")
    predict_parser.add_argument("--text", required=True)
    add_command("answer", _answer, "--input", "--models", "--output")
    add_command(
        "watch-requests", _watch_requests, "--input", "--models", "--output", "--every"
    )
    add_command("watch-uploads", _watch_uploads, "--input", "--output", "--every")
    run_parser = add_command("run", _run, "--output", "--vectors", "--encoder")
    run_parser.add_argument(
        "--skip", nargs="+", choices=MODEL_NAMES, default=[], help="models to omit"
    )
    _add_source_options(run_parser)
    return parser


def _settings(spark: SparkSession, args: Namespace) -> Settings:
    """Resolve settings: CLI options override the config file, which overrides the defaults."""
    settings = Settings()
    if path := args.config:
        uri = path if urlsplit(path).scheme else f"file://{Path(path).resolve()}"
        files.require_path(spark, uri, "settings file")
        parse = (
            Settings.from_yaml
            if path.endswith((".yaml", ".yml"))
            else Settings.from_toml
        )
        settings = parse(files.read_bytes(spark, uri).decode())
    for section in ("paths", "data", "split"):
        overrides = {
            name: getattr(args, name, None) for name in vars(getattr(settings, section))
        }
        settings = settings.changed(section, **overrides)
    return settings


def execute(argv: Sequence[str] | None, spark: SparkSession | None = None) -> object:
    """Run a command and return its report, creating a Spark session if none is given."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session()
    return args.command(spark, args, _settings(spark, args))


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 1 for an error the user can fix."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("newsift").setLevel(logging.INFO)
    try:
        report = execute(argv)
    except NewsiftError as error:
        log.error("%s", error)
        return 1
    print(json.dumps(report, indent=2))
    return 0
