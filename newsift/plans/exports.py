"""Export source tables as input files for the file-based jobs."""

from __future__ import annotations

from functools import partial

from newsift.models.sequence import write_encoder
from newsift.plans.tables import Tables
from newsift.session import run_concurrently
from newsift.sources.corpora import ClassFiles, LabelledFile, UploadFolder
from newsift.sources.csv_files import write_csv
from newsift.sources.uploads import export_uploads


def export_csv(tables: Tables, name: str, folder: str) -> dict[str, str]:
    """Write a table to ``folder/name`` as CSV and return its column types."""
    rows = tables.scan(name)
    write_csv(rows, f"{folder}/{name}")
    return dict(rows.dtypes)


def export_article_files(tables: Tables, folder: str) -> ClassFiles:
    """Export the fake and real article tables as CSV."""
    names = ("fake_articles", "real_articles")
    fake_dtypes, real_dtypes = run_concurrently(
        tables.spark, [partial(export_csv, tables, n, folder) for n in names]
    )
    return ClassFiles(
        *(f"{folder}/{name}" for name in names),
        "article_id",
        {**fake_dtypes, **real_dtypes},
    )


def export_claim_file(tables: Tables, folder: str) -> LabelledFile:
    """Export the labelled claims as CSV."""
    dtypes = export_csv(tables, "labelled_claims", folder)
    return LabelledFile(
        f"{folder}/labelled_claims", "claim_text", "verdict", "row_id", dtypes
    )


def upload_folder(tables: Tables, folder: str) -> UploadFolder:
    """Export each upload as its original file under ``folder/uploads``."""
    export_uploads(tables.uploads(), f"{folder}/uploads")
    return UploadFolder(f"{folder}/uploads")


def encoder_folder(tables: Tables, folder: str) -> str:
    """Export the saved sequence model's network and vocabulary, and return the output path."""
    write_encoder(tables.spark, tables.registry().encoder(), f"{folder}/encoder")
    return f"{folder}/encoder"
