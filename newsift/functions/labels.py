"""Binary class labels and expressions for parsing and validating them."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, trim, when

from newsift.functions.fields import null_if_missing

FAKE, REAL = 0, 1
CLASS_NAMES = {FAKE: "FAKE", REAL: "REAL"}

# Maps label strings in source files to class labels.
LABEL_WORDS = {"fake": FAKE, "false": FAKE, "true": REAL, "real": REAL}


def parse_label(value: Column, words: Mapping[str, int] = LABEL_WORDS) -> Column:
    """Parse a value into a class label, returning null if it is not recognized.

    Accepts the keys of ``words`` (ASCII case-insensitive), and 0 or 1 with optional decimal zeros.
    Leading and trailing spaces are ignored. Numeric and boolean columns are also supported.
    """
    trimmed = trim(value.cast("string"))

    def matches_label(label: int) -> Column:
        patterns = [
            re.escape(word) for word, word_label in words.items() if word_label == label
        ]
        patterns.append(rf"{label}(?:\.0+)?")
        return trimmed.rlike(rf"(?i)\A(?:{'|'.join(patterns)})\z")

    return when(matches_label(FAKE), FAKE).when(matches_label(REAL), REAL)


def label_status(value: Column, words: Mapping[str, int] = LABEL_WORDS) -> Column:
    """Return a raw label's validation status: ``missing``, ``ok`` or ``invalid``."""
    return (
        when(null_if_missing(value.cast("string")).isNull(), "missing")
        .when(parse_label(value, words).isNotNull(), "ok")
        .otherwise("invalid")
    )


def label_name(label: Column) -> Column:
    """Map 0 to FAKE, 1 to REAL and any other value to null."""
    return when(label == FAKE, CLASS_NAMES[FAKE]).when(label == REAL, CLASS_NAMES[REAL])


def is_labelled(label_col: str = "label") -> Column:
    """Check whether a row has a valid class label (0 or 1)."""
    return col(label_col).isin(FAKE, REAL)
