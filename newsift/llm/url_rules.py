"""URL allow and block rules, matched in a single pass by a bit-parallel wildcard automaton."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, translate

from newsift.llm.frames import require, broadcast_model, with_text_columns
from newsift.llm.kernels.shift_and import NO_MATCH, Automaton
from newsift.llm.kernels.texts import Texts

ALLOW, BLOCK = "allow", "block"
# Limits the size of the broadcast masks, which take up to 128 bytes per byte of rule pattern.
MAX_RULE_BYTES = 1_000_000

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule whose ``host/path`` matches a host, its subdomains and a path prefix.

    Both parts support the wildcards ``?`` and ``*``, which do not match ``/``. The path also
    supports ``**``.
    """

    verdict: str
    pattern: str

    def globs(self) -> list[str]:
        """Expand the rule into glob patterns that match a full canonical URL."""
        host, slash, path = self.pattern.partition("/")
        host = host.encode().lower().decode()
        suffixes = [f"/{path}**"] if slash else ["", "/**"]
        return [
            f"{prefix}{host}{suffix}" for prefix in ("", "*.") for suffix in suffixes
        ]


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: after the first ``://``, up to ``/``, ``?`` or ``#``."""
    host = regexp_extract(url, _HOST_PATH_PATTERN, 1)
    return coalesce(
        translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), lit("")
    )


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return coalesce(regexp_extract(url, _HOST_PATH_PATTERN, 2), lit(""))


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the longest matching ``rule`` and the ``verdict``.

    Ties in length go to block rules, then to the rule listed first. If no rule matches, ``rule``
    is null and the verdict is ``default``. A URL that is null or lacks ``://`` has an empty host
    and path. Returns one row per input row, based only on that row's URL, without a shuffle.
    """
    verdicts = {default, *(rule.verdict for rule in rules)}
    require(verdicts <= {ALLOW, BLOCK}, "a verdict must be allow or block")
    require(
        sum(len(rule.pattern) for rule in rules) <= MAX_RULE_BYTES,
        "the rules are too long",
    )
    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.pattern), rule.verdict != BLOCK)
    )
    globs = [(glob, rule) for rule in rules_by_priority for glob in rule.globs()]
    rules_broadcast = broadcast_model(
        pages.sparkSession,
        (
            Automaton.of([glob for glob, _ in globs]),
            pa.array([rule.pattern for _, rule in globs], pa.string()),
            pa.array([rule.verdict for _, rule in globs], pa.string()),
        ),
    )

    def match_batch(batch: pa.Array) -> list:
        automaton, patterns, verdicts = rules_broadcast.value
        matches = automaton.first_match(Texts.of(batch))
        glob_indices = pa.array(matches, mask=matches == NO_MATCH)
        return [
            patterns.take(glob_indices),
            verdicts.take(glob_indices).fill_null(default),
        ]

    url_columns = url_host("url").alias("host"), url_path("url").alias("path")
    parsed = pages.drop("host", "path").select("*", *url_columns)
    return with_text_columns(
        parsed, "rule string, verdict string", match_batch, concat("host", "path")
    )
