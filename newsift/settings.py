"""Settings shared by all jobs, with defaults that a TOML or YAML file can override."""

from __future__ import annotations

import json
import logging
import re
import tomllib
from dataclasses import dataclass, fields, replace

from newsift.errors import SettingsError

log = logging.getLogger(__name__)

# Aliases accepted for section and setting names in a settings file.
_SECTION_ALIASES = {"glove": "word_vectors", "bert": "encoder"}
_SETTING_ALIASES = {"C": "c", "max_iter": "max_iterations"}
# Download and fine-tuning settings that may appear in a shared file but are unused here.
_IGNORED_SETTINGS = {
    "raw_dir",
    "vector_name",
    "model_name",
    "num_train_epochs",
    "learning_rate",
    "weight_decay",
    "per_device_train_batch_size",
    "per_device_eval_batch_size",
    "warmup_ratio",
    "fp16",
}
_YAML_ENTRY_PATTERN = re.compile(
    r"""( *)(\w+):(?: +("[^"]*"|'[^']*'|[^\s#\[{&*|>].*?))?(?: +#.*)?\s*"""
)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


def _parse_yaml_value(text: str) -> object:
    if text.startswith("'"):
        return text[1:-1]
    try:
        return json.loads(
            "null" if text == "~" else text if text[0] == '"' else text.lower()
        )
    except ValueError:
        return text


def _parse_yaml_sections(text: str) -> dict[str, object]:
    """Parse a minimal YAML subset: ``name: value`` lines at the top level or within a section."""
    document, section = {}, None
    for line in text.splitlines():
        if line.strip() in ("", "---") or line.lstrip().startswith("#"):
            continue
        match = _YAML_ENTRY_PATTERN.fullmatch(line)
        _require(
            bool(match) and (section is not None or not match[1]),
            f"cannot read {line!r}",
        )
        indent, name, value = match.groups()
        if indent:
            section[name] = _parse_yaml_value(value or "~")
        else:
            section = None if value else {}
            document[name] = _parse_yaml_value(value) if value else section
    return document


@dataclass(frozen=True)
class PathSettings:
    """Directories for the prepared splits, saved models and reports."""

    processed_dir: str = "data/processed"
    models_dir: str = "models"
    reports_dir: str = "reports"


@dataclass(frozen=True)
class DataSettings:
    """Column names in a labelled input file."""

    text_col: str = "text"
    label_col: str = "label"


@dataclass(frozen=True)
class SplitSettings:
    """Train/validation/test split settings. ``max_samples=0`` means no limit."""

    val_size: float = 0.15
    test_size: float = 0.15
    stratify: bool = True
    max_samples: int = 0
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            min(self.val_size, self.test_size) >= 0, "split sizes must not be negative"
        )
        _require(
            0 < self.val_size + self.test_size < 1,
            "val_size + test_size must be in (0, 1)",
        )
        _require(self.max_samples >= 0, "max_samples must not be negative")


@dataclass(frozen=True)
class FitSettings:
    """Logistic regression settings. Training minimises ``0.5 * |w|^2 + c * (summed log loss)``."""

    c: float = 4.0
    max_iterations: int = 200

    def __post_init__(self) -> None:
        _require(self.c > 0, "c must be positive")
        _require(self.max_iterations > 0, "max_iterations must be positive")


@dataclass(frozen=True)
class TfidfSettings(FitSettings):
    """TF-IDF classifier settings.

    ``min_df`` is a document count if it is an int, or a fraction of documents if it is a float.
    If ``hash_buckets`` is positive, terms are hashed into that many features and ``max_features``
    is ignored.
    """

    max_features: int = 100_000
    ngram_min: int = 1
    ngram_max: int = 2
    min_df: int | float = 2
    hash_buckets: int = 0

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.max_features > 0, "max_features must be positive")
        _require(
            1 <= self.ngram_min <= self.ngram_max, "need 1 <= ngram_min <= ngram_max"
        )
        _require(self.min_df >= 0, "min_df must not be negative")
        _require(
            isinstance(self.min_df, int) or self.min_df <= 1,
            "a min_df share must be <= 1",
        )
        _require(self.hash_buckets >= 0, "hash_buckets must not be negative")


@dataclass(frozen=True)
class EncoderSettings(FitSettings):
    """Settings for a classification head on a frozen encoder.

    ``max_length`` counts subword tokens, including [CLS] and [SEP].
    """

    max_length: int = 64

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.max_length >= 2, "max_length must leave room for [CLS] and [SEP]")


@dataclass(frozen=True)
class ScoringSettings:
    """Text preprocessing settings for the evaluation and prediction jobs.

    By default, TF-IDF models receive raw text and sequence models truncate it to 256 tokens. To
    match training exactly, enable ``clean_text`` and set ``max_length`` to the training value.
    """

    clean_text: bool = False
    max_length: int = 256

    def __post_init__(self) -> None:
        _require(self.max_length >= 2, "max_length must leave room for [CLS] and [SEP]")


@dataclass(frozen=True)
class Settings:
    """All settings sections. A file may also define the ``split`` settings under ``data``."""

    paths: PathSettings = PathSettings()
    data: DataSettings = DataSettings()
    split: SplitSettings = SplitSettings()
    tfidf: TfidfSettings = TfidfSettings()
    word_vectors: FitSettings = FitSettings()
    encoder: EncoderSettings = EncoderSettings()
    scoring: ScoringSettings = ScoringSettings()

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse a TOML document whose tables override the defaults."""
        try:
            return cls._from_sections(tomllib.loads(text))
        except tomllib.TOMLDecodeError as error:
            raise SettingsError(f"the settings are not valid TOML: {error}") from error

    @classmethod
    def from_yaml(cls, text: str) -> Settings:
        """Parse a YAML document whose sections and top-level ``seed`` override the defaults."""
        sections = _parse_yaml_sections(text)
        seed = sections.pop("seed", None)
        return cls._from_sections(sections).changed("split", seed=seed)

    @classmethod
    def _from_sections(cls, sections: dict[str, object]) -> Settings:
        settings = cls()
        for section, values in sections.items():
            _require(
                isinstance(values, dict),
                f"setting {section!r} must be inside a section",
            )
            section = _SECTION_ALIASES.get(section, section)
            settings = settings.changed(section)
            for name, value in values.items():
                if name in _IGNORED_SETTINGS:
                    log.warning("the setting %s.%s is not used", section, name)
                    continue
                is_split_setting = section == "data" and hasattr(settings.split, name)
                target_section = "split" if is_split_setting else section
                settings = settings.changed(
                    target_section, **{_SETTING_ALIASES.get(name, name): value}
                )
        return settings

    def changed(self, section: str, **values: object) -> Settings:
        """Return a copy with overrides applied to one section. None values are ignored."""
        _require(
            section in {f.name for f in fields(self)}, f"unknown section {section!r}"
        )
        current = getattr(self, section)
        unknown = sorted(set(values) - {f.name for f in fields(current)})
        _require(not unknown, f"unknown settings in [{section}]: {unknown}")
        overrides = {name: value for name, value in values.items() if value is not None}
        return replace(self, **{section: replace(current, **overrides)})
