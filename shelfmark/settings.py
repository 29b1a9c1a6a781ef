"""Refresh run settings and the two production presets."""

import datetime
from dataclasses import dataclass, field, replace
from numbers import Real

from shelfmark.functions.draws import SEED
from shelfmark.sources.text_model import NORMS, tables_for
from shelfmark.taxonomy import DESC_TYPES, MCH, SDM, Taxonomy

TRAIN_FRACTION = 0.9
THRESHOLD = 0.90


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a run. Values are validated on construction, before any data is read or written."""

    taxonomy: Taxonomy
    desc_type: str = "partial"
    embed_type: str = "word"
    # Pairs below this score are neither evaluated nor published. None keeps every pair.
    threshold: float | None = None
    train_fraction: float = TRAIN_FRACTION
    seed: int = SEED
    norm_p: int = 2
    refresh_date: str = field(default_factory=lambda: datetime.date.today().isoformat())
    evaluate: bool = False
    publish: bool = True

    def __post_init__(self) -> None:
        tables_for(self.embed_type)
        rules = {
            "taxonomy": (isinstance(self.taxonomy, Taxonomy), "a Taxonomy"),
            "desc_type": (self.desc_type in DESC_TYPES, f"one of {DESC_TYPES}"),
            "threshold": (
                self.threshold is None or _is_between(self.threshold, -1, 1),
                "None or from -1 to 1",
            ),
            "train_fraction": (_is_between(self.train_fraction, 0, 1), "from 0 to 1"),
            "seed": (type(self.seed) is int, "a whole number"),
            "norm_p": (self.norm_p in NORMS, f"one of {NORMS}"),
            "refresh_date": (
                is_iso_date(self.refresh_date),
                "a date written as YYYY-MM-DD",
            ),
            "evaluate": (isinstance(self.evaluate, bool), "True or False"),
            "publish": (isinstance(self.publish, bool), "True or False"),
        }
        for name, (is_valid, expected) in rules.items():
            if not is_valid:
                raise ValueError(
                    f"{name} must be {expected}, not {getattr(self, name)!r}"
                )

    def but(self, **overrides) -> "RunSettings":
        return replace(self, **overrides)


# Production refresh settings for each taxonomy.
PRESETS = {
    "mch": {"taxonomy": MCH, "embed_type": "word", "threshold": None, "evaluate": True},
    "sdm": {
        "taxonomy": SDM,
        "embed_type": "elmo",
        "threshold": THRESHOLD,
        "evaluate": True,
    },
}


def preset(name: str, **overrides) -> RunSettings:
    """Return the production settings for taxonomy ``name``, dated today, with ``overrides`` applied."""
    if name not in PRESETS:
        raise ValueError(f"taxonomy must be one of {tuple(PRESETS)}, not {name!r}")
    return RunSettings(**{**PRESETS[name], **overrides})


def is_iso_date(value: object) -> bool:
    try:
        return datetime.date.fromisoformat(value).isoformat() == value
    except (TypeError, ValueError):
        return False


def _is_between(value: object, low: float, high: float) -> bool:
    return (
        isinstance(value, Real) and not isinstance(value, bool) and low <= value <= high
    )
