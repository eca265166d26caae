"""Settings of the forecasting job.

The defaults describe the job as it runs in production: the target index, the
six macro series the models use, the date range of the price download, the
rolling window length, the split fraction and the boosted-tree settings.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass, field, replace

# Macro series used as model inputs, in the order their columns appear.
MODEL_SERIES = ("POLRATE", "CPXALL", "JOBLESS", "OUTPUTQ", "YLD10", "MONEYB")

# Index whose next-day return is the forecast target.
TARGET_INDEX = "TCX100"

# Price range of the job: start inclusive, end exclusive for bars and index
# levels; both ends inclusive for macro observations.
START = dt.date(2015, 8, 1)
END = dt.date(2024, 12, 31)


@dataclass(frozen=True)
class BoostingSettings:
    """Boosted-tree settings shared by the return and direction models.

    Each tree draws ``row_sampling`` of the rows and ``feature_sampling`` of the
    features; ``l1`` and ``l2`` are the leaf penalties.
    """

    rounds: int = 1000
    depth: int = 3
    learning_rate: float = 0.01
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    l1: float = 0.1
    l2: float = 1.0
    bins: int = 256
    seed: int = 42


@dataclass(frozen=True)
class JobConfig:
    """Everything that parameterises one forecasting run."""

    index_id: str = TARGET_INDEX
    series: tuple[str, ...] = MODEL_SERIES
    start: dt.date = START
    end: dt.date = END
    window: int = 3
    split_fraction: float = 0.8
    # Days after a macro period's date before its value may be used by the
    # leak-free (as-of) alignment; 0 uses the period's own date.
    publication_delay_days: int = 0
    boosting: BoostingSettings = field(default_factory=BoostingSettings)

    @property
    def macro_columns(self) -> list[str]:
        """Column names of the macro series in wide tables (lower case)."""
        return [s.lower() for s in self.series]


DEFAULT = JobConfig()


def data_settings(cfg: JobConfig) -> JobConfig:
    """The part of ``cfg`` that decides the datasets (everything but the models)."""
    return replace(cfg, boosting=BoostingSettings())


def settings_folder(prefix: str, cfg: JobConfig, default: JobConfig = DEFAULT) -> str:
    """Folder name for tables built with ``cfg``: ``prefix`` for the default
    settings, else ``prefix`` tagged with a digest of the settings, so runs
    with different settings never replace each other's tables."""
    if cfg == default:
        return prefix
    return f"{prefix}-{hashlib.sha1(repr(cfg).encode()).hexdigest()[:10]}"
