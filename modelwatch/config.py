"""Job rules, thresholds and settings, with helpers to load them from JSON or YAML."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, is_dataclass
from datetime import datetime
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from modelwatch.schemas import (
    CONTINUOUS_FEATURES,
    CUSTOMER_COLUMNS,
    FEATURES,
    ID_COLUMN,
    NUMERIC_FEATURES,
    SEVERITIES,
    TARGET_COLUMN,
)

SEED = 42

# Default model name for scoring and deployment.
SERVED_MODEL = "retention_core"


@dataclass(frozen=True)
class MetricThresholds:
    """Minimum acceptable value for each metric; ``None`` disables the check."""

    accuracy: float | None = None
    precision_score: float | None = None
    recall_score: float | None = None
    f1_score: float | None = None
    roc_auc: float | None = None

    def checked(self) -> dict[str, float]:
        return {
            metric: float(threshold)
            for metric, threshold in vars(self).items()
            if threshold is not None
        }


# Minimum metrics for each stage of the model lifecycle.
REGISTRATION_THRESHOLDS = MetricThresholds(0.75, 0.70, 0.70, 0.70, 0.80)
APPROVAL_THRESHOLDS = MetricThresholds(accuracy=0.75, roc_auc=0.80)
RETRAINING_THRESHOLDS = MetricThresholds(accuracy=0.75, f1_score=0.80)
DEPLOYMENT_THRESHOLDS = MetricThresholds(accuracy=0.75)
EVALUATION_THRESHOLDS = MetricThresholds(0.80, 0.70, 0.70, 0.70, 0.80)
SERVING_THRESHOLDS = MetricThresholds(0.80, 0.75, 0.70, 0.75, 0.80)


@dataclass(frozen=True)
class ValidationRules:
    """Data quality rules for the customer table. Ranges are inclusive."""

    expected_columns: Sequence[str] = CUSTOMER_COLUMNS
    required: Sequence[str] = (ID_COLUMN, *CONTINUOUS_FEATURES, TARGET_COLUMN)
    numbers: Sequence[str] = NUMERIC_FEATURES
    ranges: Mapping[str, Sequence[float]] = field(
        default_factory=lambda: {
            "tenure": (0, 100),
            "monthly_charges": (0, 200),
            "total_charges": (0, 10000),
        }
    )
    max_missing_percent: float = 30
    max_out_of_range_percent: float = 5
    max_categories: int = 50
    max_categories_of: Mapping[str, int] = field(default_factory=lambda: {"gender": 3})
    target: str = TARGET_COLUMN
    balanced_rates: Sequence[float] = (0.1, 0.9)
    tolerable_rates: Sequence[float] = (0.05, 0.95)
    outlier_fence: float = 1.5
    max_outlier_percent: float = 10


@dataclass(frozen=True)
class DriftRules:
    """Thresholds for feature-level and dataset-level drift detection.

    ``method`` is ``auto`` (chosen by cardinality), ``ks`` or ``chi2``; string columns always use ``chi2``.
    ``continuous`` overrides it by listing the features that use ``ks``.
    Each pair of thresholds is (drift, significant drift).
    """

    method: str = "auto"
    continuous: Sequence[str] | None = None
    significance: float = 0.05
    max_discrete_values: int = 10
    share_limits: Sequence[float] = (0.15, 0.25)
    numeric_psi_limits: Sequence[float] = (0.2, 0.3)
    categorical_psi_limits: Sequence[float] = (0.15, 0.25)
    mean_shift_limits: Sequence[float] = (2.0, 3.0)
    history_length: int = 100

    def __post_init__(self) -> None:
        require_one_of("drift method", self.method, ("auto", "ks", "chi2"))


@dataclass(frozen=True)
class PerformanceRules:
    """Degradation thresholds for a production model, both absolute and relative to its recent baseline."""

    floors: MetricThresholds = SERVING_THRESHOLDS
    max_relative_drop: float = 0.05
    baseline_readings: int = 4
    trend_readings: int = 10


@dataclass(frozen=True)
class PredictionRules:
    """Expected values and thresholds for monitoring served predictions."""

    expected_churn_rate: float = 0.25
    warning_rate_gap: float = 0.1
    critical_rate_gap: float = 0.2
    confident_from: float = 0.6
    max_unconfident_share: float = 0.5
    min_accuracy: float = 0.75
    max_latency_ms: int = 1000


@dataclass(frozen=True)
class AlertRules:
    """Alert filters, rate limits per type and source, and notification channels."""

    min_severity: str = "MEDIUM"
    business_hours_only: bool = False
    business_hours: Sequence[int] = (9, 17)
    disabled_types: Sequence[str] = ()
    default_limit_minutes: float = 15
    limit_minutes: Mapping[str, float] = field(
        default_factory=lambda: {
            "DATA_DRIFT": 30,
            "MODEL_DEGRADATION": 60,
            "SYSTEM_ERROR": 5,
        }
    )
    channels: Mapping[str, bool] = field(
        default_factory=lambda: {"email": True, "chat": False}
    )

    def __post_init__(self) -> None:
        require_one_of("severity", self.min_severity, SEVERITIES)
        if min([self.default_limit_minutes, *self.limit_minutes.values()]) <= 0:
            raise ValueError("rate limits must be positive")


@dataclass(frozen=True)
class BinRule:
    """Binning rule for one column: ``custom`` edges, or ``count`` bins by ``quantile`` or ``width``."""

    column: str
    strategy: str = "quantile"
    count: int = 4
    edges: Sequence[float] = ()

    def __post_init__(self) -> None:
        require_one_of(
            "binning strategy", self.strategy, ("custom", "quantile", "width")
        )
        if self.count < 1 or list(self.edges) != sorted(self.edges):
            raise ValueError("bins need a positive count and ascending edges")

    @property
    def output(self) -> str:
        return f"{self.column}_bin"


@dataclass(frozen=True)
class FeatureSettings:
    """Feature pipeline settings. The defaults only encode categorical columns and impute missing numeric values.

    ``components`` is the number of principal components or, if below 1, the fraction of variance to retain.
    """

    inputs: Sequence[str] = FEATURES
    numbers: Sequence[str] = NUMERIC_FEATURES
    derived: Sequence[str] = ()
    fill_missing: bool = True
    bins: Sequence[BinRule] = ()
    scaled: Sequence[str] = ()
    scaling: str = "standard"
    interacting: Sequence[str] = ()
    degree: int = 2
    with_powers: bool = False
    keep_best: int | None = None
    selection: str = "anova"
    components: float | None = None


@dataclass(frozen=True)
class StreamSettings:
    """Streaming trigger and rate limits. Without ``interval``, the query processes all available data and stops.

    With ``purge``, files that the stream itself wrote and later replaced are deleted after each micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 256 * 1024**3
    purge: bool = False


def require_one_of(
    label: str, value: Any, allowed: Sequence[Any] | Mapping[Any, Any]
) -> None:
    """Raise a ``ValueError`` listing the valid choices if ``value`` is not in ``allowed``."""
    if value not in allowed:
        raise ValueError(
            f"unknown {label} {value!r}; choose from {', '.join(map(str, allowed))}"
        )


def load_config_file(path: str | Path) -> dict[str, Any]:
    """Load a config file as JSON, or as YAML if its extension is ``.yaml`` or ``.yml`` (requires PyYAML)."""
    text = Path(path).read_text(encoding="utf-8")
    if Path(path).suffix not in (".yaml", ".yml"):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "reading YAML needs PyYAML; install it or use JSON"
        ) from error
    return yaml.safe_load(text)


def build_kwargs(target: Any, config: Mapping[str, Any]) -> dict[str, Any]:
    """Build keyword arguments for a job or settings class, converting config values to the annotated types."""
    hints = get_type_hints(target)
    hints.pop("return", None)
    for name in config:
        require_one_of("setting", name, hints)
    return {name: _convert_value(hints[name], value) for name, value in config.items()}


def _convert_value(hint: Any, value: Any) -> Any:
    if value is None:
        return None
    if isinstance(hint, UnionType):
        hint = next(option for option in get_args(hint) if option is not NoneType)
    if is_dataclass(hint):
        return hint(**build_kwargs(hint, value))
    if get_origin(hint) is Sequence:
        items = value if isinstance(value, (list, tuple)) else [value]
        return tuple(_convert_value(get_args(hint)[0], item) for item in items)
    if hint is datetime:
        return datetime.fromisoformat(str(value))
    return str(value) if hint is str else value
