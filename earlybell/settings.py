"""Run settings, validated on construction before any data is read."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import date, timedelta

# Risk levels from most to least severe, each with the action recommended to the facilitator.
ACTIONS = {
    "CRITICAL": "Contact parent immediately",
    "HIGH": "Schedule check-in this week",
    "MEDIUM": "Monitor closely",
    "LOW": "On track",
}
LEVELS = tuple(ACTIONS)
AT_RISK_LEVELS = ("CRITICAL", "HIGH")
MEDIUM_THRESHOLD = 25

# Consecutive days of absence that trigger a facilitator alert.
ALERT_AFTER_DAYS = 3

# Responses are persisted after about this many requests, which caps how many are billed twice after an interrupted run.
REQUESTS_PER_WAVE = 10_000

# A phone number shared by more students than this is treated as an office number rather than a parent's.
MAX_FAMILY_SIZE = 6

COMPONENTS = ("attendance", "practice", "trend", "notes")
WEIGHT_TOLERANCE = 1e-9


class InvalidSettings(ValueError):
    """Raised when settings fail validation."""


@dataclass(frozen=True)
class Weights:
    """The weight of each component in the risk score."""

    attendance: float = 0.35
    practice: float = 0.30
    trend: float = 0.20
    notes: float = 0.15

    def __post_init__(self) -> None:
        weights = astuple(self)
        if not all(0 <= weight <= 1 for weight in weights):
            raise InvalidSettings("every weight must lie between 0 and 1")
        if abs(sum(weights) - 1) > WEIGHT_TOLERANCE:
            raise InvalidSettings("the weights must add up to 1")


@dataclass(frozen=True)
class Settings:
    """Configuration for student scoring, batching and outreach.

    The as-of date is always explicit, never read from the system clock, so runs are reproducible.
    """

    as_of: date
    period_days: int = 14
    weights: Weights = Weights()
    high_from: float = 50
    critical_from: float = 75
    batch_size: int = 10
    wave_requests: int = REQUESTS_PER_WAVE
    largest_family: int = MAX_FAMILY_SIZE

    def __post_init__(self) -> None:
        if type(self.as_of) is not date:
            raise InvalidSettings("the as-of date must be a date")
        if not MEDIUM_THRESHOLD < self.high_from < self.critical_from:
            raise InvalidSettings(
                f"thresholds must increase: {MEDIUM_THRESHOLD} < high < critical"
            )
        for name in ("period_days", "batch_size", "wave_requests", "largest_family"):
            if getattr(self, name) < 1:
                raise InvalidSettings(f"{name} must be at least 1")

    @property
    def period_start(self) -> date:
        """The first day of the period that ends on the as-of date."""
        return self.as_of - timedelta(days=self.period_days - 1)


# Calendar of the current course, used as the default for job parameters.
COURSE_SETTINGS = Settings(as_of=date(2026, 9, 14))
LAST_QUIZ_DATE = date(2026, 9, 10)
NEXT_QUIZ_DATE = date(2026, 9, 20)
SESSION_MINUTES = 90
ONLINE_CAMPUS = "C000000"
