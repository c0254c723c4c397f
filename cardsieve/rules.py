"""Business rules for risk zones, payment validation, scoring and burst detection."""

from dataclasses import dataclass

from cardsieve.functions.times import DAY


@dataclass(frozen=True)
class ZoneBox:
    """A geofence bounding box in degrees, with inclusive bounds."""

    risk_zone: str
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float
    base_score: int


# The four standard geofences, in order of precedence.
STANDARD_BOXES = (
    ZoneBox("HIGH_RISK", 1.0, 10.0, 100.0, 115.0, 80),
    ZoneBox("HIGH_RISK", 5.0, 15.0, 30.0, 50.0, 75),
    ZoneBox("MEDIUM_RISK", 35.0, 45.0, 25.0, 45.0, 50),
    ZoneBox("MEDIUM_RISK", -35.0, -20.0, 15.0, 35.0, 45),
)

# The zones for zone-based flagging, most severe first, and the threshold for score-based flagging.
FLAGGED_ZONES = ("HIGH_RISK", "MEDIUM_RISK")
FLAGGED_SCORE = 70
DEFAULT_ZONE = "STANDARD"
RISK_ZONES = (*FLAGGED_ZONES, DEFAULT_ZONE)

# Payment validation: card id format, supported currencies and exclusive upper bound on the amount.
CARD_PATTERN = r"\ACARD-[A-Z0-9]{8}\z"
CURRENCIES = ("CAD", "USD", "EUR", "GBP")
AMOUNT_LIMIT = 1_000_000


@dataclass(frozen=True)
class ScoringRule:
    """A score is the zone's base score plus `step_points` for each whole `amount_step` spent."""

    boxes: tuple[ZoneBox, ...] = STANDARD_BOXES
    default_zone: str = DEFAULT_ZONE
    default_score: int = 10
    amount_step: int = 500
    step_points: int = 5
    max_bonus: int = 20
    max_score: int = 100

    def __post_init__(self) -> None:
        if self.amount_step <= 0:
            raise ValueError("amount_step must be positive")


@dataclass(frozen=True)
class VelocityRule:
    """A burst is more than `threshold` payments in one epoch-aligned, half-open window."""

    window_seconds: int = 300
    slide_seconds: int = 60
    threshold: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.window_seconds:
            raise ValueError(
                "slide_seconds must be positive and at most window_seconds"
            )
        if self.window_seconds % self.slide_seconds:
            raise ValueError("window_seconds must be a multiple of slide_seconds")
        if DAY % self.slide_seconds:
            raise ValueError("a day must be a multiple of slide_seconds")

    @property
    def panes(self) -> int:
        """The number of slide intervals per window, and so of windows containing any given row."""
        return self.window_seconds // self.slide_seconds


DEFAULT_SCORING_RULE = ScoringRule()
DEFAULT_VELOCITY_RULE = VelocityRule()
