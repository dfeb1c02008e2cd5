"""Study parameters that an analyst can configure."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from cardsift.functions.scalars import flag

# Points that each signal adds to the rule-based risk score.
RULE_POINTS = {
    "is_foreign": 2,
    "has_error": 2,
    "is_high_velocity": 2,
    "is_other_state": 1,
    "is_small_hours": 1,
    "has_pin_error": 1,
    "has_cvv_error": 1,
    "is_near_limit": 1,
}


@dataclass(frozen=True)
class Settings:
    """Study configuration: train/test split, strong-signal lift threshold, flag thresholds and rule points."""

    split_quantile: float = 0.85
    strong_lift_above: float = 1.5
    near_limit_above: float = 0.8
    low_fico_below: int = 650
    high_debt_above: float = 2
    many_cards_from: int = 5
    high_velocity_above: int = 5
    rule_points: Mapping[str, int] = field(default_factory=RULE_POINTS.copy, hash=False)

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        """Parse settings from a JSON object, using defaults for omitted fields."""
        return cls(**json.loads(text))

    @property
    def flags(self) -> dict[str, str]:
        """SQL expressions for the threshold-based flags."""
        return {
            "is_near_limit": flag(f"amount_to_limit > {self.near_limit_above}"),
            "is_low_fico": flag(f"fico < {self.low_fico_below}"),
            "is_high_debt": flag(f"debt_to_income > {self.high_debt_above}"),
            "has_many_cards": flag(f"num_cards >= {self.many_cards_from}"),
            "is_high_velocity": flag(
                f"card_day_prior_count > {self.high_velocity_above}"
            ),
        }

    @property
    def rules(self) -> dict[str, str]:
        return {
            "rule_score": " + ".join(
                f"{points} * {name}" for name, points in self.rule_points.items()
            )
            or "0"
        }

    @property
    def features(self) -> dict[str, str]:
        """SQL expressions for all features defined by these settings."""
        return self.flags | self.rules


DEFAULT_SETTINGS = Settings()
