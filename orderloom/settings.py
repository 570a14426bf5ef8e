"""Configurable business rules for the jobs, with the company's values as defaults."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date


@dataclass(frozen=True)
class ModelRules:
    """Rules for labelling and validating the clean order model.

    Attributes:
        late_over_minutes: A delivery is late when it takes strictly longer than this.
        reorder_days: An order is labelled as reordered when the customer's next order is within this
            many days. The label column keeps its published name regardless of the value.
        label_cutoff: Orders after this date are too recent to label. ``None`` sets the cutoff to
            ``reorder_days`` before the latest order.
        expected_areas: Number of distinct areas that the data tests expect.
    """

    late_over_minutes: int = 45
    reorder_days: int = 30
    label_cutoff: date | None = date(2026, 5, 31)
    expected_areas: int = 8

    def to_json(self) -> dict:
        """Return the rules as a JSON-serializable dict to store with a model."""
        return asdict(self) | {
            "label_cutoff": self.label_cutoff and self.label_cutoff.isoformat()
        }

    @classmethod
    def from_json(cls, values: dict) -> ModelRules:
        """Deserialize rules from the output of ``to_json``."""
        return cls(
            **values
            | {
                "label_cutoff": values["label_cutoff"]
                and date.fromisoformat(values["label_cutoff"])
            }
        )


@dataclass(frozen=True)
class TokenPrices:
    """Prices in US dollars per million tokens. Zero is a valid price; ``None`` means no price was quoted."""

    price_in: float | None = 0.10
    price_out: float | None = 0.40


@dataclass(frozen=True)
class UsagePlan:
    """Usage assumptions for the assistant's budget."""

    users: int = 10_000
    questions_per_day: int = 5
    days_per_year: int = 365


DEFAULT_RULES = ModelRules()
DEFAULT_PRICES = TokenPrices()
DEFAULT_USAGE = UsagePlan()
