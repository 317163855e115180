"""Central configuration of business thresholds and KPI targets."""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal
from typing import Literal, NamedTuple

from shipgauge.periods import Period


class Target(NamedTuple):
    """A KPI target, defined as a lower bound (``>=``) or an upper bound (``<=``)."""

    kpi: str
    direction: Literal[">=", "<="]
    target: float


@dataclass(frozen=True)
class Policy:
    """Reporting periods, classification thresholds and KPI targets.

    Attributes:
        analysis_period: The default purchase date range for reports.
        calendar: The date range of the date dimension.
        complaint_score: The highest review score that counts as a complaint.
        min_items: The minimum item count in the selection for a supplier to be relevant.
        min_state_orders: The minimum order count for a customer state to be ranked.
        class_a_share: The cumulative revenue share up to which suppliers are class A.
        class_b_share: The equivalent cutoff for class B; remaining suppliers are class C.
        green_otd: The minimum supplier on-time rate for green status.
        amber_otd: The minimum rate for amber status. Suppliers below it are red (unpunctual).
        risky_complaint_rate: The complaint rate above which a supplier is flagged as a risk.
        targets: The targets that the headline KPIs are evaluated against.
    """

    analysis_period: Period = Period.of("2017-01-01", "2018-08-31")
    calendar: Period = Period.of("2016-01-01", "2018-12-31")
    complaint_score: int = 2
    min_items: int = 20
    min_state_orders: int = 500
    class_a_share: Decimal = Decimal("0.80")
    class_b_share: Decimal = Decimal("0.95")
    green_otd: float = 0.95
    amber_otd: float = 0.90
    risky_complaint_rate: float = 0.12
    targets: tuple[Target, ...] = (
        Target("customer_otd", ">=", 0.92),
        Target("complaint_rate", "<=", 0.10),
        Target("cancellation_rate", "<=", 0.01),
        Target("supplier_otd", ">=", 0.95),
        Target("avg_processing_days", "<=", 3.0),
        Target("supplier_complaint_rate", "<=", 0.12),
        Target("dq_score", ">=", 0.99),
    )

    def __post_init__(self) -> None:
        if self.class_a_share > self.class_b_share:
            raise ValueError("class_a_share must not exceed class_b_share")
        if self.amber_otd > self.green_otd:
            raise ValueError("amber_otd must not exceed green_otd")
        if any(target.direction not in (">=", "<=") for target in self.targets):
            raise ValueError("the direction of a target must be '>=' or '<='")

    @classmethod
    def from_json(cls, text: str) -> Policy:
        """Build a policy from JSON overrides of the defaults. Periods and targets are arrays."""

        def merge_targets(target_overrides: list[list]) -> tuple[Target, ...]:
            by_kpi = {
                target[0]: Target(*target)
                for target in (*cls.targets, *target_overrides)
            }
            return tuple(by_kpi.values())

        parsers = {
            "analysis_period": lambda bounds: Period.of(*bounds),
            "calendar": lambda bounds: Period.of(*bounds),
            "class_a_share": lambda share: Decimal(str(share)),
            "class_b_share": lambda share: Decimal(str(share)),
            "targets": merge_targets,
        }
        overrides = json.loads(text)
        return cls(
            **{
                key: parsers[key](v) if key in parsers else v
                for key, v in overrides.items()
            }
        )

    def target_of(self, kpi: str) -> float:
        for target in self.targets:
            if target.kpi == kpi:
                return target.target
        raise ValueError(f"the policy sets no target for {kpi}")


DEFAULT_POLICY = Policy()
