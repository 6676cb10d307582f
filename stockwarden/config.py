"""Business thresholds and defaults for the exception rules."""

from dataclasses import dataclass, field
from datetime import date

# As-of date of the stored tables, used when the caller does not provide one.
DEFAULT_REPORT_DATE = date(2026, 4, 16)
DEFAULT_ANALYST = "Supply planning"


def _config_field(default: float, help_text: str):
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the exception rules. Rates are percentages and are compared after rounding."""

    stockout_days: float = _config_field(
        14.0, "days of supply at or below which a stockout threatens"
    )
    low_stock_days: float = _config_field(
        21.0, "days of supply at or below which stock is low"
    )
    late_days: int = _config_field(
        3, "delay above which a delivered order is listed as late"
    )
    on_time_target: float = _config_field(
        85.0, "on-time percentage below which a vendor is flagged"
    )
    fill_target: float = _config_field(
        90.0, "fill percentage below which a product is flagged"
    )
    top_late: int = _config_field(8, "number of late orders that the report lists")
    vendor_grace_days: int = _config_field(
        0, "delay that the vendor scorecard still counts as on time"
    )

    def __post_init__(self) -> None:
        if self.top_late < 0:
            raise ValueError(f"top_late must not be negative, got {self.top_late}")


DEFAULT_THRESHOLDS = Thresholds()
