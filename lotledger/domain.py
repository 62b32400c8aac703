"""Key columns and default settings shared by all jobs."""

from datetime import date
from decimal import Decimal
from typing import NamedTuple

# Block and lot numbers repeat across communes, so the property key needs all three columns.
LOT_KEY = ["commune_code", "block", "lot"]
BLOCK_KEY = ["commune_code", "block"]
PERIOD_KEY = ["tax_year", "semester"]


class Period(NamedTuple):
    """One semester of a tax year."""

    tax_year: int
    semester: int

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a period string such as ``2024-2``."""
        year, _, semester = text.rpartition("-")
        if semester not in ("1", "2"):
            raise ValueError(f"not a period such as 2024-2: {text!r}")
        return cls(int(year), int(semester))

    @property
    def number(self) -> int:
        """The period's sequential semester index."""
        return 2 * self.tax_year + self.semester - 1

    def __str__(self) -> str:
        return f"{self.tax_year}-{self.semester}"


# Cutoff date between overdue and upcoming instalments, and the end of the history window.
AS_OF = date(2025, 6, 30)
# The history window covers the as-of year and this many preceding years.
HISTORY_YEARS_BACK = 5
# Pesos per indexed unit, the unit in which the tax portal quotes market land values.
PESOS_PER_UNIT = Decimal(39235)
# Periods of the latest stored roll and of the incoming roll, which arrives as text lines.
STORED_PERIOD = Period(2024, 2)
DELIVERED_PERIOD = Period(2025, 1)

# Sentinel values the portals use for "not applicable" and "unknown location".
NOT_APPLICABLE = "NO APLICA"
UNKNOWN_PLACE = "Desconocido"
