"""Display names of measures and months, for tables that people read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# French names as they stand on charts.
MEASURE_LABELS = {"injection": "Injection réseau", "production": "Production"}
MONTH_LABELS = ["Jan", "Fév", "Mar", "Avr", "Mai", "Juin", "Juil", "Août", "Sep", "Oct", "Nov", "Déc"]


def measure_label(measure: Column) -> Column:
    """The measure's display name; an unknown measure keeps its own."""
    names = F.create_map(*(F.lit(x) for pair in MEASURE_LABELS.items() for x in pair))
    return F.coalesce(names[measure], measure)


def month_label(month: Column) -> Column:
    """The display name of a month number from 1 to 12; NULL for others."""
    return F.get(F.array(*map(F.lit, MONTH_LABELS)), month - 1)
