"""Derived weather features beyond the six delivered measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlag.functions import fields as fx
from sensorlag.operators import ingest

PRESSURE_POSITION = 24
PRESSURE_MISSING_AT = 9999.0
# Magnus approximation of saturation vapour pressure over water (degrees Celsius).
MAGNUS_A = 17.625
MAGNUS_B = 243.04


def relative_humidity(temp_c: str = "temp", dewpt_c: str = "dewpt") -> F.Column:
    """Relative humidity in percent from air and dew-point temperatures, capped to 0..100."""
    t, d = F.col(temp_c).cast("double"), F.col(dewpt_c).cast("double")
    rh = F.lit(100.0) * F.exp(MAGNUS_A * d / (MAGNUS_B + d) - MAGNUS_A * t / (MAGNUS_B + t))
    return F.when((t > -MAGNUS_B) & (d > -MAGNUS_B), F.least(F.lit(100.0), F.greatest(F.lit(0.0), rh)))


def with_pressure(lines: DataFrame) -> DataFrame:
    """Typed and masked observations of valid lines, with sea-level pressure (field 24, hPa; 9999.9 means missing)."""
    classified = ingest.classify_observation_lines(lines).filter(F.col("reason").isNull())
    head = F.split(fx.fields_before("line", PRESSURE_POSITION + 1), ",")
    pressure_text = F.trim(F.get(head, PRESSURE_POSITION))
    pressure = F.when(pressure_text.rlike(fx.DECIMAL_PATTERN), pressure_text.try_cast("double"))
    rows = classified.withColumn("pressure_hpa", F.when(pressure < PRESSURE_MISSING_AT, pressure))
    return ingest.mask_measures(rows.select(*ingest.OBSERVATION_COLUMNS, "pressure_hpa"), ingest.OBSERVATIONS.sentinels)
