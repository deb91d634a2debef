"""The fleet's conventions for currents, state of charge (SOC), temperatures and session keys."""

from voltspan.functions.times import DAY_S, format_time

CHARGE = -1
DISCHARGE = 1

SAMPLE_INTERVAL_S = 30
SAMPLES_PER_DAY = DAY_S // SAMPLE_INTERVAL_S

# A temperature at or below the minimum, or above the maximum, indicates a faulty probe.
PROBE_MIN_TEMP = -40
PROBE_MAX_TEMP = 100

# A full-scale current reading indicates a faulty sensor.
CURRENT_SCALE_A = 1_000


def is_finite(value: str) -> str:
    """Return whether a value is finite, or null for null input. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < DOUBLE('inf'))"


def direction(current: str = "current_a") -> str:
    """Return -1 for a charging current and 1 otherwise; zero and -0.0 count as discharging."""
    return f"IF({current} < 0, {CHARGE}, {DISCHARGE})"


def mode_name(sign: str) -> str:
    """Map a direction to ``charge`` or ``discharge``, and any other value to null."""
    return (
        f"CASE {sign} WHEN {CHARGE} THEN 'charge' WHEN {DISCHARGE} THEN 'discharge' END"
    )


def soc_in_range(*socs: str) -> str:
    """Return whether all SOC values are between 0 and 100 inclusive."""
    return "(" + " AND ".join(f"{soc} BETWEEN 0 AND 100" for soc in socs) + ")"


def soc_band(soc: str) -> str:
    """Return the lower bound of the SOC's ten-point band; 100 belongs to band 90."""
    return f"CAST(least(floor({soc} / 10), 9) * 10 AS INT)"


def is_valid_temperature(temperature: str) -> str:
    """Return whether a temperature is a valid measurement rather than a fault value."""
    return f"({temperature} > {PROBE_MIN_TEMP} AND {temperature} <= {PROBE_MAX_TEMP})"


def is_valid_current(current: str = "current_a") -> str:
    """Return whether a current is a valid measurement rather than a fault value."""
    return f"(abs({current}) < {CURRENT_SCALE_A})"


def row_key(vehicle_id: str = "vehicle_id", start_ts: str = "start_ts") -> str:
    """Build a session's row key from its vehicle ID and start time. The key excludes the session type."""
    return f"concat({vehicle_id}, ' ', {format_time(start_ts)})"


def expected_samples(
    start_date: str, end_date: str, samples_per_day: int = SAMPLES_PER_DAY
) -> str:
    """Return the expected number of readings from ``start_date`` to ``end_date`` inclusive."""
    return (
        f"(CAST(datediff({end_date}, {start_date}) + 1 AS BIGINT) * {samples_per_day})"
    )


def percent(actual: str, expected: str | int) -> str:
    """Return ``actual`` as a percentage of ``expected``, without rounding or capping."""
    return f"({actual} / {expected} * 100)"


def format_percent(label: str, actual: str, expected: str) -> str:
    """Format a percentage as ``label : 33.33%``, using integer arithmetic for exact half-up rounding."""
    hundredths = f"(({actual} * 20000 + {expected}) DIV (2 * {expected}))"
    return f"format_string('%s : %d.%02d%%', {label}, {hundredths} DIV 100, {hundredths} % 100)"
