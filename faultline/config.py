"""Plant constants and report defaults.

The literals below are the values the hourly failure report has always used:
the reported line, the alarm priorities that count, the press location whose
rejects are reported as one failure, and the plant's shift gate.  Every
function that uses one takes it as a parameter, so another line or plant is
configuration, not code.
"""

from __future__ import annotations

# The reported production line, matched in alarm source tags ignoring ASCII case.
LINE = "ROTR01"

# Alarm priorities that count as failures, compared exactly (case and spaces matter).
PRIORITY_LEVELS = ("critical", "high")

# Press location whose rejected result files are reported, compared exactly.
PRESS_SHOP = "DU02"
PRESS_LINE = "ROTR01"
PRESS_STATION = "040"

# A rejected press result has this marker in its path (case-sensitive).
REJECT_MARKER = "NOK"

# Parameter name under which press rejects are reported.
PRESS_LABEL = "Short-Stab"

# Plant time zone, and the plant-local hours in which a shift ends.
PLANT_TZ = "America/Chicago"
SHIFT_END_HOURS = (5, 15)

# Report sizes and look-backs.
HOURLY_TOP_N = 20
SHIFT_TOP_N = 10
HOURLY_LOOKBACK_HOURS = 1
SHIFT_LOOKBACK_HOURS = 8

# A row counts toward its hour only if it arrived this long after the hour ends.
LATE_ALLOWANCE_MINUTES = 10

# Default report instant (UTC) for snapshot reports run without an explicit as_of.
DEFAULT_AS_OF = "2025-03-05 21:00:00"
DEFAULT_WINDOW_START = "2025-03-05 20:00:00"

# Origin tags of the two live failure sources.
ORIGIN_ALARM = "alarm"
ORIGIN_PRESS = "press"

# Stations whose unit failures are reported by hairpin origin, hourly and at shift end.
ORIGIN_STATIONS_HOURLY = ("040", "050", "065")
ORIGIN_STATIONS_SHIFT = ("050", "065")

# Stations whose Pareto total is replaced by the number of distinct failed units.
UNIQUE_SERIAL_STATIONS = ("210",)

# Further stations reported as configured sources of unit failures.
CONFIGURED_STATIONS = ("050", "060", "065", "080", "100", "110", "210")
