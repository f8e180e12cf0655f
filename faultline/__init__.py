"""faultline: failure reporting for a rotor assembly line on Apache Spark.

Counts equipment alarms and rejected press results by station and cause,
ranks them into hourly and end-of-shift reports and station Paretos, and
produces the same reports for a whole history in one job or continuously
with Structured Streaming.
"""

__version__ = "0.1.0"
