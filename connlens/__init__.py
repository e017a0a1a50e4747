"""connlens: Spark-native analytics over network connection logs.

The library turns shipped connection-log text into typed DataFrames, sets
malformed lines aside, classifies traffic relative to a monitored host and
builds reports (newest connections, busiest hosts and ports, host names),
data-quality checks, behavioural analytics, graph and sketch queries, and
Structured Streaming jobs that keep the same reports current.

Every public function is DataFrame-in, DataFrame-out (or starts a
StreamingQuery); all heavy work runs as Spark SQL / DataFrame plans.
"""

from connlens.config import LOCAL_IP, LOG_FIELDS

__all__ = ["LOCAL_IP", "LOG_FIELDS"]
