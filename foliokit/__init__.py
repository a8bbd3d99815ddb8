"""foliokit: portfolio analytics as Spark DataFrame jobs.

The library cleans brokerage statements into holdings, curates vendor price
deliveries into current closes, backtests fixed-weight model portfolios before
and after tax, shows how price moves shift position weights, and fits blends of
benchmarks or indexes to a portfolio's returns or weights.

Every operator is a lazy DataFrame-to-DataFrame function built from Spark SQL
expressions, so one job analyses one account or millions of them.
"""

__version__ = "0.1.0"
