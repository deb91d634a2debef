"""Predefined queries over an archive directory, each a function of ``(spark, archive)``.

They bind the operators, jobs and models to the archive's tables and to the fleet's standard
settings. Each module has a companion ``*_sql.py`` with equivalent queries in plain DuckDB SQL,
which the tests use as an independent reference implementation.
"""

from datetime import date

from voltspan.functions.times import DateRange

# Date range covered by the standard completeness and session reports.
REPORT_DAYS = DateRange(date(2015, 5, 5), date(2015, 5, 7))
MIDDLE_DAY = DateRange(date(2015, 5, 6), date(2015, 5, 6))
