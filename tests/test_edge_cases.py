"""64-bit ids in bulk actions, one match per log line, and edge cases of text helpers."""

from quarry.functions import queries
from quarry.operators import logs
from quarry.sources.tables import read_table


def test_each_log_line_is_matched_once(spark, sf0001):
    parsed = logs.parse_lines(read_table(spark, sf0001, "access_logs")).where("_reject is null").groupBy("status").count()
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") <= 2 and plan.count("regexp_replace") <= 2
