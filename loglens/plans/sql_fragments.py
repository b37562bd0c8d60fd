"""SQL fragments shared by the result statements (DuckDB dialect).

Each job module keeps, beside its Spark code, a plain SQL statement of what
the job returns, written over views named after the tables.  The tests run
both and compare.  These fragments spell the log patterns the same way the
Spark expressions do.
"""

from __future__ import annotations

from loglens.functions import patterns

_CLF = patterns.re2_pattern(patterns.CLF)

# The client (text before the first space) of a raw line, NULL when absent.
CLIENT = f"NULLIF(regexp_extract(line, '{patterns.re2_pattern(patterns.CLIENT)}', 1), '')"

# The positional request path of a raw line, NULL when absent.
REQUEST_PATH = (
    f"NULLIF(regexp_extract(line, '{patterns.re2_pattern(patterns.REQUEST_PATH)}', 1), '')"
)

# Whether a raw line fits the Common Log Format.
ACCEPTED = f"regexp_matches(line, '{_CLF}')"


def clf_group(index: int) -> str:
    """Group ``index`` of the Common Log Format match of ``line``."""
    return f"regexp_extract(line, '{_CLF}', {index})"


# The typed request columns of an accepted line.
REQUEST_FIELDS = f"""
  {clf_group(1)} AS ip,
  NULLIF({clf_group(2)}, '-') AS identity,
  NULLIF({clf_group(3)}, '-') AS username,
  {clf_group(4)} AS time,
  {clf_group(5)} AS method,
  {clf_group(6)} AS url,
  {clf_group(7)} AS protocol,
  CAST({clf_group(8)} AS INTEGER) AS status,
  CAST(NULLIF({clf_group(9)}, '-') AS BIGINT) AS size"""

_TIME = patterns.re2_pattern(patterns.CLF_TIME)


def utc_time(col: str) -> str:
    """The CLF time text in ``col`` as a UTC timestamp, NULL when unreadable."""
    return f"""(CASE WHEN regexp_matches({col}, '{_TIME}') THEN
      try_strptime(substr({col}, 1, 20), '%d/%b/%Y:%H:%M:%S')
      - to_minutes((CASE WHEN substr({col}, 22, 1) = '-' THEN -1 ELSE 1 END)
          * (CAST(substr({col}, 23, 2) AS INTEGER) * 60 + CAST(substr({col}, 25, 2) AS INTEGER)))
    END)"""
