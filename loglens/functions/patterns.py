"""Regular expressions that define how raw access-log lines are read.

All patterns use Java regex syntax, the dialect of Spark's ``rlike`` and
``regexp_extract``.  ``(?d)`` (UNIX_LINES) makes ``\\n`` the only line
terminator, so ``.`` and ``$`` treat a stray ``\\r`` or ``\\u0085`` as an
ordinary character.  ``\\S`` and ``\\d`` are ASCII classes in Java.
"""

# The client: everything before the first space of the raw line.
CLIENT = r"^([^ ]+)[ ]"

# The positional request path: from the first "/" after the first double
# quote up to the next space.  Quirks are intended: a query string is kept,
# a request without protocol keeps its closing quote, and an absolute URL
# gives "//host/...".
REQUEST_PATH = r"^[^\"]*\"[^/]*(/[^ ]*)[ ]"

# Common Log Format: ip identity username [time] "method url protocol" status
# size, optionally followed by referrer and user agent.  Groups 1-9 are the
# nine request fields in that order.
CLF = (
    r"(?d)^(\S+) (\S+) (.+?) \[([^\]]+)\] \"(\S+) (\S+)(?: +(\S*))?\" "
    r"(\d{3}) (\d{1,18}|-)(?: |$)"
)

# Names of the CLF groups, in group order.
CLF_FIELDS = (
    "ip",
    "identity",
    "username",
    "time",
    "method",
    "url",
    "protocol",
    "status",
    "size",
)

# The CLF time field: dd/MMM/yyyy:HH:mm:ss followed by a +hhmm or -hhmm offset.
CLF_TIME = r"^(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})$"

# English month abbreviations, January first.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Word separators for word counts: space, tab, newline, carriage return and
# form feed.  Vertical tab and non-ASCII spaces belong to words.
WORD_SEPARATORS = r"[ \t\n\r\f]+"

# White space deleted before n-gram counting: the six ASCII white-space
# characters (space, tab, newline, vertical tab, form feed, carriage return).
NGRAM_WHITESPACE = r"[ \t\n\x0B\f\r]+"


def re2_pattern(java_pattern: str) -> str:
    """The same pattern for RE2 engines (such as DuckDB's), used by the result SQL statements.

    Drops the ``(?d)`` flag (RE2's ``.`` and ``$`` already treat only ``\\n``
    as a line end) and spells ``\\S`` and ``\\d`` as explicit ASCII classes,
    because RE2's ``\\s`` leaves out the vertical tab.
    """
    return (
        java_pattern.replace("(?d)", "")
        .replace(r"\S", r"[^ \t\n\x0B\f\r]")
        .replace(r"\d", "[0-9]")
    )
