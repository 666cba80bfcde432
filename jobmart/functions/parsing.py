"""Parsing rules: payload fields, epoch times, remote flags, run ids and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart.functions.text import WHITESPACE, lower_text, strip_ws
from jobmart.schemas import POSTING_LISTS, POSTING_TEXT

# Loose boolean spellings accepted for the remote flag (after trimming and
# lower-casing): the unique prefixes of true/false/yes/no, on/off and 1/0.
REMOTE_TRUE = ("t", "tr", "tru", "true", "y", "ye", "yes", "on", "1")
REMOTE_FALSE = ("f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0")

# Epoch seconds whose UTC instant falls in years 1 to 9999.
EPOCH_MIN = -62135596800
EPOCH_MAX = 253402300799
SECONDS_PER_DAY = 86400

_INTEGER_TEXT = rf"\A{WHITESPACE}*[+-]?[0-9]+{WHITESPACE}*\z"
RUN_ID_FORMAT = "yyyy_MM_dd_HHmmss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def posting_fields(payload) -> Column:
    """Struct of the posting's text fields (see ``schemas.POSTING_TEXT``)."""
    return F.from_json(_col(payload), POSTING_TEXT)


def as_written(payload, key: str, value) -> Column:
    """``value``, the text of the posting's ``key``, with a number spelled as in ``payload``.

    Spark's JSON reader gives ``1711207452.5`` as ``1.7112074525E9`` and ``1e2`` as
    ``100.0``.  Where a value looks like that, its own spelling is looked up by value.
    """
    v = _col(value)
    spellings = F.regexp_extract_all(_col(payload), F.lit(rf'(?<!\\)"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), 1)
    same = F.filter(spellings, lambda s: s.try_cast("double") == v.try_cast("double"))
    rewritten = v.rlike(r"\A(-?[0-9]+\.[0-9]+(E-?[0-9]+)?|0)\z")
    return F.when(rewritten, F.coalesce(F.try_element_at(same, F.lit(-1)), v)).otherwise(v)


#: Larger or smaller powers of ten than a JSON reader's numbers have aren't written out.
_LONGEST_POWER = 400


def _plain_number(text: Column) -> Column:
    """A JSON number by value, written without exponent and without outer zeros."""
    part = lambda i: F.regexp_extract(text, r"\A-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z", i)
    digits = F.regexp_replace(F.concat(part(1), part(2)), r"\A0+", "")
    short = F.regexp_replace(digits, r"0+\z", "")
    power = F.coalesce(part(3).try_cast("int"), F.lit(0)) - F.length(part(2)) + F.length(digits) - F.length(short)
    whole = F.length(short) + power  # digits before the point
    number = (
        F.when(F.abs(power) > _LONGEST_POWER, F.concat(short, F.lit("e"), power.cast("string")))
        .when(power >= 0, F.concat(short, F.repeat(F.lit("0"), power)))
        .when(whole > 0, F.concat(F.substring(short, F.lit(1), whole), F.lit("."), F.substring(short, whole + 1, F.length(short))))
        .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), short))
    )
    return F.when(short == "", "0").when(text.startswith("-"), F.concat(F.lit("-"), number)).otherwise(number)


def canonical_json(payload) -> Column:
    """Text that is equal for equal JSON values: key order, spacing and the spelling of
    numbers don't matter.  An object that repeats a key keeps its key order, and text that
    isn't JSON stays as it is."""
    p = _col(payload)
    # Sorted keys, no spacing, plain decimals; only what was read as a double still looks different.
    plain = F.to_json(F.try_parse_json(p))
    text = F.coalesce(plain, p)
    tokens = F.regexp_extract_all(text, F.lit(r'("[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*|[^\s"]|")'), 1)
    by_value = F.array_join(F.transform(tokens, lambda t: F.when(t.rlike(r"\A-?[0-9]"), _plain_number(t)).otherwise(t)), "")
    repeats_key = plain.isNull() & F.json_object_keys(p).isNotNull()
    return F.when(repeats_key | plain.rlike(r"[0-9](\.0|E-?[0-9]+)([,}\]]|\z)"), by_value).otherwise(text)


def posting_lists(payload) -> Column:
    """Struct of the posting's ``tags`` and ``job_types`` lists."""
    return F.from_json(_col(payload), POSTING_LISTS)


def epoch_seconds(text) -> Column:
    """Integer epoch seconds from text: optional sign and ASCII digits, outer
    whitespace allowed, within years 1 to 9999; NULL otherwise."""
    t = _col(text)
    n = F.when(t.rlike(_INTEGER_TEXT), strip_ws(t).try_cast("bigint"))
    return F.when(n.between(EPOCH_MIN, EPOCH_MAX), n)


def epoch_to_date(seconds) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    s = _col(seconds)
    days = ((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def date_key(d) -> Column:
    """A date as the integer yyyyMMdd."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def remote_flag(text) -> tuple[Column, Column]:
    """(is_remote, is_error) from the remote value as text.

    NULL stays NULL without error; an unreadable spelling gives NULL and an error.
    """
    t = _col(text)
    v = lower_text(strip_ws(t))
    flag = F.when(v.isin(*REMOTE_TRUE), F.lit(True)).when(v.isin(*REMOTE_FALSE), F.lit(False))
    return flag, (t.isNotNull() & flag.isNull())


def run_time_of(run_id) -> Column:
    """The UTC instant written in a run id (yyyy_MM_dd_HHmmss); NULL if malformed."""
    return F.try_to_timestamp(
        F.concat(_col(run_id), F.lit("+0000")), F.lit(RUN_ID_FORMAT + "Z")
    )


def run_date_of(run_id) -> Column:
    """The date part of a run id; NULL if it is not a valid yyyy_MM_dd date."""
    return F.try_to_date(F.substring(_col(run_id), 1, 10), "yyyy_MM_dd")


def page_file_parts(file_name) -> Column:
    """Struct (run_id, page, run_date, bad_name) parsed from a page file name.

    Names look like ``jobs_<run_id>_page_<n>`` with an optional extension.  The
    run id runs from after ``jobs_`` to the first ``_page_``; the page is the
    text after it up to the first dot, as a whole number.  A name without
    ``_page_``, with a non-numeric page or an invalid date is bad, and then the
    three parts are NULL.
    """
    name = _col(file_name)
    pos = F.instr(name, "_page_")
    run_id = F.when(pos > 0, F.substring(name, F.lit(6), pos - 6))
    tail = F.when(pos > 0, F.substring_index(F.substring(name, pos + 6, F.lit(1 << 30)), ".", 1))
    page = F.when(tail.rlike(r"\A[0-9]+\z"), tail.try_cast("int"))
    run_date = run_date_of(run_id)
    good = name.startswith("jobs_") & run_id.isNotNull() & page.isNotNull() & run_date.isNotNull()
    return F.struct(
        F.when(good, run_id).alias("run_id"),
        F.when(good, page).alias("page"),
        F.when(good, run_date).alias("run_date"),
        (~good).alias("bad_name"),
    )
