"""Column expressions for cleaning spreadsheet text.

Everything here is a built-in Spark expression except where NFKC is needed, which Spark lacks:
header norms (on distinct header texts only) and business-key cells, which cross into Python
once per row in Arrow batches.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

# Unicode white space as Python's str.isspace sees it: Java's Unicode \s plus the four
# information separators U+001C..U+001F.
_WS = "[\\s\\x1c-\\x1f]"
_TRIM_RE = f"(?U)^{_WS}+|{_WS}+$"
_WS_RUN_RE = f"(?U){_WS}+"
_ALL_WS_RE = f"(?U){_WS}"
VISIBLE_RE = "(?U)[^\\s\\x1c-\\x1f]"

# A date written as 4, 1-2 and 1-2 digits separated by '.', '-' or '/', with optional
# white space after a separator. Only the first occurrence in a cell is considered.
_MONTH_DAY_RE = f"[.\\-/]{_WS}*([0-9]{{1,2}})[.\\-/]{_WS}*([0-9]{{1,2}})"
DATE_RE = f"(?U)([0-9]{{4}}){_MONTH_DAY_RE}"
# A whole cell with such a date in its groups, which stay empty for the year 0000.
_DATE_CELL_RE = f"(?sU)^.*?(?:0000{_MONTH_DAY_RE.replace('(', '(?:')}|([0-9]{{4}}){_MONTH_DAY_RE}).*"

BOM = "﻿"
KEY_SEPARATOR = "\u001f"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_trim(c) -> Column:
    """Trim Unicode white space at both ends (Spark's trim only removes ASCII spaces)."""
    return F.regexp_replace(col_(c), _TRIM_RE, "")


def has_visible_cell(cells) -> Column:
    """Whether any cell of an array is non-blank after trimming Unicode white space.

    One regex find over the joined cells instead of a trim per cell in a lambda: the
    expression is compiled with the rest of the stage, which matters when it filters a scan.
    """
    return F.array_join(col_(cells), "").rlike(VISIBLE_RE)


def is_visible(c) -> Column:
    """Whether a cell is non-blank after trimming Unicode white space; most cells show it by their first character."""
    cell = col_(c)
    starts_visibly = lambda first, beyond: (cell >= first) & (cell < beyond)
    return starts_visibly("!", "\x7f") | starts_visibly("가", "\ud7a4") | cell.rlike(VISIBLE_RE)


def control_text(c) -> Column:
    """Control-sheet text: NULL as '', U+FEFF removed, trimmed at both ends, case kept."""
    return ws_trim(F.regexp_replace(F.coalesce(col_(c), F.lit("")), BOM, ""))


def is_blank(c) -> Column:
    return control_text(c) == ""


def truth_strict(c) -> Column:
    """Load-time truth rule: TRUE in any case, surrounding white space ignored."""
    return F.upper(control_text(c)) == "TRUE"


def truth_dashboard(c, trim: bool) -> Column:
    """Dashboard truth rule: TRUE, YES or 1 in any case; optionally without trimming."""
    v = control_text(c) if trim else F.coalesce(col_(c), F.lit(""))
    return F.upper(v).isin("TRUE", "YES", "1")


def truth_switch(c) -> Column:
    """Policy switch rule: TRUE, Y or 1 in any case, trimmed."""
    return F.upper(control_text(c)).isin("TRUE", "Y", "1")


def _nfkc_value(v):
    if v is None:
        return None
    if v.isascii():
        return v
    return unicodedata.normalize("NFKC", v)


@arrow_udf(StringType())
def nfkc(values: pa.Array) -> pa.Array:
    """Unicode NFKC normalization of a string column."""
    return pa.array(map(_nfkc_value, values.to_pylist()), pa.string())


_KEY_SPACE = r"[\s\v\pZ\x{1C}-\x{1F}\x{85}]+"
_KEY_DATE = r"(?P<year>\d{4})[.\-/][\s\pZ]*(?P<month>\d{1,2})[.\-/][\s\pZ]*(?P<day>\d{1,2})"
_KEY_NUMBER = r"^-?\d[\d,]*(\.\d+)?$"


def normalize_key_values(values: pa.Array) -> pa.Array:
    """Normalize key cells: equal keys in different spellings become equal texts.

    NFKC without U+FEFF, trimmed, with single spaces. A cell that holds a date becomes the first one
    as YYYY-MM-DD, without calendar check. A number loses commas, leading zeros and trailing
    zeros of its fraction. Case is kept, and null counts as empty.
    """
    # Arrow's own NFKC leaves Hangul syllables taken apart.
    text = pc.replace_substring(pa.array([_nfkc_value(value or "") for value in values.to_pylist()], pa.string()), BOM, "")
    text = pc.utf8_trim(pc.replace_substring_regex(text, _KEY_SPACE, " "), " ")
    found = pc.extract_regex(text, _KEY_DATE)
    year, month, day = (pc.struct_field(found, name) for name in ("year", "month", "day"))
    date = pc.binary_join_element_wise(year, pc.utf8_lpad(month, 2, "0"), pc.utf8_lpad(day, 2, "0"), "-")
    number = pc.replace_substring(text, ",", "")
    for pattern, kept in ((r"^(-?)0+(\d)", r"\1\2"), (r"(\.\d*?)0+$", r"\1"), (r"\.$", "")):
        number = pc.replace_substring_regex(number, pattern, kept)
    return pc.coalesce(date, pc.if_else(pc.match_substring_regex(text, _KEY_NUMBER), number, text))


@arrow_udf(ArrayType(StringType()))
def normalize_key_cells(cells: pa.Array) -> pa.Array:
    """Normalized key cells of every row (array in, array out), one Arrow batch at a time.

    The cells of the batch are flattened and dictionary-encoded, so each distinct value is
    normalized once (key cells repeat heavily: dates, campaign names, devices); the result is
    rebuilt with the original list offsets, without going through pandas.
    """
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    values = cells.flatten()
    encoded = pc.dictionary_encode(values)
    normalized = normalize_key_values(encoded.dictionary)
    out_values = pc.fill_null(normalized.take(encoded.indices), "")
    offsets = pc.subtract(cells.offsets, cells.offsets[0])
    return pa.ListArray.from_arrays(offsets, out_values, mask=cells.is_null())


# Joins on keys drop nulls first. That filter would be moved below the keys, and all cells be normalized a second time by workers of their own.
normalize_key_cells = normalize_key_cells.asNondeterministic()


def norm_report_after_nfkc(c) -> Column:
    """Report header profile after NFKC: drop U+FEFF, all white space and '_', lower-case."""
    return F.lower(F.regexp_replace(F.regexp_replace(col_(c), BOM, ""), f"{_ALL_WS_RE}|_", ""))


def norm_report(c) -> Column:
    """Report header profile: NFKC, then drop U+FEFF, white space and '_', lower-case."""
    return norm_report_after_nfkc(nfkc(col_(c)))


def norm_log(c) -> Column:
    """Log header profile: as the report profile, without NFKC."""
    return norm_report_after_nfkc(c)


def norm_control(c) -> Column:
    """Control header profile: drop U+FEFF and trim; '_' and case kept."""
    return ws_trim(F.regexp_replace(col_(c), BOM, ""))


def _as_date(text: Column) -> Column:
    # The T closes a date, so that a cell with only a year or month isn't taken for one.
    return F.concat(text, F.lit("T")).try_cast("date")


def _leading_date(c) -> Column:
    """The date that most date cells start with, written in ten characters; NULL if it takes a closer look."""
    start = F.substring(col_(c), 1, 10)
    plain = (F.octet_length(start) == 10) & F.substring(start, 5, 1).isin(".", "-", "/") & F.substring(start, 8, 1).isin(".", "-", "/")
    return F.when(plain & (start >= "0001"), _as_date(F.translate(start, "./", "--")))


# A cell of printable ASCII and Hangul, which NFKC leaves as it is, with its first date in groups; they stay empty for any other.
_PLAIN_DATE_RE = "(?s)^(?:[ -~가-힣]*?([0-9]{4})[.\\-/] *([0-9]{1,2})[.\\-/] *([0-9]{1,2})[ -~가-힣]*|.*)\\z"


def key_date(c) -> Column:
    """The date that a key cell is normalized to, where that can be told without normalizing it; else NULL."""
    return F.coalesce(_leading_date(c), _as_date(F.regexp_replace(col_(c), _PLAIN_DATE_RE, "$1-$2-$3")))


def parse_report_date(c) -> Column:
    """First date-pattern match of a raw cell as a DATE, NULL unless a real calendar date."""
    told = key_date(c)
    return F.coalesce(F.when(F.year(told) > 0, told), _as_date(F.regexp_replace(col_(c), _DATE_CELL_RE, "$1-$2-$3")))


def seoul_time(instant) -> Column:
    """Wall-clock time in Seoul, by which files and runs are dated, of an instant such as a file's time."""
    return F.convert_timezone(None, F.lit("Asia/Seoul"), col_(instant))


def year_label(d) -> Column:
    return F.when(col_(d).isNotNull(), F.year(col_(d)).cast("string")).otherwise(F.lit(""))


def month_label(d) -> Column:
    return F.when(col_(d).isNotNull(), F.format_string("%02d월", F.month(col_(d)))).otherwise(F.lit(""))


def week_label(d) -> Column:
    """'MM월 N주' of the week's Thursday (Monday-based weeks): a week belongs to the month
    holding most of its days."""
    thursday = F.date_add(col_(d), F.lit(3) - F.weekday(col_(d)))
    label = F.format_string(
        "%02d월 %d주", F.month(thursday), F.floor((F.dayofmonth(thursday) - 1) / 7).cast("int") + 1
    )
    return F.when(col_(d).isNotNull(), label).otherwise(F.lit(""))


FRACTION_RE = "[.][0-9]*[1-9][0-9]*$"


def remove_vat_cell(c) -> Column:
    """Take 10% VAT out of a whole-number money cell: floor(n / 1.1 + 0.5).

    Commas are removed and the text trimmed first; blanks, text, fractions and non-finite
    values pass through unchanged. The rounding is done exactly in integers as
    floor((20n + 11) / 22).
    """
    raw = col_(c)
    text = ws_trim(F.regexp_replace(F.coalesce(raw, F.lit("")), ",", ""))
    as_dec = text.try_cast("decimal(38,6)")
    # The cast rounds to six places, so a fraction is looked for in the text as well.
    integral = as_dec.isNotNull() & (as_dec == F.floor(as_dec)) & ~text.rlike(FRACTION_RE)
    n = as_dec.cast("decimal(38,0)")
    x = n * F.lit(20) + F.lit(11)
    q = ((x - F.pmod(x, F.lit(22))) / F.lit(22)).cast("decimal(38,0)")
    return F.when((text != "") & integral, q.cast("string")).otherwise(raw)


def redact(c) -> Column:
    """First four characters, '...', last four; '****' when eight characters or fewer."""
    v = control_text(c)
    return F.when(
        F.length(v) > 8, F.concat(F.substring(v, 1, 4), F.lit("..."), F.substring(v, -4, 4))
    ).otherwise(F.lit("****"))
