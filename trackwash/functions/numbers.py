"""Lenient conversion of JSON value text to typed values.

Decoding reads every declared key as text first: a JSON string gives its
contents, any other JSON value its JSON text.  These helpers turn that text
into numbers the way tracking clients send them: a JSON number or a string
holding one, fractions truncated toward zero for whole-number types.  Text
that is not a number converts to NULL, and callers decide whether that
rejects the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation with an optional exponent, as JSON writes numbers.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def is_number_text(text: Column) -> Column:
    return text.rlike(NUMBER_TEXT)


def lenient_whole(text: Column, target: str = "bigint") -> Column:
    """Number text to a whole number, truncated toward zero; NULL if not a number or out of range."""
    # Digits after the point are cut off as text: a cast to decimal would round the last ones.
    plain = F.substring_index(text, ".", 1).try_cast(target)
    with_exponent = text.try_cast("decimal(38,9)").try_cast(target)
    return F.when(is_number_text(text), F.when(text.rlike("[eE]"), with_exponent).otherwise(plain))


def lenient_double(text: Column) -> Column:
    return F.when(is_number_text(text), text.try_cast("double"))


def lenient_boolean(text: Column) -> Column:
    """``true``/``false`` (JSON booleans, or strings holding them) to boolean; else NULL."""
    return F.when(text == F.lit("true"), F.lit(True)).when(text == F.lit("false"), F.lit(False))


# JSON parsers read a fraction or exponent as a double and write it back in another form.  Where the text as
# written counts, such numbers are first made strings that start with this mark, two code points that no text uses.
NUMBER_MARK = "\ufdd0\ue000"
_FRACTION_AHEAD = r"[:,\[]\s*+-?[0-9]++[.eE]"
# ``from_json`` changes only numbers with an exponent, many digits, zeros at their end or less than 0.01.
_CHANGING_AHEAD = (
    r"[:,\[]\s*+-?[0-9]++(?:(?:\.[0-9]++)?[eE]|(?<=[0-9]{8})\.|\.(?:00|[0-9]{8,}|[0-9]++(?<=[0-9]0)))"
)
# From the end of the number before: strings, whole numbers and everything else up to the next number to mark.
_UP_TO_FRACTION = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)(?=\s*+[,}\]])"
)
_MARKED = f'"?{NUMBER_MARK}([-+.0-9eE]+)"?'
_MARKED_SHORTEST = f'"?{NUMBER_MARK}(-?[0-9]+[.][0-9]+?)0*"?(?![0-9.eE])'


def mark_numbers(json_text: Column, for_variant: bool = False) -> Column:
    """JSON text with its fractions as marked strings if a parser would write any of them in another form.

    Variants change more numbers than ``from_json`` does: they drop the zero of ``1.0``.
    """
    changing = _FRACTION_AHEAD if for_variant else _CHANGING_AHEAD
    return F.when(
        json_text.rlike(changing), F.regexp_replace(json_text, _UP_TO_FRACTION, f'$1"{NUMBER_MARK}$2"')
    ).otherwise(json_text)


def unmark_numbers(text: Column, shortest: bool = False) -> Column:
    """Text taken from marked JSON, its numbers as they were written or without zeros at their end."""
    plain = F.regexp_replace(text, _MARKED_SHORTEST, "$1") if shortest else text
    return F.when(F.contains(text, F.lit(NUMBER_MARK)), F.regexp_replace(plain, _MARKED, "$1")).otherwise(text)


def double_text(value: Column) -> Column:
    """The shortest decimal that reads back as the double, without an exponent from 0.0001 up to 10^16."""
    text, size = value.cast("string"), F.abs(value)
    plain = F.regexp_replace(text.try_cast("decimal(38,21)").cast("string"), r"(\.[0-9]+?)0+\z", "$1")
    return F.when(text.contains("E") & (size >= 1e-4) & (size < 1e16), plain).otherwise(text)
