"""Numbers: coercing text, rounding money, narrowing quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import missing_to_null, strip_text

# A finite decimal numeral: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent.
NUMERAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MONEY_TYPE = "decimal(12,2)"
MONEY_SUM_TYPE = "decimal(22,2)"
# Doubles at or above this magnitude round to 11 integer digits, which
# decimal(12,2) cannot hold.
MONEY_LIMIT = 9999999999.995
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
_INF = float("inf")


def coerce_numeric(c: Column, default: float | None = None) -> Column:
    """Text to a double: the exact value of a stripped finite numeral.

    Anything else (NULL, missing-value words, ``NaN``, ``Infinity``,
    ``1,234.50``, ``12.5.1``, junk, or a numeral too large for a double)
    gives ``default``, which is NULL unless given.  Never raises.
    """
    text = strip_text(missing_to_null(c))
    value = F.when(text.rlike(NUMERAL_PATTERN), text.try_cast("double"))
    finite = F.when(F.abs(value) < F.lit(_INF), value)
    return finite if default is None else F.coalesce(finite, F.lit(float(default)))


def coerce_whole_number(c: Column) -> Column:
    """Text to a bigint when it is a numeral with a whole value ('2.0' -> 2, '1e3' -> 1000).

    Judged by the numeral's digits and exponent, so no value is rounded however
    many digits it has.  Fractions, junk and values outside the bigint range give NULL.
    """
    text = strip_text(missing_to_null(c))
    return F.when(text.rlike(r"^[+-]?[0-9]{1,18}$"), text.try_cast("bigint")).when(text.rlike(NUMERAL_PATTERN), _whole_value(text))


def _whole_value(numeral: Column) -> Column:
    whole = F.regexp_extract(numeral, r"^[+-]?([0-9]*)", 1)
    fraction = F.regexp_extract(numeral, r"\.([0-9]*)", 1)
    power = F.regexp_extract(numeral, r"[eE](.*)$", 1)
    # The value is 0.digits times ten to the power of places; an exponent too large for a bigint has no places.
    digits = F.rtrim(F.ltrim(F.concat(whole, fraction), F.lit("0")), F.lit("0"))
    zeros = F.length(F.concat(whole, fraction)) - F.length(F.ltrim(F.concat(whole, fraction), F.lit("0")))
    places = F.length(whole) - zeros + F.when(power == "", F.lit(0)).otherwise(power.try_cast("bigint"))
    sign = F.when(F.startswith(numeral, F.lit("-")), "-").otherwise("")
    value = F.concat(sign, F.rpad(digits, places.cast("int"), "0")).try_cast("bigint")
    return F.when(digits == "", F.lit(0).cast("bigint")).when(places.between(F.length(digits), F.lit(19)), value)


def cast_money(c: Column) -> Column:
    """Round a double to exact cents as ``decimal(12,2)``.

    Rounds half away from zero from the double's shortest decimal form
    (1.005 -> 1.01).  A value that needs more than ten integer digits raises
    an error instead of turning NULL, whatever the ANSI setting.
    """
    return F.when(
        F.abs(c) >= F.lit(MONEY_LIMIT),
        F.raise_error(F.concat(F.lit("money value out of range for decimal(12,2): "), c.cast("string"))),
    ).otherwise(c.cast(MONEY_TYPE))


def cast_quantity(c: Column) -> Column:
    """Narrow a bigint to int; a value outside the int range raises an error."""
    return F.when(
        (c < F.lit(INT_MIN)) | (c > F.lit(INT_MAX)),
        F.raise_error(F.concat(F.lit("quantity out of range for int: "), c.cast("string"))),
    ).otherwise(c.cast("int"))


def round_half_even_cents(x: Column) -> Column:
    """Round a double to two decimals judged on its exact binary value.

    Below a billion, a hundredfold is off by far less than a thousandth of a cent, so only values
    that near to half a cent need the exact arithmetic.
    """
    cents = x * 100
    clear = (F.abs(x) < 1e9) & (F.abs(cents - F.floor(cents) - 0.5) > 1e-3)
    return F.when(clear, F.rint(cents) / 100).otherwise(_round_exactly(x))


def _round_exactly(x: Column) -> Column:
    """``round_half_even_cents`` for any value.

    Ties (exactly representable half cents such as 0.125) go to the even cent,
    and a double such as 2.675, whose exact value lies just below the half
    cent, rounds down.  The double is split exactly into a 53-bit integer
    mantissa and a power of two, so the rounding is exact integer arithmetic.
    """
    a = F.abs(x)
    e0 = F.floor(F.log2(a))
    e = (
        F.when(F.pow(F.lit(2.0), e0) > a, e0 - 1)
        .when(F.pow(F.lit(2.0), e0 + 1) <= a, e0 + 1)
        .otherwise(e0)
    )
    shift = (F.lit(52) - e).cast("int")
    mantissa = (a * F.pow(F.lit(2.0), shift)).cast("long")
    scaled = mantissa * F.lit(100)
    quotient = F.call_function("shiftright", scaled, shift)
    remainder = scaled - F.call_function("shiftleft", quotient, shift)
    half = F.call_function("shiftleft", F.lit(1).cast("long"), shift - 1)
    up = (remainder > half) | ((remainder == half) & (F.pmod(quotient, F.lit(2)) == 1))
    cents = quotient + F.when(up, F.lit(1)).otherwise(F.lit(0))
    rounded = F.signum(x) * (cents.cast("double") / F.lit(100.0))
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(x), x)
        .when(a >= F.lit(2.0**52), x)  # already a whole number
        .when(a < F.lit(0.001), x * 0.0)  # rounds to a signed zero
        .otherwise(rounded)
    )


def line_amount(price: Column, quantity: Column) -> Column:
    """Unit price times quantity, rounded to the cent (exact, ties to even)."""
    return round_half_even_cents(price * quantity.cast("double"))
