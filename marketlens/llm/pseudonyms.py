"""Format-preserving pseudonyms for personal data, in Spark's own functions only.

Card and account numbers, phone and social security numbers, network addresses and dates are replaced by other
values of the same format: a keyed Feistel network permutes all values of a format. Equal values get equal
pseudonyms in every document, so records stay linked; different values never share one; and who has
the key can reverse it. Card numbers with a valid check digit get a pseudonym with a valid check
digit. E-mail addresses have no fixed set of values; they get a keyed hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_EDGE = r"(?<![\w.+-])"
#: Formats in order of precedence where several could match.
FORMATS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "address": _EDGE + r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w-]|\.\d)",
    "date": _EDGE + r"(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w-])",
    # Day first; slashed ones also month first where the second number can be no month.
    "local_date": _EDGE + r"(?:(?:0[1-9]|[12]\d|3[01])(?:/(?:0[1-9]|1[0-2])/|\.(?:0[1-9]|1[0-2])\.)"
                  r"|(?:0[1-9]|1[0-2])/(?:1[3-9]|2\d|3[01])/)(?:19|20)\d\d(?![\w/-]|\.\d)",
    "social_security": _EDGE + r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-]|\.\d)",
    "phone": r"\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}(?!\d)",
    # Without a country code: (555) 123-4567, 555-123-4567, 555.123.4567, or ten or eleven digits from 0 in groups.
    "local_phone": _EDGE + r"(?:\([2-9]\d\d\) ?\d{3}[ .-]\d{4}|[2-9]\d\d(?:-\d{3}-|\.\d{3}\.)\d{4}"
                   r"|(?=0(?:[ -]?\d){9,10}(?![ -]?\d))0\d{2,4}[ -]\d{3,4}[ -]?\d{3,4})(?![\w-]|\.\d)",
    # Long numbers anywhere, in fours, as 4-6-5 or in one piece; shorter ones only as words of their own.
    "number": r"(?<!\d)(?:\d{12,19}|\d{4}(?:[ -]\d{4}){2}(?:[ -]\d{1,4}){0,2}|3[47]\d\d[ -]\d{6}[ -]\d{5})(?!\d)"
              r"|(?<!\w)\d{9,11}(?!\w)",
}
ANY = "|".join(f"(?:{pattern})" for pattern in FORMATS.values())

#: Dates are permuted within 270 x 270 days from the first one.
FIRST_DAY, DAYS_ROOT = "1900-01-01", 270


def _random(key: str, turn: Column, half: Column, context: Column, size: Column) -> Column:
    """A keyed pseudorandom number from 0 to below ``size``."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), context.cast("string"), half.cast("string")), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, context: Column) -> Column:
    """Permutes the pairs (``left``, ``right``) of numbers below the two sizes; returns a struct of the two."""
    def turn(state: Column, n: Column) -> Column:
        size = F.when(n % 2 == 0, left_size).otherwise(right_size)
        return F.struct(state["b"].alias("a"), F.pmod(
            state["a"] + _random(key, n, state["b"], context, size), size).alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permuted_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits (2 to 36); a one-to-one mapping for each length."""
    n = F.length(digits)
    half = (n / 2).cast("int")
    ten = F.lit(10).cast("double")
    state = feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), F.pow(ten, half).cast("long"),
                    F.pow(ten, n - half).cast("long"), key, n)
    return F.concat(F.lpad(state["a"].cast("string"), half, F.lit("0")),
                    F.lpad(state["b"].cast("string"), n - half, F.lit("0")))


def check_sum(digits: Column) -> Column:
    """Luhn sum modulo 10 of a string of digits; 0 for a valid card number."""
    def value(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(place % 2 == 0, digit.cast("int")).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b) % 10


def _number(digits: Column, key: str) -> Column:
    """A valid number stays valid and an invalid one invalid, so the mapping is one-to-one."""
    body = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    right = (10 - check_sum(F.concat(body, F.lit("0")))) % 10
    return F.concat(body, ((right + check_sum(digits)) % 10).cast("string"))


def _in_place(original: Column, digits: Column) -> Column:
    """``original`` with its digits replaced in order; separators stay."""
    def put(state: Column, character: Column) -> Column:
        digit = character.between("0", "9")
        return F.struct(
            F.concat(state["out"], F.when(digit, F.substr(digits, state["at"], F.lit(1))).otherwise(character)).alias("out"),
            (state["at"] + digit.cast("int")).alias("at"))

    return F.aggregate(F.split(original, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), put)["out"]


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    size = F.lit(65536).cast("long")
    pair = feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], size, size, key, F.lit("address"))
    return F.concat_ws(".", *[(x / 256).cast("int").cast("string") if high else (x % 256).cast("string")
                              for x in (pair["a"], pair["b"]) for high in (True, False)])


def _date(value: Column, key: str, form: str = "yyyy-MM-dd") -> Column:
    """The same day gets the same pseudonym in every ``form``. Impossible days such as 2023-02-30 stay."""
    root = F.lit(DAYS_ROOT).cast("long")
    days = F.datediff(F.try_to_date(value, form), F.lit(FIRST_DAY).cast("date"))
    pair = feistel((days / root).cast("long"), days % root, root, root, key, F.lit("date"))
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), (pair["a"] * root + pair["b"]).cast("int"))
    return F.when(days.between(0, DAYS_ROOT ** 2 - 1), F.date_format(moved, form)).otherwise(value)


def _month_first_date(value: Column, key: str) -> Column:
    """Dates such as 12/31/1980 are permuted among themselves, so that none turns into one read day first.

    Days up to 28 are permuted with their months; later ones stay, and move to other months that have them. The 29th of
    February and impossible days stay.
    """
    month, day, year = (F.substring(value, at, n).cast("long") for at, n in ((1, 2), (4, 2), (7, 4)))
    months = (F.when(day <= 28, F.sequence(F.lit(1), F.lit(12)))
              .when(day <= 30, F.array_except(F.sequence(F.lit(1), F.lit(12)), F.array(F.lit(2))))
              .otherwise(F.array(*map(F.lit, (1, 3, 5, 7, 8, 10, 12)))))
    first, days = F.when(day <= 28, 13).otherwise(day), F.when(day <= 28, 16).otherwise(1)
    place = F.array_position(months, month.cast("int"))
    pair = feistel((place - 1) * days + day - first, year - 1900, F.size(months).cast("long") * days,
                   F.lit(200).cast("long"), key, F.concat(F.lit("month first "), first.cast("string")))
    new_month = F.get(months, F.floor(pair["a"] / days).cast("int"))
    return F.when(place > 0, F.format_string("%02d/%02d/%04d", new_month, first + pair["a"] % days, pair["b"] + 1900)
                  ).otherwise(value)


def _social_security(digits: Column, key: str) -> Column:
    """Areas 001 to 899 but 666, groups from 01 and serial numbers from 0001 are valid, and stay so."""
    area, group, serial = (F.substring(digits, at, n).cast("long") for at, n in ((1, 3), (4, 2), (6, 4)))
    pair = feistel((area - 1 - (area > 666).cast("long")) * 99 + group - 1, serial - 1, F.lit(898 * 99).cast("long"),
                   F.lit(9999).cast("long"), key, F.lit("social security"))
    place = F.floor(pair["a"] / 99)
    return F.format_string("%03d%02d%04d", place + 1 + (place >= 665).cast("long"), pair["a"] % 99 + 1, pair["b"] + 1)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value in one of ``FORMATS``."""
    digits = F.regexp_replace(value, "[^0-9]", "")

    def has_format(name: str) -> Column:
        return value.rlike(f"^(?:{FORMATS[name]})$")

    return (F.when(value.contains("@"), F.concat(
                F.lit("user."), F.substring(F.sha2(F.concat(F.lit(key + "|email|"), F.lower(value)), 256), 1, 16),
                F.lit("@example.org")))
            .when(has_format("address"), _address(value, key))
            .when(has_format("date"), _date(value, key))
            .when(has_format("local_date"), F.when(value.contains("."), _date(value, key, "dd.MM.yyyy"))
                  .when(F.substring(value, 4, 2) > "12", _month_first_date(value, key))
                  .otherwise(_date(value, key, "dd/MM/yyyy")))
            .when(has_format("social_security"), _in_place(value, _social_security(digits, key)))
            .when(value.startswith("+"), _in_place(value, permuted_digits(digits, key)))
            # The first digit tells how such a number is dialled; it stays.
            .when(has_format("local_phone"), _in_place(value, F.concat(
                F.substring(digits, 1, 1), permuted_digits(F.substr(digits, F.lit(2)), key))))
            .otherwise(_in_place(value, _number(digits, key))))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", found_col: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; all rows and other columns stay.

    ``key`` is secret. With ``found_col``, that column is set to the number of values replaced. NULL texts stay
    NULL and count 0.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    replaced = F.array_join(F.zip_with(
        F.split(text, ANY, -1), found,
        lambda between, value: F.concat(between, F.when(value.isNull(), "").otherwise(pseudonym(value, key)))), "")
    has_any = text.rlike("[0-9@]") & text.rlike(ANY)
    new = {text_col: F.when(has_any, replaced).otherwise(text)}
    if found_col:
        new[found_col] = F.coalesce(F.when(has_any, F.size(found)), F.lit(0))
    return docs.withColumns(new)
