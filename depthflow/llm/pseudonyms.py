"""Replace personal data by pseudonyms of the same format.

Numbers and dates are validated and then permuted within their format by a
keyed Feistel network: two halves of the digits take turns in being shifted
by a keyed hash of the other half.  Different values stay different, and
equal values get the same pseudonym in every document, so records stay
linked without the original.  A card number keeps its length and a right
check digit, and long numbers without one stay as they are; a date stays a date, an address keeps four numbers up
to 255.  Mail addresses and secrets have no order to permute; they get a
keyed digest of the same shape.

Only DataFrame functions are used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthflow.llm.storage import free_name

ROUNDS = 8

# Numbers that are cards if their check digit is right.  The usual layouts are
# also tried at every group of digits, so a number beside a card doesn't hide it.
LONG_NUMBER = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
CARD_LAYOUTS = (r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}",
                r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}")

# What is looked for; the first kind that matches at a place wins.
MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}"
SECRET = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])"
ISO_DATE = r"(?<!\d)(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!\d)"
DOTTED_DATE = r"(?<!\d)(?:0[1-9]|[12]\d|3[01])\.(?:0[1-9]|1[0-2])\.(?:19|20)\d\d(?!\d)"
SLASHED_DATE = r"(?<!\d)(?:0[1-9]|[12]\d|3[01])/(?:0[1-9]|1[0-2])/(?:19|20)\d\d(?!\d)"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
# North American numbers, and those of any country that begin with a plus sign.
# Where a country's numbers have one length, digits that follow are not part of them.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_DIGIT = rf"(?:[ .()/-]{{0,2}}(?!(?<!\d)(?:{'|'.join(CARD_LAYOUTS)}))\d)"
PHONE = (r"(?<![\d+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3}[ .-]\d{4}"
         rf"|\+1{_DIGIT}{{10}}|\+3[34](?: ?\(0\))?{_DIGIT}{{9}}|{COUNTRY}{_DIGIT}{{7,12}})(?!\d)")
PERSON = r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
ANY = "|".join((MAIL, SECRET, ISO_DATE, DOTTED_DATE, SLASHED_DATE, ADDRESS, PHONE, PERSON))

# Every match has a character of this kind or is a long run of hexadecimal letters.
HINT = r"[@\d]|[A-Fa-f]{32}"

# Dates from here on, in a span that is a product of two like numbers.
FIRST_DAY = dt.date(1900, 1, 1)
DAY_SIDES = (270, 271)


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def keyed_number(key: str, *parts: Column) -> Column:
    """A number below 16**15 that only holders of the key can compute."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256),
                              1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str,
            tweak: Column) -> Column:
    """Permute pairs of numbers below the given sizes; returns a struct of left and right."""
    pair = lambda a, b: F.struct(a.cast("long").alias("left"), b.cast("long").alias("right"))
    turn = lambda state, i: F.when(i % 2 == 0, pair(
        (state["left"] + keyed_number(key, tweak, i, state["right"]) % left_size) % left_size, state["right"])
    ).otherwise(pair(
        state["left"], (state["right"] + keyed_number(key, tweak, i, state["left"]) % right_size) % right_size))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), pair(left, right), turn)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 36), one for one."""
    def permute(digits: Column) -> Column:
        length = F.length(digits)
        half = F.floor(length / 2).cast("int")
        size = lambda n: F.pow(F.lit(10.0), n).cast("long")
        out = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, length),
                      size(half), size(length - half), key, F.concat(F.lit(kind), length))
        return with_value(out, lambda x: F.concat(F.lpad(x["left"].cast("string"), half, "0"),
                                                  F.lpad(x["right"].cast("string"), length - half, "0")))

    return with_value(digits, permute)


def check_digit(payload: Column) -> Column:
    """The digit that completes a payload under the Luhn rule."""
    # From the right, every other digit is doubled and the digits of the result are added.
    digits = F.split(F.reverse(payload), "")
    added = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - 9 * (d.cast("int") > 4).cast("int"))
                        .otherwise(d.cast("int")))
    return (10 - F.aggregate(added, F.lit(0), lambda total, d: total + d) % 10) % 10


def card_numbers(text: Column) -> Column:
    """The different card numbers in a text, as they are written there."""
    found = [F.regexp_extract_all(text, F.lit(LONG_NUMBER), F.lit(0)),
             *[F.regexp_extract_all(text, F.lit(rf"(?<!\d)(?=({layout})(?!\d))"), F.lit(1)) for layout in CARD_LAYOUTS]]
    valid = lambda digits: F.right(digits, F.lit(1)).cast("int") == check_digit(
        F.substring(digits, F.lit(1), F.length(digits) - 1))
    return F.filter(F.array_distinct(F.flatten(F.array(*found))),
                    lambda x: with_value(F.regexp_replace(x, r"\D", ""), valid))


def in_shape(shape: Column, digits: Column) -> Column:
    """Put digits in place of those of ``shape``, keeping its other characters."""
    place = lambda digits: F.aggregate(
        F.split(shape, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("used")),
        lambda state, c: F.when(c.rlike(r"^\d$"), F.struct(
            F.concat(state["text"], F.substring(digits, state["used"] + 1, F.lit(1))).alias("text"),
            (state["used"] + 1).alias("used")))
        .otherwise(F.struct(F.concat(state["text"], c).alias("text"), state["used"].alias("used"))))["text"]
    return with_value(digits, place)


def _card(found: Column, key: str) -> Column:
    def renew(digits: Column) -> Column:
        payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
        return with_value(permuted_digits(payload, key, "card"), lambda new: F.concat(
            new, check_digit(new).cast("string")))

    return in_shape(found, with_value(F.regexp_replace(found, r"\D", ""), renew))


def _phone(found: Column, key: str) -> Column:
    country = F.regexp_extract(found, rf"^(?:{COUNTRY}[ .-]?)?", 0)
    rest = F.substring(found, F.length(country) + 1, F.length(found))
    return F.concat(country, in_shape(rest, permuted_digits(F.regexp_replace(rest, r"\D", ""), key, "phone")))


def _address(found: Column, key: str) -> Column:
    part = lambda i: F.element_at(F.split(found, r"\."), i).cast("long")
    out = feistel(part(1) * 256 + part(2), part(3) * 256 + part(4), F.lit(65536), F.lit(65536), key,
                  F.lit("address"))
    return with_value(out, lambda x: F.concat_ws(
        ".", F.floor(x["left"] / 256), x["left"] % 256, F.floor(x["right"] / 256), x["right"] % 256))


def _date(found: Column, form: str, key: str) -> Column:
    """Another date in the same form; text that looks like a date but is none stays."""
    day = F.datediff(F.try_to_timestamp(found, F.lit(form)).cast("date"), F.lit(FIRST_DAY))
    a, b = DAY_SIDES
    out = feistel(F.floor(day / b), day % b, F.lit(a), F.lit(b), key, F.lit("date"))
    new = with_value(out, lambda x: F.date_add(F.lit(FIRST_DAY), (x["left"] * b + x["right"]).cast("int")))
    return F.when(day.isNull(), found).otherwise(F.date_format(new, form))


def _mail(found: Column, key: str) -> Column:
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat(F.lit(key + "|mail|"), F.lower(found)), 256), 1, 16),
                    F.lit("@example.invalid"))


def _secret(found: Column, key: str) -> Column:
    digest = lambda i: F.sha2(F.concat(F.lit(f"{key}|secret{i}|"), F.lower(found)), 256)
    new = F.substring(F.concat(digest(0), digest(1)), F.lit(1), F.length(found))
    return F.when(found == F.upper(found), F.upper(new)).otherwise(new)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of a matched value."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (F.when(found.contains("@"), _mail(found, key))
            .when(whole(SECRET), _secret(found, key))
            .when(whole(ISO_DATE), _date(found, "yyyy-MM-dd", key))
            .when(whole(DOTTED_DATE), _date(found, "dd.MM.yyyy", key))
            .when(whole(SLASHED_DATE), _date(found, "dd/MM/yyyy", key))
            .when(whole(ADDRESS), _address(found, key))
            .when(whole(PHONE), _phone(found, key))
            .when(whole(PERSON), in_shape(found, permuted_digits(F.regexp_replace(found, r"\D", ""), key, "person")))
            .otherwise(_card(found, key)))


def pseudonymise(documents: DataFrame, key: str, count: str = "n_replaced") -> DataFrame:
    """Replace personal data in ``text``; adds the number of values found, under the name ``count``.

    All other columns stay as they are, except one that is called ``count``.
    A null text stays null with 0 values, and a text without personal data is
    not changed at all.
    """
    documents = documents.drop(count)
    found, cards, pattern = (free_name(documents, name) for name in ("found", "cards", "pattern"))
    # Cards are looked for by their own digits, since a pattern cannot test the check digit.
    either = F.when(F.size(cards) > 0, F.concat(F.lit(ANY + r"|(?<!\d)(?:"), F.array_join(cards, "|"), F.lit(r")(?!\d)"))
                    ).otherwise(F.lit(ANY))
    matches = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.col(pattern), F.lit(0)))
    new = F.concat(F.transform(found, lambda x: pseudonym(x, key)), F.array(F.lit("")))
    pieces = F.zip_with(F.split("text", F.col(pattern)), new, lambda text, value: F.concat(text, value))
    return (documents.withColumn(cards, F.when(F.col("text").rlike(LONG_NUMBER), card_numbers(F.col("text"))))
            .withColumn(pattern, either)
            .withColumn(found, matches)
            .withColumn("text", F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(F.col("text")))
            .withColumn(count, F.when(F.col(found).isNull(), 0).otherwise(F.size(found)))
            .drop(found, cards, pattern))
