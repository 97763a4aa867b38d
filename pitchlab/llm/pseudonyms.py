"""Replace personal data in texts by pseudonyms of the same format."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.expressions import let

ROUNDS = 8
DIGITS, HEX = ("0123456789",), ("0123456789ABCDEF",)
LETTERS_AND_DIGITS = (*DIGITS, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

LOCAL = "[A-Za-z0-9._%+-]"
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
EMAIL = rf"(?<!{LOCAL}){LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?[0-9])"
DATE = r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9])"
CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?: [0-9]{4}){3}|[0-9]{4}(?:-[0-9]{4}){3})(?![0-9])"
#: Country calling codes besides 1, as assigned.
CODE = (
    r"(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
    r"|2(?:1[12368]|[2-6][0-9]|9[01789])|3[57][0-9]|38[0-35-79]|42[013]|5[09][0-9]|6[78][0-9]|69[0-2]|80[08]|85[02356]|87[08]|88[0-368]|96[0-8]|97[0-79]|99[2-68])"
)
COUNTRY = rf"\+(?:1|{CODE})"
GAP = r"[ \u00A0\u202F/()\u2010\u2011\u2013-]{0,3}"
#: A number of up to nine digits written in thousands.
AMOUNT = r"\+[0-9]{1,3}(?:[ \u00A0\u202F][0-9]{3}){1,2}(?![ \u00A0\u202F]?[0-9])"
#: Ten digits in the commonest grouping; up to 13 in any, where another value may begin from the seventh on; or groups joined by dots.
PHONE = (
    rf"{COUNTRY}[ .-]?(?:\([0-9]{{3}}\)|[0-9]{{3}})[ .-]?[0-9]{{3}}[ .-]?[0-9]{{4}}(?![0-9])"
    rf"|(?!{AMOUNT})\+{CODE}(?:{GAP}[0-9]){{6}}(?:{GAP}(?!{DATE}|{ADDRESS}|{CARD})[0-9]){{0,7}}(?![.,]?[0-9])"
    rf"|\+{CODE}[ .]?[0-9]{{2,4}}(?:\.[0-9]{{2,4}}){{2,4}}(?![.,]?[0-9])"
)
PERSONAL = "|".join([EMAIL, PHONE, ADDRESS, DATE, CARD])

FIRST_DAY, DAYS_LEFT, DAYS_RIGHT = "1900-01-01", 17, 4297  # 17 * 4297 days end on 2099-12-31
MOST_TRIES = 64


def feistel(left: Column, right: Column, change: Sequence[Callable[[Column, Column, Column], Column]]) -> Column:
    """Alternately change one half by what the other holds; this can be undone, so different values stay different."""
    steps = F.sequence(F.lit(1), F.lit(ROUNDS))

    def step(halves: Column, turn: Column) -> Column:
        x, y = halves["x"], halves["y"]
        return F.when(turn % 2 == 1, F.struct(change[0](x, y, turn).alias("x"), y.alias("y"))).otherwise(
            F.struct(x.alias("x"), change[1](y, x, turn).alias("y"))
        )

    return F.aggregate(steps, F.struct(left.alias("x"), right.alias("y")), step)


def digest(key: str, turn: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), value.cast("string"), F.lit(key)), 256)


def permuted(value: Column, key: str, alphabets: Sequence[str]) -> Column:
    """A string of the same length, each character replaced by one of its own alphabet; others stay."""

    def shifted(half: Column, other: Column, turn: Column) -> Column:
        def characters(codes: Column) -> Column:
            def one(char: Column, at: Column) -> Column:
                by = F.conv(F.substr(codes, at * 2 % 62 + 1, F.lit(2)), 16, 10).cast("int")
                found = char
                for alphabet in alphabets:
                    place = F.instr(F.lit(alphabet), char)
                    found = F.when(place > 0, F.substr(F.lit(alphabet), (place - 1 + by) % len(alphabet) + 1, F.lit(1))).otherwise(found)
                return found

            return F.array_join(F.transform(F.split(half, ""), one), "")

        return F.when(F.length(half) == 0, half).otherwise(let(digest(key, turn, other), characters))

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = feistel(F.substr(value, F.lit(1), middle), F.substr(value, middle + 1), (shifted, shifted))
    return let(halves, lambda h: F.concat(h["x"], h["y"]))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def filled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in order."""

    def one(char: Column, at: Column) -> Column:
        before = F.length(digits_of(F.substr(form, F.lit(1), at + 1)))
        return F.when(char.between("0", "9"), F.substr(digits, before, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(form, ""), one), "")


def check_digit(payload: Column) -> Column:
    """The digit that makes a payment card number valid: every other digit counts twice, from the right."""

    def worth(char: Column, at: Column) -> Column:
        digit = char.cast("int")
        return F.when(at % 2 == 0, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    total = F.aggregate(F.transform(F.split(F.reverse(payload), ""), worth), F.lit(0), lambda a, b: a + b)
    return ((10 - total % 10) % 10).cast("string")


def card(value: Column, key: str) -> Column:
    def renumbered(digits: Column) -> Column:
        payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
        new = let(permuted(payload, key, DIGITS), lambda p: F.concat(p, check_digit(p)))
        return F.when(check_digit(payload) == F.right(digits, F.lit(1)), let(new, lambda n: filled(value, n))).otherwise(value)

    return let(digits_of(value), renumbered)


def phone(value: Column, key: str) -> Column:
    """The country code stays, and a zero in brackets after it."""
    def renumbered(country: Column) -> Column:
        rest = F.substr(value, F.length(country) + 1)
        return let(permuted(digits_of(rest), key, DIGITS), lambda n: F.concat(country, filled(rest, n)))

    return let(F.regexp_extract(value, rf"^{COUNTRY}(?:{GAP}\(0\))?", 0), renumbered)


def address(value: Column, key: str) -> Column:
    codes = F.array_join(F.transform(F.split(value, r"\."), lambda part: F.lpad(F.hex(part.cast("int")), 2, "0")), "")
    places = F.array(*[F.lit(at) for at in (1, 3, 5, 7)])
    return let(permuted(codes, key, HEX), lambda new: F.array_join(
        F.transform(places, lambda at: F.conv(F.substr(new, at, F.lit(2)), 16, 10)), "."
    ))


def date(value: Column, key: str) -> Column:
    def added(size: int) -> Callable[[Column, Column, Column], Column]:
        return lambda half, other, turn: F.pmod(half + F.conv(F.substr(digest(key, turn, other), F.lit(1), F.lit(8)), 16, 10).cast("long"), F.lit(size))

    def permuted_day(day: Column) -> Column:
        halves = feistel(F.floor(day / DAYS_RIGHT), day % DAYS_RIGHT, (added(DAYS_LEFT), added(DAYS_RIGHT)))
        return let(halves, lambda h: h["x"] * DAYS_RIGHT + h["y"])

    def as_date(day: Column) -> Column:
        return F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))

    def past_twelfth(day: Column) -> Column:
        """Permute until the day of the month is no month, so the new date can only be read month first."""
        def again(at: Column, turn: Column) -> Column:
            return F.when((turn == 1) | (F.dayofmonth(as_date(at)) <= 12), permuted_day(at)).otherwise(at)

        return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_TRIES)), day, again)

    def moved(pattern: str, change: Callable[[Column], Column] = permuted_day) -> Column:
        day = F.datediff(F.to_date(F.try_to_timestamp(value, F.lit(pattern))), F.lit(FIRST_DAY).cast("date")).cast("long")
        new = F.date_format(as_date(change(day)), pattern)
        return F.when(day.between(0, DAYS_LEFT * DAYS_RIGHT - 1), new).otherwise(value)

    month_first = F.substr(value, F.lit(4), F.lit(2)).cast("int") > 12
    slashes = F.when(month_first, moved("MM/dd/yyyy", past_twelfth)).otherwise(moved("dd/MM/yyyy"))
    return F.when(value.contains("-"), moved("yyyy-MM-dd")).when(value.contains("/"), slashes).otherwise(moved("dd.MM.yyyy"))


def email(value: Column, key: str) -> Column:
    """The domain stays."""
    return F.concat(permuted(F.substring_index(value, "@", 1), key, LETTERS_AND_DIGITS), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    return (
        F.when(value.contains("@"), email(value, key))
        .when(value.startswith("+"), phone(value, key))
        .when(value.rlike(f"^{DATE}$"), date(value, key))
        .when(value.contains("."), address(value, key))
        .otherwise(card(value, key))
    )


def pseudonymised(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; other columns stay as they are.

    Covers mail addresses, international phone numbers (a plus sign, a country's code and
    at least six more digits), IPv4 addresses, dates from 1900 to 2099 and payment card numbers. A date
    with slashes is read month first where it can't be read day first. A value is permuted within its format
    under the secret ``key``: the result is valid again, equal values get equal
    pseudonyms in all documents, and different values different ones. Numbers and
    dates that are not valid, such as card numbers with a wrong check digit, stay, and so
    do decimals and amounts after a plus sign.
    Null and empty texts stay; repeated rows are treated alike.
    """
    body = F.col(text)
    between = F.split(body, PERSONAL, -1)
    new = F.transform(F.regexp_extract_all(body, F.lit(PERSONAL), F.lit(0)), lambda value: pseudonym(value, key))
    joined = F.array_join(F.zip_with(between, F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    return docs.withColumn(text, F.when(body.rlike(PERSONAL), joined).otherwise(body))


def configured_key(spark: SparkSession) -> str:
    """The secret in the session's setting ``spark.pitchlab.pseudonymKey``.

    Without it a key is drawn for this run alone: values are then linked within its
    result, but not with those of other runs.
    """
    return spark.conf.get("spark.pitchlab.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymised_documents_report(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with personal data replaced."""
    return pseudonymised(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), configured_key(spark))
