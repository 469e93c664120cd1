"""Format-preserving pseudonyms for personal data in running text.

Validated values (payment cards, telephone numbers, social security numbers,
IPv4 addresses, dates and e-mail addresses) are replaced by other values of
the same format.  The replacement is a keyed Feistel permutation of that
format: with one key, equal values get equal pseudonyms in every document, so
they stay linked, and different values never share one.  Everything runs as
Spark SQL functions in the task that reads the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.corpus import read_table

ROUNDS = 8
#: Days in 400 years, after which the calendar repeats, as two factors.
CALENDAR = (189, 773)
#: The same for days after the twelfth of a month.
LATE_DAYS = (9, 9833)
EPOCH = "1800-01-01"
#: Country codes that have fewer than three digits, and those whose numbers
#: have ten or nine digits after the code.
SHORT_CODES = "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
TEN_DIGITS, NINE_DIGITS = "7|20|44|52|57|58|63|9[0128]", "27|3[134]|4[018]|5[16]|61|84|94|351|380|420|971"


def _mixed(key: str, label: str, turn: int, value: Column) -> Column:
    """A keyed number of 60 bits that depends on the round and the value."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(label), F.lit(str(turn)),
                                value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def permuted(value: Column, sizes: tuple[int | Column, int | Column], key: str, label: str) -> Column:
    """A number below ``sizes[0] * sizes[1]`` mapped one to one onto another.

    It is written as two digits of those sizes; in turn, a keyed function of
    one digit is added to the other.
    """
    high, low = sizes
    pair = F.struct(F.call_function("div", value, F.lit(low)).alias("a"),
                    F.pmod(value, F.lit(low)).cast("long").alias("b"))

    def left(turn: int) -> Callable[[Column], Column]:
        return lambda p: F.struct(
            F.pmod(p["a"] + _mixed(key, label, turn, p["b"]), F.lit(high)).alias("a"), p["b"].alias("b"))

    def right(turn: int) -> Callable[[Column], Column]:
        return lambda p: F.struct(
            p["a"].alias("a"), F.pmod(p["b"] + _mixed(key, label, turn, p["a"]), F.lit(low)).alias("b"))

    for turn in range(0, ROUNDS, 2):
        pair = _let(_let(pair, left(turn)), right(turn + 1))
    return _let(pair, lambda p: p["a"] * low + p["b"])


def _number(digits: Column, key: str, label: str) -> Column:
    """Up to 18 digits mapped one to one onto as many digits."""
    def renumber(digits: Column) -> Column:
        count = F.length(digits)
        power = lambda n: F.pow(F.lit(10), F.floor(n)).cast("long")
        sizes = (power(count / 2), power((count + 1) / 2))
        return F.lpad(permuted(digits.cast("long"), sizes, key, label).cast("string"), count, "0")
    return _let(digits, renumber)


def _luhn(digits: Column) -> Column:
    """The sum that is a multiple of 10 for a valid card number."""
    figures = F.split(F.reverse(digits), "")
    return F.aggregate(
        F.transform(figures, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))),
        F.lit(0), lambda total, d: total + d)


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in turn by ``digits``."""
    places = F.split(shape, "")
    return F.aggregate(places, F.struct(F.lit("").alias("done"), F.lit(1).alias("next")), lambda s, c: (
        F.when(c.rlike("[0-9]"), F.struct(
            F.concat(s["done"], F.substr(digits, s["next"], F.lit(1))).alias("done"),
            (s["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(s["done"], c).alias("done"), s["next"].alias("next")))),
        lambda s: s["done"])


def _card(value: Column, key: str) -> Column:
    """13 to 19 digits with a right check digit; the new number has one too.
    A short number may follow a card of four times four digits."""
    digits, first = F.regexp_replace(value, "[^0-9]", ""), lambda d, n: F.substr(d, F.lit(1), n)
    grouped = value.rlike("^[0-9]{4}(?:[ -]?[0-9]{4}){3}[ -]")
    card = _let(digits, lambda d: F.when(grouped & (_luhn(first(d, F.lit(16))) % 10 == 0), first(d, F.lit(16)))
                .when(_luhn(d) % 10 == 0, d))
    check = lambda b: F.concat(b, F.pmod(10 - _luhn(F.concat(b, F.lit("0"))) % 10, F.lit(10))
                               .cast("string"))

    def renumber(card: Column) -> Column:
        body = _number(first(card, F.length(card) - 1), key, "card")
        rest = F.substr(digits, F.length(card) + 1, F.lit(3))
        return F.when(card.isNull(), value).otherwise(
            _refill(value, F.concat(_let(body, check), rest)))
    return _let(card, renumber)


def _phone(value: Column, key: str) -> Column:
    """The digits after the country code or the leading zero change, in the
    same way with either of them and with none."""
    start = F.regexp_extract(value, rf"^(?:(?:\+|00)(?:{SHORT_CODES}|[0-9]{{3}})(?:[ .-]?\(0\))?"
                                    r"|1[ .-]|\(?0)", 0)

    def renumber(start: Column) -> Column:
        shape = F.substr(value, F.length(start) + 1, F.length(value))
        return F.concat(start, _refill(shape, _number(
            F.regexp_replace(shape, "[^0-9]", ""), key, "phone")))
    return _let(start, renumber)


def _social_security(value: Column, key: str) -> Column:
    """Area 001 to 899 but 666, group and serial not all zero."""
    valid = ~value.rlike("^(000|666|9..)|-00-|-0000$")
    area, group, serial = (F.element_at(F.split(value, "-"), k).cast("long") for k in (1, 2, 3))
    place = area - F.when(area > 666, 2).otherwise(1)
    # 898 areas, 99 groups and 9,999 serials
    new = permuted((place * 99 + group - 1) * 9999 + serial - 1, (898 * 99, 9999), key, "ssn")
    def written(n: Column) -> Column:
        place = F.floor(n / (99 * 9999))
        return F.format_string("%03d-%02d-%04d", place + F.when(place >= 665, 2).otherwise(1),
                               F.floor(n / 9999) % 99 + 1, n % 9999 + 1)
    return F.when(valid, _let(new, written)).otherwise(value)


def _address(value: Column, key: str) -> Column:
    """IPv4 address with every part at most 255."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p)
    written = lambda n: F.concat_ws(".", *[
        F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)])
    return F.when(F.array_max(parts) <= 255, _let(
        permuted(number, (1 << 16, 1 << 16), key, "ip"), written)).otherwise(value)


def _moved(day: Column, sizes: tuple[int, int], key: str, label: str) -> Column:
    """A day's number moved within its 400 years."""
    span = sizes[0] * sizes[1]
    return (permuted(F.pmod(day, F.lit(span)), sizes, key, label) + F.floor(day / span) * span).cast("int")


def _day(date: Column, key: str) -> Column:
    """Another date of the calendar."""
    start = F.lit(EPOCH).cast("date")
    return F.date_add(start, _moved(F.datediff(date, start), CALENDAR, key, "date"))


def _late_day(date: Column, key: str) -> Column:
    """A date after the twelfth of its month moved to another such date."""
    start = F.lit(EPOCH).cast("date")
    month = lambda n: F.add_months(start, n.cast("int"))
    # such days before the n-th month
    before = lambda n: F.datediff(month(n), start) - 12 * n
    n = (F.year(date) - F.year(start)) * 12 + F.month(date) - 1

    def found(day: Column) -> Column:
        near = F.floor(day * 4800 / (LATE_DAYS[0] * LATE_DAYS[1]))
        months = F.filter(F.array(near - 1, near, near + 1), lambda n: before(n) <= day)
        return _let(F.array_max(months), lambda n: F.date_add(month(n), (day - before(n) + 12).cast("int")))
    return _let(_moved(before(n) + F.dayofmonth(date) - 13, LATE_DAYS, key, "late day"), found)


def _date(value: Column, key: str) -> Column:
    """ISO date of the calendar."""
    return F.coalesce(F.date_format(_day(F.try_to_date(value, "yyyy-MM-dd"), key), "yyyy-MM-dd"), value)


def _written_date(value: Column, key: str) -> Column:
    """Day, month and year; month, day and year if only that is a date."""
    parts, mark = F.split(value, "[./-]"), F.regexp_extract(value, "[./-]", 0)
    read = lambda day, month: F.try_to_date(F.concat_ws(
        "-", F.get(parts, 2), F.lpad(F.get(parts, month), 2, "0"), F.lpad(F.get(parts, day), 2, "0")),
        "yyyy-MM-dd")

    def written(date: Column, first: str, second: str) -> Column:
        part = lambda d, x: F.when(F.length(value) == 10, F.date_format(d, 2 * x)).otherwise(
            F.date_format(d, x))
        return _let(date, lambda d: F.concat(
            part(d, first), mark, part(d, second), mark, F.date_format(d, "yyyy")))
    return F.coalesce(written(_day(read(0, 1), key), "d", "M"),
                      written(_late_day(read(1, 0), key), "M", "d"), value)


def _email(value: Column, key: str) -> Column:
    """Letters become letters and digits digits, on both halves of the name;
    the host stays."""
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    half = F.floor(F.length(name) / 2).cast("int")

    def shifted(text: Column, other: Column, turn: int) -> Column:
        def move(c: Column, i: Column) -> Column:
            by = _mixed(key, "email", turn, F.concat_ws("|", i.cast("string"), other))
            turn_in = lambda first, n: F.char(F.pmod(F.ascii(c) - first + by, F.lit(n)) + first)
            return (F.when(c.rlike("[a-z]"), turn_in(97, 26)).when(c.rlike("[A-Z]"), turn_in(65, 26))
                    .when(c.rlike("[0-9]"), turn_in(48, 10)).otherwise(c))
        return F.array_join(F.transform(F.split(text, ""), move), "")

    pair = F.struct(F.substr(name, F.lit(1), half).alias("a"),
                    F.substr(name, half + 1, F.length(name)).alias("b"))

    def left(turn: int) -> Callable[[Column], Column]:
        return lambda p: F.struct(shifted(p["a"], p["b"], turn).alias("a"), p["b"].alias("b"))

    def right(turn: int) -> Callable[[Column], Column]:
        return lambda p: F.struct(p["a"].alias("a"), shifted(p["b"], p["a"], turn).alias("b"))

    for turn in (0, 2):
        pair = _let(_let(pair, left(turn)), right(turn + 1))
    return F.concat(_let(pair, lambda p: F.concat(p["a"], p["b"])), F.lit("@"), host)


#: How each format looks in a text, and how it is replaced.  No match can be
#: part of a longer number or word.
FORMATS: list[tuple[str, str, Callable[[Column, str], Column]]] = [
    ("email", r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _email),
    ("card", r"[0-9]{4}(?:[ -]?[0-9]{4}){3}(?:[ -][0-9]{1,3}(?![ -]?[0-9]))?|[1-9][0-9]{12,18}"
             r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{4}(?:[ -][0-9]{3}){3}", _card),
    ("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _social_security),
    ("date", r"[0-9]{4}-[0-9]{2}-[0-9]{2}", _date),
    ("written date", "|".join(rf"[0-9]{{1,2}}{m}[0-9]{{1,2}}{m}[0-9]{{4}}" for m in ("/", r"\.", "-")),
     _written_date),
    ("ip", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _address),
    ("phone", r"\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}", _phone),
    ("foreign phone", r"(?:\+|00(?=[0-9]{1,3}[ .(-]))(?:"
     rf"(?:{TEN_DIGITS})(?:[ .-]?\(0\))?(?:[ ./-]?[0-9]){{10}}"
     rf"|(?:{NINE_DIGITS})(?:[ .-]?\(0\))?(?:[ ./-]?[0-9]){{9}}"
     r"|[2-9][0-9]{0,2}(?:[ .-]?\([0-9]{1,5}\))?(?:[ ./-]?[0-9]){6,12}(?<=[0-9]{2}))", _phone),
    ("national phone", r"(?:1[ .-])?(?:\([2-9][0-9]{2}\)[ .-]?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}"
     r"|(?:\(0[1-9][0-9]{0,3}\) ?|0[1-9][0-9]{0,3}[ ./-])[0-9](?:[ .-]?[0-9]){5,8}(?<=[0-9]{2})", _phone),
]
FOUND = r"(?<![\p{L}\p{N}.+-])(?:" + "|".join(p for _, p, _ in FORMATS) + r")(?![\p{L}\p{N}]|[.-][0-9])"


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every validated value replaced; null stays null."""
    def replaced(value: Column) -> Column:
        out = value
        for _, pattern, change in reversed(FORMATS):
            out = F.when(value.rlike(f"^(?:{pattern})$"), change(value, key)).otherwise(out)
        return out

    between = F.split(text, FOUND, -1)
    values = F.transform(F.regexp_extract_all(text, F.lit(FOUND), F.lit(0)), replaced)
    joined = F.array_join(F.zip_with(between, values, lambda a, b: F.concat(
        a, F.coalesce(b, F.lit("")))), "")
    return F.when(text.rlike(FOUND), joined).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced under the secret
    ``key``; other columns, and texts without such data, are unchanged."""
    return docs.withColumn(text, pseudonymised(F.col(text), key))


def pseudonymised_documents(spark: SparkSession, source_dir: str,
                            key: str = "example-key") -> DataFrame:
    """All documents with pseudonyms in their texts.  Pass a secret key."""
    return pseudonymise(read_table(spark, source_dir, "documents"), key)
