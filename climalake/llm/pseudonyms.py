"""Format-preserving pseudonyms for personal data in texts.

Finds e-mail addresses, phone numbers, payment card numbers, IPv4 addresses and
dates, and validates them: card numbers by check digit, addresses by their
parts, dates by the calendar.  What passes is replaced by another value of the
same format, chosen by a keyed permutation.  The same value gets the same
pseudonym in every document, so records stay linked, and two values never share
one.  That holds for any layout: spaces, brackets, hyphens, a trunk zero in
brackets, the case of an e-mail address and the order of a date are put back after
the bare value was permuted.  What fails validation stays as it is.

A value ends where the next one begins, also when only a space parts them.  One
case stays open: where phone numbers differ in length and are written in groups
with spaces, a short number behind one counts as its last group.

The permutation is a Feistel network: the value is cut in two halves, and each
half in turn is shifted by a keyed hash of the other.  Letters move among
letters and digits among digits.  Card numbers get a new check digit, addresses
move within 32 bits, and dates within the years 1900 to 2099.

Long texts are searched in sections that end between two words, where no value can
lie, so the work grows with the length of a text and not with its square.

Everything is a column expression.  The key comes from a subquery, so that plans
and event logs don't show it.  Null texts stay null and count no
replacements; repeated rows and empty tables need no special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8

_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
_DAY_LAST, _DAY_FIRST = r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])", r"(?<![\w.])\d{2}\.\d{2}\.\d{4}(?!\w|\.\d)"
_DATE = "(?:{0}|{1})".format(_DAY_LAST, _DAY_FIRST)
# A phone or card number ends before a value of another kind.
_NEXT = r"[ .-](?:{0}|{1}|{2})".format(_EMAIL, _ADDRESS, _DATE)
_OTHER = r"(?:{0}|[ .-]\d{{13}}|[ .-]<cards>)".format(_NEXT)
# In many countries all numbers have one length, so a number behind them is a separate one.
_LENGTHS = {8: "45|47|65|852", 9: "27|31|33|34|40|41|48|51|56|61|351|380|420|421|966|971",
            10: "1|7|20|30|44|52|57|63|90|91|92|98"}
_FIXED = "|".join(r"(?:{0})(?:[ .-]?\(0\))?[ .-]?\(?\d(?:\)?(?!{1})[ .-]?\(?\d){{{2}}}".format(
    codes, _OTHER, length - 1) for length, codes in _LENGTHS.items())
# Elsewhere the form tells: digits in one block, or two blocks joined by a hyphen or dot.
_AREA = r"\d{1,3}(?:[ .-]?\(0\))?[ .-]?(?:\(\d{1,4}\)|\d{1,4})"
_BLOCK = _AREA + r"(?!{0})[ .-]?(?:\d{{6,8}}(?:-\d{{1,4}})?|\d{{3,4}}[.-]\d{{3,4}})(?![.-]?\d)".format(_OTHER)
_GROUPS = _AREA + r"(?:(?!{0})[ .-]?\d{{2,4}}){{2,4}}".format(_OTHER)
_PHONE = r"(?<![\w+])\+(?:{0}|{1}|{2})(?!\d)".format(_FIXED, _BLOCK, _GROUPS)
# Country codes have one, two or three digits, which their first ones tell.
_COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_DIGITS = r"(?<![\w.-])\d(?:(?!{0}|[ -]<cards>)[ -]?\d){{12,18}}(?![\w-])".format(_NEXT)
# Places of <cards> take the valid card numbers of the text at hand, as a pattern cannot test check digits.
PERSONAL = "|".join((_EMAIL, _PHONE, _ADDRESS, _DATE, "<cards>", _DIGITS))
_MAYBE = r"@|\+\d|\d\.\d{1,3}\.\d|\d{4}-\d|\d(?:[ -]?\d){12}"

# Usual ways to write a card number; the groups of one never start like a year of our time.
_CARD_START, _CARD_END = r"(?<![\w.])(?<!(?<!\d)-)", r"(?!\w|-(?!\d))"
_LAYOUTS = [r"\d{13,19}"] + [r"(?![01]|20)" + groups for groups in (
    r"\d{4}([ -])\d{4}\2\d{4}\2\d{4}", r"\d{4}([ -])\d{6}\2\d{5}", r"\d{4}([ -])\d{6}\2\d{4}",
    r"\d{4}([ -])\d{3}\2\d{3}\2\d{3}", r"\d{4}([ -])\d{4}\2\d{4}\2\d{4}\2\d{3}")]

_SECTION = r"(?s).{1500,}?[A-Za-z] (?=[A-Za-z])|.+"

_FIRST_DAY, _WEEKS, _WEEKDAYS = "1900-01-01", 10435, 7  # to 2099-12-30


def _keyed(key: Column, *parts: Column) -> Column:
    """A keyed hash as a number of up to 52 bits."""
    digest = F.sha2(F.concat_ws("|", key, *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


def _shifted(text: Column, key: Column, turn: Column, other: Column) -> Column:
    """Move every letter and digit of ``text`` within its kind."""
    def move(letter: Column, place: Column) -> Column:
        by = _keyed(key, turn, place, other)
        code = F.ascii(letter)
        within = lambda first, size: F.char(F.pmod(code - first + by, F.lit(size)) + first)
        return (F.when(letter.rlike("[0-9]"), within(48, 10))
                .when(letter.rlike("[a-z]"), within(97, 26))
                .when(letter.rlike("[A-Z]"), within(65, 26)).otherwise(letter))
    return F.array_join(F.transform(F.split(text, ""), move), "")


def permuted_text(text: Column, key: Column) -> Column:
    """Keyed permutation of letters and digits that keeps each place's kind."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"),
                     F.substring(text, half + 1, F.length(text)).alias("b"))

    def turn(state: Column, number: Column) -> Column:
        return F.struct(state["b"].alias("a"),
                        _shifted(state["a"], key, number, state["b"]).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                       lambda state: F.concat(state["a"], state["b"]))


def permuted_number(number: Column, key: Column, high: int, low: int) -> Column:
    """Keyed permutation of the numbers from 0 to ``high * low - 1``."""
    start = F.struct(F.floor(number / low).cast("long").alias("a"),
                     F.pmod(number, F.lit(low)).cast("long").alias("b"))

    def turn(state: Column, count: Column) -> Column:
        a = F.pmod(state["a"] + _keyed(key, count, F.lit("a"), state["b"]), F.lit(high))
        return F.struct(a.cast("long").alias("a"), state["b"].alias("b"))

    def both(state: Column, count: Column) -> Column:
        half = turn(state, count)
        b = F.pmod(half["b"] + _keyed(key, count, F.lit("b"), half["a"]), F.lit(low))
        return F.struct(half["a"].alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, both,
                       lambda state: state["a"] * low + state["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refilled(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced, in order, by ``digits``."""
    def filled(new: Column) -> Column:
        def fill(letter: Column, place: Column) -> Column:
            count = F.length(_digits(F.substring(layout, F.lit(1), place + 1)))
            return F.when(letter.rlike("[0-9]"), F.substring(new, count, F.lit(1))).otherwise(letter)
        return F.array_join(F.transform(F.split(layout, ""), fill), "")
    # A variable of the outer lambda, so that the new digits are computed once and not for each place.
    return F.transform(F.array(digits), filled)[0]


def _with_check_digit(body: Column) -> Column:
    """Append the digit that makes a card number pass the Luhn test."""
    def weigh(digit: Column, place: Column) -> Column:
        value = digit.try_cast("int")
        return F.when(place % 2 == 0, F.floor(value / 5).cast("int") + F.pmod(2 * value, F.lit(10))) \
            .otherwise(value)
    weights = F.transform(F.split(F.reverse(body), ""), weigh)
    total = F.aggregate(weights, F.lit(0), lambda a, b: a + b)
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def personal_pattern(text: Column) -> Column:
    """``PERSONAL`` with the valid card numbers of ``text``; null if it can match nothing.

    A card number counts wherever it stands among other numbers, such as a
    security code behind it.  Of two readings from one place, the layout that is
    first in ``_LAYOUTS`` holds.
    """
    readings = F.concat(*(F.regexp_extract_all(text, F.lit(
        "{0}(?=({1}){2})\\d".format(_CARD_START, layout, _CARD_END)), F.lit(1)) for layout in _LAYOUTS))
    valid = F.array_distinct(F.filter(readings, lambda r: F.call_function("luhn_check", _digits(r))))
    listed = F.concat(F.lit(_CARD_START + "(?:"), F.array_join(valid, "|"), F.lit(")" + _CARD_END))
    cards = F.when(text.rlike(r"\d(?:[ -]?\d){12}"), F.when(F.size(valid) > 0, listed))
    return F.when(text.rlike(_MAYBE), F.replace(
        F.lit(PERSONAL), F.lit("<cards>"), F.coalesce(cards, F.lit("(?!)"))))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value that ``PERSONAL`` matches; itself if it is not valid."""
    name = F.substring_index(value, "@", 1)
    letters = F.split(permuted_text(F.lower(name), key), "")
    cased = F.transform(letters, lambda letter, place: F.when(
        F.substring(name, place + 1, F.lit(1)).rlike("[A-Z]"), F.upper(letter)).otherwise(letter))
    email = F.concat(F.array_join(cased, ""), F.substring(value, F.length(name) + 1, F.length(value)))

    bare = F.replace(value, F.lit("(0)"), F.lit("(o)"))
    country = F.regexp_extract(_digits(bare), _COUNTRY, 0)
    number = F.substring(_digits(bare), F.length(country) + 1, F.length(bare))
    phone = F.replace(_refilled(bare, F.concat(country, permuted_text(number, key))), F.lit("(o)"), F.lit("(0)"))

    parts = F.transform(F.split(value, r"\."), lambda p: p.try_cast("int"))
    whole = F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a * 256 + b)
    moved = permuted_number(whole, key, 1 << 16, 1 << 16)
    octets = [F.pmod(F.shiftright(moved, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)]
    address = F.when(F.forall(parts, lambda p: p < 256), F.concat_ws(".", *octets)).otherwise(value)

    day = F.datediff(F.coalesce(F.try_to_date(value, "yyyy-MM-dd"), F.try_to_date(value, "dd.MM.yyyy")),
                     F.lit(_FIRST_DAY).cast("date"))
    another = F.date_add(F.lit(_FIRST_DAY).cast("date"), permuted_number(
        day.cast("long"), key, _WEEKS, _WEEKDAYS).cast("int"))
    date = F.when(day.between(0, _WEEKS * _WEEKDAYS - 1), F.when(
        value.contains("-"), F.date_format(another, "yyyy-MM-dd")).otherwise(
        F.date_format(another, "dd.MM.yyyy"))).otherwise(value)

    digits = _digits(value)
    card = F.when(F.call_function("luhn_check", digits), _refilled(value, _with_check_digit(
        permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)))).otherwise(value)

    return (F.when(value.contains("@"), email).when(value.startswith("+"), phone)
            .when(value.rlike("^{0}$".format(_ADDRESS)), address)
            .when(value.rlike("^{0}$".format(_DATE)), date).otherwise(card))


def hidden_key(spark: SparkSession, key: str) -> Column:
    """The key as a column whose value no plan shows."""
    return spark.sql("SELECT * FROM VALUES (:key) AS held (value)", args={"key": key}).scalar()


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Columns doc_id, text with pseudonyms, and n_replaced, for every row of ``docs``."""
    sections = F.when(F.col("text").rlike(_MAYBE), F.regexp_extract_all("text", F.lit(_SECTION), F.lit(0)))
    found = docs.select("doc_id", "text", hidden_key(docs.sparkSession, key).alias("key"), F.transform(
        sections, lambda s: F.struct(s.alias("text"), personal_pattern(s).alias("pattern"))).alias("sections")
    ).withColumn("found", F.transform("sections", lambda s: F.coalesce(
        F.regexp_extract_all(s["text"], s["pattern"], F.lit(0)), F.array().cast("array<string>"))))
    named = found.withColumn("names", F.transform("found", lambda values: F.transform(
        values, lambda v: pseudonym(v, F.col("key")))))

    def refilled(section: Column, names: Column) -> Column:
        gaps = F.split(section["text"], section["pattern"], -1)
        pieces = F.zip_with(gaps, names, lambda gap, name: F.concat(gap, F.coalesce(name, F.lit(""))))
        return F.when(F.size(names) == 0, section["text"]).otherwise(F.array_join(pieces, ""))
    changed = F.filter(F.arrays_zip(F.flatten("found").alias("old"), F.flatten("names").alias("new")),
                       lambda p: p["old"] != p["new"])
    return named.select(
        "doc_id", F.when(F.col("sections").isNull(), F.col("text")).otherwise(
            F.array_join(F.zip_with("sections", "names", refilled), "")).alias("text"),
        F.when(F.col("sections").isNull(), 0).otherwise(F.size(changed)).cast("long").alias("n_replaced"))
