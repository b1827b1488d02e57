"""Format-preserving pseudonyms for personal data in texts.

A keyed Feistel network maps each value onto another of the same form, one to one: equal
values get equal pseudonyms in every document, so records stay linked, and whoever holds
the key can map them back.  Validated numbers and dates stay valid.  Everything runs as
Spark SQL expressions.

============ =================================================== ==================================
kind         found when                                          kept as it is
============ =================================================== ==================================
card         13 to 19 digits with a right check digit, also      first digit, grouping
             between other numbers
phone        +country, then 7 to 12 digits                       country code, punctuation, and
                                                                 links across punctuation
national id  ddd-dd-dddd with possible area, group and serial    punctuation
address      four numbers up to 255                              nothing
date         a day from 1900-01-01 to 2099-11-12, ISO, d.m.y, m/d/y  the way it is written
email        name@domain                                         domain, punctuation, case, and
                                                                 links across case
secret       access key ids; what follows password, secret,      what introduces it, signs
             token or api_key and = or :, up to white space
============ =================================================== ==================================
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearbox.llm.common import once, read

ROUNDS = 8
KEY_SETTING = "spark.gearbox.pseudonyms.key"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_NAMED = "(?i:password|passwd|secret|token|api_key) ?"
# Country codes of telephone numbers: one digit, two, or else three.
COUNTRY = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "address": rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])",
    "national": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9]|-[0-9])",
    "date": r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9]|[./-][0-9])",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])",
    "secret": rf"""\bAKIA[0-9A-Z]{{16}}\b|\b{_NAMED}(?:= ?|: ?(?=\S*[0-9!@#$%^&*])|:(?=\S))["']?[^\s"'<>]*[^\s"'<>.,;:)]""",
}
# Numbers in a row, up to where a value of another kind starts.  Possessive, so that long rows need no stack.
_OTHER = "|".join(PATTERNS[kind] for kind in ("email", "address", "national", "date"))
PATTERNS["numbers"] = rf"(?<![0-9.-])[0-9](?:[0-9]|[ -](?=[0-9])(?!{_OTHER})[0-9]){{12,}}+"
ANY = "|".join(PATTERNS[kind] for kind in ("email", "address", "national", "date", "phone", "numbers", "secret"))
# Cards between other numbers, by number of digits: the usual 16 first, then the longest.  They
# stand in one piece, or in groups of four digits and more, the last one aside, and then start
# like an issuer's; any other groups of small numbers would pass the check one time in ten.
CARDS = [rf"(?<![0-9])(?=([0-9](?:[ -]?[0-9]){{{n - 1}}})(?![0-9]))" for n in (16, 19, 18, 17, 15, 14, 13)]
CARD_FORM = r"^[0-9]+$|^(?=[3-6]|2[2-7])(?:[0-9]{4,}[ -])+[0-9]+$"
FIRST_DAY, DAYS = "1900-01-01", (250, 292)


def _mix(key: Column, turn: Column, other: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, turn.cast("string"), other.cast("string")).cast("binary"), 256)


def permute_pair(left: Column, right: Column, sizes: tuple[int, int], key: Column) -> Column:
    """A one-to-one keyed mapping of the pairs below ``sizes``, as ``struct<l, r>`` of numbers."""

    def turned(pair: Column, turn: Column) -> Column:
        number = lambda half: F.conv(F.substring(_mix(key, turn, half), 1, 13), 16, 10).cast("bigint")
        return F.when(turn % 2 == 0, F.struct(((pair.l + number(pair.r)) % sizes[0]).alias("l"), pair.r.alias("r"))).otherwise(
            F.struct(pair.l.alias("l"), ((pair.r + number(pair.l)) % sizes[1]).alias("r")))

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turned)


def permute_text(value: Column, key: Column) -> Column:
    """A one-to-one keyed mapping of texts that keeps each sign's kind: digits stay digits,
    small and capital letters A to Z stay such, all else stays in place."""

    def shifted(half: Column, mixed: Column) -> Column:
        def sign(c: Column, at: Column) -> Column:
            by = F.conv(F.substring(mixed, (at % 61 + 1).cast("int"), F.lit(4)), 16, 10).cast("int")
            moved = lambda first, size: F.char(F.lit(first) + (F.ascii(c) - first + by) % size)
            return (F.when(c.between("0", "9"), moved(48, 10)).when(c.between("a", "z"), moved(97, 26))
                    .when(c.between("A", "Z"), moved(65, 26)).otherwise(c))

        return F.array_join(F.transform(F.split(half, ""), sign), "")

    def turned(pair: Column, turn: Column) -> Column:
        return F.when(turn % 2 == 0, F.struct(once(_mix(key, turn, pair.r), lambda m: shifted(pair.l, m)).alias("l"), pair.r.alias("r"))).otherwise(
            F.struct(pair.l.alias("l"), once(_mix(key, turn, pair.l), lambda m: shifted(pair.r, m)).alias("r")))

    middle = F.ceil(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), middle).alias("l"), F.substring(value, middle + 1, F.length(value)).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turned, lambda p: F.concat(p.l, p.r))


def _in_form(form: Column, digits: Column) -> Column:
    """``digits`` written into the places where ``form`` has digits."""
    signs = F.transform(F.sequence(F.lit(1), F.length(form)), lambda i: F.when(
        F.substring(form, i, F.lit(1)).between("0", "9"),
        F.substring(digits, F.length(F.regexp_replace(F.substring(form, F.lit(1), i), "[^0-9]", "")), F.lit(1)))
        .otherwise(F.substring(form, i, F.lit(1))))
    return F.array_join(signs, "")


def _in_case(form: Column, text: Column) -> Column:
    """``text``, in lower case, with capitals where ``form`` has them."""
    signs = F.zip_with(F.split(form, ""), F.split(text, ""), lambda a, b: F.when(a.between("A", "Z"), F.upper(b)).otherwise(b))
    return F.array_join(signs, "")


def _phone(value: Column, key: Column) -> Column:
    def changed(digits: Column) -> Column:
        return once(F.regexp_extract(digits, COUNTRY, 0), lambda code: _in_form(
            value, F.concat(code, permute_text(F.substring(digits, F.length(code) + 1, F.length(digits)), key))))

    return once(F.regexp_replace(value, "[^0-9]", ""), changed)


def _checks_out(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _cards(row: Column) -> Column:
    """The cards among numbers in a row; the whole row if it passes and no part of it does."""
    digits = lambda v: F.regexp_replace(v, "[^0-9]", "")
    parts = F.flatten(F.array(*(F.regexp_extract_all(row, F.lit(p), F.lit(1)) for p in CARDS)))
    whole = F.filter(F.array(row), lambda v: (F.length(digits(v)) < 20) & _checks_out(digits(v)))
    return once(F.filter(parts, lambda v: v.rlike(CARD_FORM) & _checks_out(digits(v))), lambda found: F.when(F.size(found) > 0, found).otherwise(whole))


def _card(value: Column, key: Column) -> Column:
    def changed(digits: Column) -> Column:
        body = F.concat(F.substring(digits, 1, 1), permute_text(F.substring(digits, F.lit(2), F.length(digits) - 2), key))
        full = once(body, lambda b: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(b, c.cast("string"))), _checks_out)[0])
        return F.when(_checks_out(digits), _in_form(value, full)).otherwise(value)

    return once(F.regexp_replace(value, "[^0-9]", ""), changed)


def _address(value: Column, key: Column) -> Column:
    def changed(p: Column) -> Column:
        pair = permute_pair(p[0].cast("int") * 256 + p[1].cast("int"), p[2].cast("int") * 256 + p[3].cast("int"), (65536, 65536), key)
        return once(pair, lambda n: F.concat_ws(".", *(x.cast("string") for x in (F.floor(n.l / 256), n.l % 256, F.floor(n.r / 256), n.r % 256))))

    return once(F.split(value, r"\."), changed)


def _national(value: Column, key: Column) -> Column:
    # 898 areas (001 to 899 without 666), 99 groups, 9,999 serials.
    area, group, serial = (F.substring(value, a, n).cast("int") for a, n in ((1, 3), (5, 2), (8, 4)))
    place = area - 1 - (area > 666).cast("int")
    pair = permute_pair(place * 99 + group - 1, serial - 1, (898 * 99, 9999), key)

    def written(n: Column) -> Column:
        a = F.floor(n.l / 99) + 1
        return F.format_string("%03d-%02d-%04d", a + (a >= 666).cast("int"), n.l % 99 + 1, n.r + 1)

    return once(pair, written)


def _date(value: Column, key: Column) -> Column:
    cut = lambda c, *parts: F.concat(*(F.lit(x) if isinstance(x, str) else F.substring(c, *x) for x in parts))
    iso = (F.when(value.contains("/"), cut(value, (7, 4), "-", (1, 2), "-", (4, 2)))
           .when(value.contains("."), cut(value, (7, 4), "-", (4, 2), "-", (1, 2))).otherwise(value))

    def written(day: Column) -> Column:
        return (F.when(value.contains("/"), cut(day, (6, 2), "/", (9, 2), "/", (1, 4)))
                .when(value.contains("."), cut(day, (9, 2), ".", (6, 2), ".", (1, 4))).otherwise(day))

    def changed(day: Column) -> Column:
        other = once(permute_pair(F.floor(day / DAYS[1]), day % DAYS[1], DAYS, key), lambda n: once(
            F.date_add(F.lit(FIRST_DAY).cast("date"), (n.l * DAYS[1] + n.r).cast("int")).cast("string"), written))
        return F.when((day >= 0) & (day < DAYS[0] * DAYS[1]), other).otherwise(value)

    return once(F.datediff(iso.try_cast("date"), F.lit(FIRST_DAY).cast("date")), changed)


def _after(value: Column, key: Column, head: str) -> Column:
    """Permutes what follows the part that ``head`` matches."""
    return once(F.regexp_extract(value, head, 0), lambda h: F.concat(h, permute_text(F.substring(value, F.length(h) + 1, F.length(value)), key)))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value in the form of its kind; other values stay as they are."""
    whole = lambda kind: value.rlike(rf"^(?:{PATTERNS[kind]})$")
    name = F.substring_index(value, "@", 1)
    return (
        F.when(value.rlike(f"^AKIA|^{_NAMED}[=:]"), _after(value, key, r"^AKIA|^[^=:]*[=:] ?[\"']?"))
        .when(value.contains("@"), F.concat(_in_case(name, permute_text(F.lower(name), key)), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(value.startswith("+"), _phone(value, key))
        .when(whole("address"), _address(value, key)).when(whole("national"), _national(value, key))
        .when(whole("date"), _date(value, key)).otherwise(_card(value, key))
    )


def pseudonymise(text: Column, key: str) -> Column:
    """A struct of the ``text`` with every value of ``PATTERNS`` replaced, and their ``found``
    originals.  NULL stays NULL; a text without such values comes back unchanged."""
    secret = F.lit(key)

    def woven(whole: Column, pattern: Column, new: Callable[[Column], Column]) -> Column:
        """``whole`` with each match replaced by the text that ``new`` gives with its originals."""
        def joined(values: Column) -> Column:
            parts = F.zip_with(F.split(whole, pattern, -1), values, lambda a, b: F.concat(a, F.coalesce(b.text, F.lit(""))))
            return F.struct(F.when(F.size(values) == 0, whole).otherwise(F.array_join(parts, "")).alias("text"), F.flatten(F.transform(values, lambda v: v.found)).alias("found"))

        return once(F.transform(F.regexp_extract_all(whole, pattern, F.lit(0)), new), joined)

    def replaced(value: Column) -> Column:
        one = F.struct(pseudonym(value, secret).alias("text"), F.array(value).alias("found"))
        none = F.struct(value.alias("text"), F.array().cast("array<string>").alias("found"))
        card = lambda v: F.struct(_card(v, secret).alias("text"), F.array(v).alias("found"))
        among = once(_cards(value), lambda cards: F.when(F.size(cards) == 0, none).otherwise(once(
            F.concat(F.lit("(?<![0-9])(?:"), F.array_join(F.array_distinct(cards), "|"), F.lit(")(?![0-9])")), lambda p: woven(value, p, card))))
        return F.when(value.rlike("^[0-9 -]{13,}$"), among).otherwise(one)

    return F.when(text.isNotNull(), woven(text, F.lit(ANY), replaced))


def run_key(spark: SparkSession) -> str:
    """The secret key of the session's setting ``KEY_SETTING``.  Without one a key is drawn for this
    run: its pseudonyms link values within the run, and nobody can map them back."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced by linked pseudonyms; see ``run_key``."""
    docs = read(spark, base_dir, "documents").select("doc_id", pseudonymise(F.col("text"), key or run_key(spark)).alias("p"))
    return docs.select("doc_id", F.col("p.text").alias("text"), F.coalesce(F.size("p.found"), F.lit(0)).alias("n_replaced"))
