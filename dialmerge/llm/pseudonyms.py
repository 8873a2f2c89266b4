"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value is found by its form and checked: payment cards by their check digit,
IPv4 addresses by their ranges, dates by the calendar.  It then becomes a
number within the values its format allows, a keyed Feistel network permutes
these, and the result is written back in the same format.  The same value
gives the same pseudonym in every document, and two values never share one,
so records stay linked.  Without the secret it can't be undone.

Everything is built-in functions over the text column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Forms of the values; a value's first match decides, in this order.
EMAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IPV4 = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
SSN = r"\d{3}-\d{2}-\d{4}"
DATES = {"yyyy-MM-dd": r"\d{4}-\d{2}-\d{2}", "MM/dd/yyyy": r"\d{2}/\d{2}/\d{4}", "dd.MM.yyyy": r"\d{2}\.\d{2}\.\d{4}"}
LOCAL_PHONE = r"\(?\d{3}\)?[ .-]{1,2}\d{3}[ .-]\d{4}"
PHONE = rf"\+\d(?:[ .()-]{{0,2}}\d){{7,14}}|{LOCAL_PHONE}"
_END = "(?![A-Za-z0-9])"
# Digits in any grouping, up to where a phone number begins.
CARD = rf"\d(?:(?![ -]{LOCAL_PHONE}{_END})[ -]?\d){{12,18}}"
# The groupings printed on cards, by which one is told from digits before and after it.
PRINTED_CARDS = [rf"(?=[3-6]|2[2-7]){c}" for c in (
    r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}\1\d{1,3}", r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}", r"\d{4}([ -])\d{6}\1\d{4,5}", r"\d{13,19}")]
_OTHERS = "|".join([EMAIL, IPV4, SSN, *DATES.values(), PHONE])
_FORMS = f"{_OTHERS}|{CARD}"
_PRINTED = "|".join(c.replace("([ -])", "[ -]").replace(r"\1", "[ -]") for c in PRINTED_CARDS)
# Where a value may begin.  Amid a row of digits only a printed card does, or another form.
START = rf"(?<![A-Za-z0-9._%+-])(?=(?:{_OTHERS}|(?<![0-9][ -]){CARD}|{_PRINTED}){_END})"
REACH, PARTS = 400, 12  # characters a value may take, and further starts within them
SLICE = 200  # parts of a text that are put together at a time

FIRST_DAY, DAYS_HIGH, DAYS_LOW = "1800-01-01", 400, 365  # dates permuted: 146,000 days, up to September 2199
_LETTERS, _BASE26 = "abcdefghijklmnopqrstuvwxyz", "0123456789abcdefghijklmnop"


def _bind(value: Column, use) -> Column:
    """use(value), with value computed once however often use refers to it."""
    return F.transform(F.array(value), use)[0]


def permute(value: Column, high: Column, low: Column, secret: str, format: str) -> Column:
    """A keyed permutation of the numbers from 0 to high * low - 1.

    The number is split into two digits of bases high and low; in turn each
    is moved by a keyed hash of the other.
    """
    def stir(half: Column, step: Column) -> Column:
        text = F.concat_ws("|", F.lit(secret), F.lit(format), step.cast("string"), half.cast("string"), high.cast("string"))
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")

    first = F.struct(((value - value % low) / low).cast("long").alias("h"), (value % low).cast("long").alias("l"))
    last = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), first, lambda s, i: F.struct(
        F.when(i % 2 == 0, (s["h"] + stir(s["l"], i)) % high).otherwise(s["h"]).alias("h"),
        F.when(i % 2 == 1, (s["l"] + stir(s["h"], i)) % low).otherwise(s["l"]).alias("l")))
    return _bind(last, lambda s: s["h"] * low + s["l"])


def _permute_digits(digits: Column, secret: str, format: str) -> Column:
    """Up to 18 digits become as many others."""
    size = F.length(digits)
    power = [F.pow(F.lit(10.0), F.floor((size + k) / 2)).cast("long") for k in (0, 1)]
    return F.when(size > 0, F.lpad(permute(digits.cast("long"), *power, secret, format).cast("string"), size, "0")) \
        .otherwise(digits)


def _checksum(digits: Column) -> Column:
    """The sum that a valid card number's digits bring to a multiple of ten."""
    places = F.split(F.reverse(digits), "")
    return F.aggregate(F.filter(places, lambda c: c != ""), F.struct(F.lit(0).alias("sum"), F.lit(1).alias("times")),
                       lambda s, c: F.struct((s["sum"] + _digit_sum(c.cast("int") * s["times"])).alias("sum"),
                                             (3 - s["times"]).alias("times")))["sum"]


def _digit_sum(n: Column) -> Column:
    return F.when(n > 9, n - 9).otherwise(n)


def _card(digits: Column, secret: str) -> Column:
    """Keeps the first digit, which names the kind of card, and renews the check digit."""
    middle = _permute_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), secret, "card")
    return _bind(F.concat(F.substring(digits, 1, 1), middle), lambda payload: F.concat(
        payload, ((10 - _checksum(F.concat(payload, F.lit("0"))) % 10) % 10).cast("string")))


def _phone(digits: Column, secret: str) -> Column:
    """North American numbers stay valid ones; of others the first two digits stay."""
    local = F.substring(digits, F.length(digits) - 9, F.lit(10))
    area, exchange, line = (F.substring(local, a, n).cast("long") for a, n in ((1, 3), (4, 3), (7, 4)))
    number = ((area - 200) * 800 + exchange - 200) * 10000 + line
    moved = _bind(permute(number, F.lit(80000), F.lit(80000), secret, "phone"), lambda n: F.concat(
        F.substring(digits, F.lit(1), F.length(digits) - 10), ((n / 8000000).cast("long") + 200).cast("string"),
        ((n / 10000).cast("long") % 800 + 200).cast("string"), F.lpad((n % 10000).cast("string"), 4, "0")))
    american = ((F.length(digits) == 10) | (F.length(digits) == 11) & digits.startswith("1")) & (area >= 200) & (exchange >= 200)
    return F.when(american, moved).otherwise(F.concat(
        F.substring(digits, 1, 2), _permute_digits(F.substring(digits, F.lit(3), F.length(digits)), secret, "phone")))


def _refill(value: Column, digits: Column) -> Column:
    """value with its digits replaced in order."""
    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), lambda s, c: F.when(
        c.rlike("^[0-9]$"), F.struct(F.concat(s["text"], F.substring(digits, s["next"], F.lit(1))).alias("text"),
                                     (s["next"] + 1).alias("next"))).otherwise(
        F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))))["text"]


def _ipv4(value: Column, secret: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p)
    moved = _bind(permute(number, F.lit(65536), F.lit(65536), secret, "ipv4"), lambda n: F.concat_ws(
        ".", *((F.shiftright(n, k) % 256).cast("string") for k in (24, 16, 8, 0))))
    return F.when(F.forall(parts, lambda p: p < 256), moved).otherwise(value)


def _email(value: Column, secret: str) -> Column:
    """Runs of letters and of digits before the @ become others; the domain stays."""
    def run(piece: Column) -> Column:
        size = F.length(piece)
        power = [F.pow(F.lit(26.0), F.floor((size + k) / 2)).cast("long") for k in (0, 1)]
        number = F.conv(F.translate(piece, _LETTERS, _BASE26), 26, 10).cast("long")
        letters = F.lpad(F.lower(F.conv(permute(number, *power, secret, "mail").cast("string"), 10, 26)), size, "0")
        return F.when(piece.rlike("^[a-z]"), F.translate(letters, _BASE26, _LETTERS)) \
            .when(piece.rlike("^[0-9]"), _permute_digits(piece, secret, "mail")).otherwise(piece)

    name = F.lower(F.substring_index(value, "@", 1))
    pieces = F.regexp_extract_all(name, F.lit("[a-z]{1,12}|[0-9]{1,18}|[^a-z0-9]+"), F.lit(0))
    return F.concat(F.array_join(F.transform(pieces, run), ""), F.lit("@"), F.substring_index(value, "@", -1))


def _date(value: Column, pattern: str, secret: str) -> Column:
    number = F.datediff(F.try_to_timestamp(value, F.lit(pattern)), F.lit(FIRST_DAY).cast("date"))
    moved = permute(number.cast("long"), F.lit(DAYS_HIGH), F.lit(DAYS_LOW), secret, "date")
    return F.when(number.between(0, DAYS_HIGH * DAYS_LOW - 1),
                  F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), moved.cast("int")), pattern)).otherwise(value)


def pseudonym(value: Column, secret: str) -> Column:
    """The pseudonym of one value; the value itself if it fails its check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    out = F.when(value.contains("@"), _email(value, secret)).when(value.rlike(f"^{IPV4}$"), _ipv4(value, secret)) \
        .when(value.rlike(f"^{SSN}$"), _refill(value, _permute_digits(digits, secret, "ssn")))
    for pattern, form in DATES.items():
        out = out.when(value.rlike(f"^{form}$"), _date(value, pattern, secret))
    card = value.rlike(f"^{CARD}$") & (_checksum(digits) % 10 == 0)
    phone = value.rlike(f"^(?:{PHONE})$")
    return out.when(card, _refill(value, _card(digits, secret))) \
        .when(phone, _refill(value, _phone(digits, secret))).otherwise(value)


def _value_at_start(text: Column, amid: Column) -> Column:
    """The value that text begins with, or ''; amid tells that a digit stands before it.

    If the longest row of digits isn't a card number, shorter printed ones are tried.
    """
    def valid_card(value: Column) -> Column:
        return _checksum(F.regexp_replace(value, "[^0-9]", "")) % 10 == 0

    def first(forms: str) -> Column:
        return F.regexp_extract(text, f"^(?:{forms}){_END}", 0)

    printed = F.filter(F.array(*map(first, PRINTED_CARDS)), lambda v: (v != "") & valid_card(v))
    return _bind(F.when(amid, first(_OTHERS)).otherwise(first(_FORMS)), lambda v: F.when(
        (v == "") | v.rlike(f"^{CARD}$") & ~v.rlike(f"^(?:{_OTHERS})$") & ~valid_card(v),
        F.coalesce(F.get(printed, F.lit(0)), F.lit(""))).otherwise(v))


def _replace_all(text: Column, secret: str) -> Column:
    """text with its values replaced from left to right, each search going on where the last value ended."""
    def look(parts: Column, part: Column, i: Column) -> Column:
        ahead = F.array_join(F.transform(F.slice(parts, i + 1, F.lit(PARTS)), lambda p: F.substring(p, 1, REACH)), "")
        amid = (i > 0) & F.coalesce(F.get(parts, i - 1).rlike("[0-9][ -]$"), F.lit(False))
        return _bind(_value_at_start(F.substring(ahead, 1, REACH), amid), lambda v: F.struct(
            part.alias("part"), F.length(part).alias("size"), F.length(v).alias("taken"),
            F.when(v != "", pseudonym(v, secret)).otherwise("").alias("new")))

    def step(state: Column, p: Column) -> Column:
        """over: characters of the last value that reach into the parts to come."""
        inside = state["over"] > 0
        done = F.when(inside, state["over"]).otherwise(p["taken"])
        kept = F.substring(p["part"], done + 1, p["size"])
        return F.struct(F.greatest(done - p["size"], F.lit(0)).alias("over"),
                        F.concat(state["out"], F.array(F.when(inside, kept).otherwise(F.concat(p["new"], kept)))).alias("out"))

    found = _bind(F.split(text, START, -1), lambda parts: F.transform(parts, lambda part, i: look(parts, part, i)))
    def begin(over: Column) -> Column:
        return F.struct(over.alias("over"), F.array().cast("array<string>").alias("out"))

    def fold_slice(state: Column, i: Column, parts: Column) -> Column:
        return _bind(F.aggregate(F.slice(parts, i * SLICE + 1, F.lit(SLICE)), begin(state["over"]), step), lambda done: F.struct(
            done["over"].alias("over"), F.concat(state["out"], F.array(F.array_join(done["out"], ""))).alias("out")))

    # every step copies the pieces so far, so those of a slice are joined before the next begins
    return _bind(found, lambda parts: F.array_join(F.aggregate(
        F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / SLICE).cast("int")), begin(F.lit(0)),
        lambda state, i: fold_slice(state, i, parts))["out"], ""))


def pseudonymize(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """Replace every personal value in the text column; all other text and columns stay as they are.

    NULL and empty texts stay.  A value that fails its check (a card number
    with a wrong check digit, an address part above 255, a 31 February) isn't
    one and stays too.  Whoever can read the query's plan can read the secret.
    """
    value = F.col(text)
    return docs.withColumn(text, F.when(value.rlike(START), _replace_all(value, secret)).otherwise(value))
