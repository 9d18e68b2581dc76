"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each pattern starts at the edge of a run and gives nothing back, so that a
# text of one endless run is still read once.
EMAIL = r"""(?<![^\s"'<>(),;:|])[^\s@"'<>(),;:|]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,8}+"""
KEY = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,128}+(?![0-9A-Za-z])"
ACCESS_KEY = r"(?<![0-9A-Za-z])A[KS]IA[0-9A-Z]{16}(?![0-9A-Za-z])"
PASSWORD = r"""(?<![0-9A-Za-z])(?i:password|passwd|pwd|secret|token|api_?key)=[^\s"'<>,;&]{8,}+"""
DATE = r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\d/-]|\.\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7})(?!\d)"
PHONE = r"(?<![\d+])(?:\+\d(?:[ .-]?\(?\d\)?){7,14}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}|(?<![.,])0\d{1,4}[ /-]\d{5,8})(?!\d)"
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
ACCOUNT = r"(?<![0-9A-Za-z])[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"
_HEX = "[0-9A-Fa-f]{1,4}"
LONG_ADDRESS = (f"(?<![0-9A-Za-z])(?<![0-9A-Fa-f]:)(?:(?:{_HEX}:){{7}}{_HEX}|(?=[0-9A-Fa-f:]*\\d){_HEX}(?::{_HEX}){{0,6}}::"
                f"(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![0-9A-Za-z:])")
ANY = rf"{ACCESS_KEY}|{PASSWORD}|{EMAIL}|{KEY}|(?=[A-Z]{{2}}\d){ACCOUNT}|(?={_HEX}:){LONG_ADDRESS}|(?=[0-9(+])(?:{DATE}|{ADDRESS}|{CARD}|{SOCIAL}|{PHONE})"

#: Country calling codes: 1 and 7 stand alone, these have two digits, all others three.
TWO_DIGIT_CODES = ["20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49", "51", "52", "53",
                   "54", "55", "56", "57", "58", "60", "61", "62", "63", "64", "65", "66", "81", "82", "84", "86", "90", "91", "92", "93", "94", "95", "98"]

_ROUNDS = 8
_FIRST_DAY, _DAYS_HIGH, _DAYS_LOW = "1900-01-01", 270, 271  # 73,170 days, up to the year 2100


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", *parts), 256)


def _feistel(high: Column, low: Column, high_size: Column, low_size: Column, key: str) -> Column:
    """Permute the pair (high, low) among all pairs below the two sizes: a Feistel network of keyed digests."""
    def step(halves: Column, i: Column) -> Column:
        noise = F.conv(F.substring(_digest(F.lit(key), high_size, low_size, i, halves["b"]), 1, 15), 16, 10).cast("long")
        size = F.when(i % 2 == 0, high_size).otherwise(low_size)
        return F.struct(halves["b"].alias("a"), F.pmod(halves["a"] + noise, size).alias("b"))

    start = F.struct(high.cast("long").alias("a"), low.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), start, step)


def _permuted_digits(digits: Column, key: str) -> Column:
    """Permute a string of 2 to 36 digits among the strings of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = _feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), size(half), size(rest), key)
    return F.concat(F.lpad(pair["a"].cast("string"), half, "0"), F.lpad(pair["b"].cast("string"), rest, "0"))


def _woven(gaps: Column, parts: Column) -> Column:
    """The ``gaps`` of a text with ``parts`` between them."""
    return F.array_join(F.flatten(F.zip_with(gaps, F.concat(parts, F.array(F.lit(""))), lambda gap, part: F.array(gap, part))), "")


def _masked(text: Column, digest: Column) -> Column:
    """``text`` with every run of letters and digits replaced by as many characters drawn from ``digest``."""
    run = r"[\p{L}\p{N}]+"

    def drawn(digest: Column) -> Column:
        names = F.transform(F.regexp_extract_all(text, F.lit(run), 0), lambda part, i: F.substring(
            F.repeat(_digest(digest, i.cast("string")), F.ceil(F.length(part) / 64).cast("int")), F.lit(1), F.length(part)))
        return _woven(F.split(text, run), names)

    # The digest is bound once, not worked out anew for each run.
    return F.element_at(F.transform(F.array(digest), drawn), 1)


def _filled(form: Column, marks: Column, slots: str) -> Column:
    """A short ``form`` with its characters of the class ``slots`` replaced by those of ``marks``, in order."""
    state = F.aggregate(
        F.split(form, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("used")),
        lambda s, c: F.when(c.rlike(slots), F.struct(F.concat(s["text"], F.substring(marks, s["used"] + 1, F.lit(1))).alias("text"),
                                                     (s["used"] + 1).alias("used")))
        .otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["used"].alias("used"))))
    return state["text"]


def _card(digits: Column, key: str) -> Column:
    payload = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    return F.element_at(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(payload, d.cast("string"))),
                                 lambda number: F.call_function("luhn_check", number)), 1)


def _rest_of_97(text: Column) -> Column:
    """An account number's remainder by 97, its letters read as 10 to 35."""
    return F.aggregate(F.filter(F.split(text, ""), lambda c: c != ""), F.lit(0), lambda rest, c: F.when(
        c < "A", (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))


def _account(found: Column, key: str) -> Column:
    """Another account number of the same country, form and bank letters; null if the check digits are wrong."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    country, rest = F.substring(plain, F.lit(1), F.lit(2)), F.substring(plain, F.lit(5), F.length(plain))
    digits = F.regexp_replace(rest, r"\D", "")
    moved = F.when(F.length(digits) > 1, _permuted_digits(digits, key))
    check = F.lpad((98 - _rest_of_97(F.concat(_filled(rest, moved, r"\d"), country, F.lit("00")))).cast("string"), 2, "0")
    right = _rest_of_97(F.concat(rest, F.substring(plain, F.lit(1), F.lit(4)))) == 1
    return F.when(right, _filled(found, F.concat(check, moved), r"\d"))


def _social(digits: Column, key: str) -> Column:
    """Another number with a valid area (001 to 899, not 666), group (from 01) and serial (from 0001)."""
    part = lambda start, length: F.substring(digits, F.lit(start), F.lit(length)).cast("long")
    area = part(1, 3) - F.when(part(1, 3) > 666, 2).otherwise(1)
    pair = _feistel(area * 99 + part(4, 2) - 1, part(6, 4) - 1, F.lit(898 * 99), F.lit(9999), key)
    area = F.floor(pair["a"] / 99) + 1
    return F.format_string("%03d-%02d-%04d", area + F.when(area >= 666, 1).otherwise(0), pair["a"] % 99 + 1, pair["b"] + 1)


def _address(text: Column, key: str) -> Column:
    part = lambda i: F.split_part(text, F.lit("."), F.lit(i)).cast("long")
    pair = _feistel(part(1) * 256 + part(2), part(3) * 256 + part(4), F.lit(65536), F.lit(65536), key)
    parts = [F.floor(pair[h] / 256) if top else pair[h] % 256 for h in "ab" for top in (True, False)]
    return F.concat_ws(".", *(p.cast("string") for p in parts))


def _date(text: Column, form: str, key: str) -> Column:
    """Another day in the same form; null if ``text`` is no day from 1900 to 2099."""
    day = F.datediff(F.try_to_date(text, form), F.lit(_FIRST_DAY).cast("date"))
    pair = _feistel(F.floor(day / _DAYS_LOW), day % _DAYS_LOW, F.lit(_DAYS_HIGH), F.lit(_DAYS_LOW), key)
    moved = F.date_add(F.lit(_FIRST_DAY).cast("date"), (pair["a"] * _DAYS_LOW + pair["b"]).cast("int"))
    return F.when(day.between(0, _DAYS_HIGH * _DAYS_LOW - 1), F.date_format(moved, form))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match; a match that fails its format's validation stays as it is."""
    digits = F.regexp_replace(found, r"\D", "")
    code = (F.when(found.startswith("0"), 1).when(~found.startswith("+"), 0).when(digits.rlike("^[17]"), 1)
            .when(F.substring(digits, F.lit(1), F.lit(2)).isin(TWO_DIGIT_CODES), 2).otherwise(3))
    words = _digest(F.lit(key), F.lower(found))
    named = F.substring_index(found, ".", -1)
    secret = _digest(F.lit(key), found)
    value = F.substring(found, F.instr(found, "=") + 1, F.length(found))
    kinds = [
        (found.rlike(f"^{ACCESS_KEY}$"), F.concat(F.substring(found, F.lit(1), F.lit(4)), F.substring(
            F.translate(F.upper(secret), "0189", "GHIJ"), F.lit(1), F.lit(16)))),
        (found.rlike(f"^{PASSWORD}$"), F.concat(F.substring_index(found, "=", 1), F.lit("="), _masked(value, secret))),
        (found.contains("@"), F.concat(_masked(F.substring(found, F.lit(1), F.length(found) - F.length(named)), words), named)),
        (found.rlike(f"^{KEY}$") & found.rlike("[A-Fa-f]"), F.substring(F.repeat(words, 2), F.lit(1), F.length(found))),
        (found.rlike(r"^\d{4}-\d\d-\d\d$"), _date(found, "yyyy-MM-dd", key)),
        (found.rlike(f"^{ACCOUNT}$"), _account(found, key)),
        (found.rlike(f"^{LONG_ADDRESS}$"), _masked(found, words)),
        (found.rlike(f"^{SOCIAL}$"), _social(digits, key)),
        (found.rlike(r"^\d\d/\d\d/\d{4}$"), F.coalesce(_date(found, "dd/MM/yyyy", key), _date(found, "MM/dd/yyyy", key))),
        (found.rlike(r"^\d\d\.\d\d\.\d{4}$"), _date(found, "dd.MM.yyyy", key)),
        (found.rlike(f"^{ADDRESS}$"),
         F.when(F.forall(F.split(found, r"\."), lambda part: part.cast("int") < 256), _address(found, key))),
        (found.rlike(f"^{CARD}$"), F.when(F.call_function("luhn_check", digits), _filled(found, _card(digits, key), r"\d"))),
        (F.lit(True), _filled(found, F.concat(F.substring(digits, F.lit(1), code),
                                              _permuted_digits(F.substring(digits, code + 1, F.length(digits)), key)), r"\d")),
    ]
    result = None
    for matches, value in kinds:
        result = F.when(matches, value) if result is None else result.when(matches, value)
    return F.coalesce(result, found)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` by keyed pseudonyms of the same format.

    Card and bank account numbers (with right check digits), social security
    numbers, phone numbers (within their country code), network addresses and
    dates from 1900 to 2099 are permuted among the valid values of their
    format, so equal values get equal pseudonyms in all documents and different
    values different ones; only the ``key`` leads back.  Dates with slashes are
    read day first, or month first if only that gives a day.  E-mail addresses,
    long network addresses, hexadecimal keys, access key ids and the values of
    assigned passwords (``password=...``) get characters of a keyed digest.
    Numbers that fail their check stay.

    Returns ``docs`` with ``text`` changed; null and empty texts, repeated rows
    and all other columns stay as they are.
    """
    text = F.col("text")
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), 0), lambda m: pseudonym(m, key))
    return docs.withColumn("text", F.when(text.rlike("[@0-9=]|A[KS]IA"), _woven(F.split(text, ANY), found)).otherwise(text))
