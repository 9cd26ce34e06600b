"""Format-preserving pseudonyms for personal data in texts.

Numbers are recognised by format and validated: payment cards by their check
digit, network addresses by their range, dates by the calendar.  A keyed Feistel
network then permutes each value within its own format, so a card stays a valid
card and a date a valid date, and equal values keep equal pseudonyms in every
document.  Values that fail validation are left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ROUNDS = 8

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
PHONE = r"(?<![\d+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?!\d|[/.-]\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
SECRET = r"(?<![\p{L}\p{N}])(?:[0-9a-f]{40}|[0-9A-F]{40}|[0-9a-f]{64}|[0-9A-F]{64})(?![\p{L}\p{N}])"
PERSONAL = "|".join((EMAIL, PHONE, DATE, ADDRESS, SOCIAL, SECRET, CARD))

# Code points from the first to the last of a script's letters: digits, Latin, Greek, Cyrillic, Hebrew,
# Arabic, kana, Han and Hangul.
SCRIPTS = ((48, 57), (65, 90), (97, 122), (192, 214), (216, 222), (223, 246), (248, 255), (256, 591), (913, 929), (945, 969),
           (1040, 1071), (1072, 1103), (1488, 1514), (1569, 1594), (12353, 12438), (12449, 12538), (19968, 40956), (44032, 55203))

# The days from 1900-01-01 to 2099-12-31, as a product of two factors to permute over.
FIRST_DAY, DAY_FACTORS = "1900-01-01", (17, 4297)


def permuted(symbols: Column, sizes: Column, key: str) -> Column:
    """A keyed permutation of an array whose i-th symbol lies in ``0 .. sizes[i] - 1``.

    Each round shifts every second symbol by a keyed hash of the others; as those
    stay in place, the round can be undone, whatever the sizes.
    """

    def turn(state: Column, step: Column) -> Column:
        fixed = F.array_join(F.filter(state, lambda _, i: i % 2 != step % 2).cast("array<string>"), ",")

        def shift(i: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), i.cast("string"), fixed), 256)
            return F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")

        return F.transform(state, lambda symbol, i: F.when(
            i % 2 == step % 2, F.pmod(symbol + shift(i), F.get(sizes, i))).otherwise(symbol))

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), symbols.cast("array<bigint>"), turn)


def permuted_text(value: Column, key: str, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> Column:
    """Every character of an alphabet replaced by one of the same alphabet; others stay."""
    characters = F.split(value, "")

    def alphabet(character: Column) -> Column:
        chosen = F.when(F.lit(False), "")
        for letters in alphabets:
            chosen = chosen.when(F.position(character, F.lit(letters)) > 0, letters)
        return chosen.otherwise(character)

    own = F.transform(characters, alphabet)
    symbols = F.zip_with(own, characters, lambda letters, character: F.position(character, letters) - 1)
    places = permuted(symbols, F.transform(own, F.length), key)
    return F.array_join(F.zip_with(own, places, lambda letters, at: F.substr(letters, at.cast("int") + 1, F.lit(1))), "")


def permuted_letters(value: Column, key: str) -> Column:
    """Like ``permuted_text`` for text with letters of any script: those beyond ASCII stay near their code point.

    Each is exchanged within its range of ``SCRIPTS``, or else within its row of 16 code points.
    """
    codes = F.transform(F.split(value, ""), F.ascii)

    def bounds(code: Column) -> Column:
        first, size = F.floor(code / 16) * 16, F.lit(16)
        for start, end in SCRIPTS:
            inside = code.between(start, end)
            first, size = F.when(inside, start).otherwise(first), F.when(inside, end - start + 1).otherwise(size)
        kept = (code < 128) & ~F.char(code).rlike("[0-9A-Za-z]")
        return F.struct(F.when(kept, code).otherwise(first).cast("bigint").alias("first"),
                        F.when(kept, 1).otherwise(size).cast("bigint").alias("size"))

    own = F.transform(codes, bounds)
    places = permuted(F.zip_with(codes, own, lambda code, at: code - at["first"]), own["size"], key)
    return F.array_join(F.zip_with(own, places, lambda at, place: F.decode(
        F.unhex(F.lpad(F.hex(at["first"] + place), 8, "0")), "UTF-32")), "")


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of a digit string; ``doubled`` is 1 to double from the second last digit on, 0 from the last."""
    reverse = F.split(F.reverse(digits), "")
    return F.aggregate(F.transform(reverse, lambda digit, i: F.when(
        i % 2 == doubled, F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), digit.cast("int"))
    ).otherwise(digit.cast("int"))), F.lit(0), lambda total, digit: total + digit)


def with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by ``digits``; spaces and signs stay in place."""
    so_far = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), r"\D", ""))
    return F.array_join(F.transform(F.split(value, ""), lambda character, i: F.when(
        character.rlike(r"\d"), F.substr(digits, so_far(i), F.lit(1))).otherwise(character)), "")


def number_pseudonym(value: Column, key: str) -> Column:
    """All digits permuted together, so the same number is linked however it is spaced."""
    return with_digits(value, permuted_text(F.regexp_replace(value, r"\D", ""), key))


def card_pseudonym(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    body = permuted_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    check = F.pmod(-luhn_sum(body, 0), F.lit(10)).cast("string")
    return F.when(luhn_sum(digits, 1) % 10 == 0, with_digits(value, F.concat(body, check))).otherwise(value)


def address_pseudonym(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.").cast("array<bigint>")
    renamed = F.array_join(permuted(parts, F.transform(parts, lambda _: F.lit(256)), key).cast("array<string>"), ".")
    return F.when(F.array_max(parts) < 256, renamed).otherwise(value)


def date_pseudonym(value: Column, key: str) -> Column:
    """Another date in the same notation; dates that only fit month first stay apart from those that fit day first."""
    first, second = DAY_FACTORS
    start = F.to_date(F.lit(FIRST_DAY))
    date = lambda day: F.date_add(start, day.cast("int"))

    def moved(day: Column) -> Column:
        parts = permuted(F.array(day % first, F.floor(day / first)), F.array(F.lit(first), F.lit(second)), key)
        return F.get(parts, F.lit(0)) + first * F.get(parts, F.lit(1))

    result = value
    # Later formats come first in the chain below, so a value is read by the earliest that fits.
    for pattern in ("M/d/yyyy", "d.M.yyyy", "d/M/yyyy", "yyyy-MM-dd"):
        day = F.datediff(F.try_to_date(value, pattern), start)
        new = moved(day)
        if pattern == "M/d/yyyy":
            # Only days after the 12th are read month first, so the permutation is repeated until it meets one.
            new = F.aggregate(F.sequence(F.lit(1), F.lit(100)), new, lambda at, _: F.when(
                F.dayofmonth(date(at)) > 12, at).otherwise(moved(at)))
        padded = pattern.replace("d", "dd").replace("M", "MM") if len(pattern) < 10 else pattern
        shown = F.when(F.length(value) == 10, F.date_format(date(new), padded)).otherwise(F.date_format(date(new), pattern))
        result = F.when(day.between(0, first * second - 1), shown).otherwise(result)
    return result


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one recognised value, or the value itself if it is not valid."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    at = F.instr(value, "@")
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])|^\+", 0)
    name = F.substr(value, F.lit(1), at - 1)
    renamed = F.when(name.rlike(r"[^\x00-\x7F]"), permuted_letters(name, key)).otherwise(permuted_text(name, key))
    return (F.when(at > 0, F.concat(renamed, F.substr(value, at)))
            .when(value.startswith("+"), F.concat(country, number_pseudonym(F.substr(value, F.length(country) + 1), key)))
            .when(whole(DATE), date_pseudonym(value, key))
            .when(whole(ADDRESS), address_pseudonym(value, key))
            .when(whole(SOCIAL), number_pseudonym(value, key))
            .when(whole(SECRET) & ~value.rlike(r"^\d+$"),
                  F.when(value == F.lower(value), permuted_text(value, key, (DIGITS + LOWER[:6],)))
                  .otherwise(permuted_text(value, key, (DIGITS + UPPER[:6],))))
            .when(whole(CARD), card_pseudonym(value, key))
            .otherwise(value))


def pseudonymized(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents with every personal value in ``text`` replaced; all other columns stay.

    Covers e-mail addresses (their local part), international phone numbers,
    dates from 1900 to 2099, IPv4 addresses, social security numbers, payment
    cards and hexadecimal access keys.  Null and empty texts stay as they are.
    """
    original = F.col(f"`{text}`").cast("string")
    between = F.split(original, PERSONAL, -1)
    values = F.transform(F.regexp_extract_all(original, F.lit(PERSONAL), F.lit(0)), lambda value: pseudonym(value, key))
    joined = F.array_join(F.zip_with(between, values, lambda plain, value: F.concat(plain, F.coalesce(value, F.lit("")))), "")
    # Only texts with a sign of a number or an address are searched at all.
    return docs.withColumn(text, F.when(original.rlike(r"\d{2}|@|\d\D\d"), joined).otherwise(original))
