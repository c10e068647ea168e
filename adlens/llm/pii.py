"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Payment card numbers (valid check digit), IPv4 addresses, phone numbers,
national numbers such as 123-45-6789, and calendar dates are mapped by a keyed
Feistel network onto values of the same format.  The map is a permutation: equal
values stay equal in all documents, and different ones stay different.  The
letters and digits of the name in an e-mail address are permuted in the same way, so
no two addresses share a pseudonym.

Everything is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# What each kind looks like.  None starts or ends within a longer number.
EMAIL = r"(?<![\w.%+-])[\w%+-][\w.%+-]*+@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}"
IPV4 = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
DATE = r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?!\d)"
PHONE = (r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}"
         # digits in twos: +33 6 12 34 56 78, +34 612 34 56 78, +41 79 123 45 67, 06 12 34 56 78
         r"|\+\d{1,3}[ .-]?(?:\(0\) ?)?(?:\d(?:[ .-]?\d\d){4}|\d{2,3}(?:[ .-]?\d\d){3}|\d{2,3}[ .-]?\d{3}(?:[ .-]?\d\d){2})"
         r"|0[1-9](?:[ .-]\d\d){4}"
         r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}|\d{3}-\d\d-\d{4})(?!\d)")
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
ANY = "|".join((EMAIL, IPV4, DATE, PHONE, CARD))
# Dates within 65,536 days from here are permuted among each other; others stay.
FIRST_DATE = "1900-01-01"
NAME_LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789"
# Tries to reach a date that can only be month-first; three in five are.
WALK = 64


def _mask(key: str, kind: str, step: Column, value: Column, size: Column) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), step, size, value), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """Permute pairs (left, right) with 0 <= left < left_size and 0 <= right < right_size."""
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))

    def step(pair: Column, i: Column) -> Column:
        a = F.when(i % 2 == 0, F.pmod(pair.a + _mask(key, kind, i, pair.b, left_size), left_size)).otherwise(pair.a)
        b = F.when(i % 2 == 1, F.pmod(pair.b + _mask(key, kind, i, pair.a, right_size), right_size)).otherwise(pair.b)
        return F.struct(a.alias("a"), b.alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), (digits + 1).cast("int"), F.lit("0")).cast("long")


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    pair = feistel(digits.substr(F.lit(1), half), digits.substr(half + 1, rest), _power(half), _power(rest), key, kind)
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p.a.cast("string"), half, F.lit("0")),
                                                         F.lpad(p.b.cast("string"), rest, F.lit("0"))))[0]


def _check_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits, every second one doubled; ``doubled`` 0 starts with the last digit, 1 before it."""
    def value(i: Column) -> Column:
        digit = F.reverse(digits).substr(i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(i % 2 == 1 - doubled, twice).otherwise(digit)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), value), F.lit(0), lambda s, x: s + x)


def _refill(form: Column, digits: Column) -> Column:
    """Put new digits in the places of the old ones."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def step(done: Column, i: Column) -> Column:
        letter = form.substr(i, F.lit(1))
        is_digit = letter.between("0", "9")
        return F.struct(F.concat(done.out, F.when(is_digit, digits.substr(done.next, F.lit(1))).otherwise(letter)).alias("out"),
                        F.when(is_digit, done.next + 1).otherwise(done.next).alias("next"))

    return F.aggregate(F.sequence(F.lit(1), F.length(form)), start, step, lambda done: done.out)


def _card(found: Column, digits: Column, key: str) -> Column:
    def renewed(body: Column) -> Column:
        return F.concat(body, F.pmod(F.lit(0) - _check_sum(body, 0), F.lit(10)).cast("string"))

    body = permute_digits(digits.substr(F.lit(1), F.length(digits) - 1), key, "card")
    new = F.transform(F.array(body), renewed)[0]
    return F.when(_check_sum(digits, 1) % 10 == 0, _refill(found, new)).otherwise(found)


def _ipv4(found: Column, key: str) -> Column:
    part = F.split(found, r"\.")
    pair = feistel(part[0].cast("long") * 256 + part[1].cast("long"), part[2].cast("long") * 256 + part[3].cast("long"),
                   F.lit(65536), F.lit(65536), key, "ipv4")
    return F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", F.shiftright(p.a, 8), p.a % 256, F.shiftright(p.b, 8), p.b % 256))[0]


def _nth_date(day: Column) -> Column:
    return F.date_add(F.lit(FIRST_DATE).cast("date"), day.cast("int"))


def _written(form: str):
    return lambda day: F.date_format(_nth_date(day), form)


def _date(found: Column, key: str) -> Column:
    """A date in the same format; one that is no day-first date is read month-first.

    Month-first dates go to dates after the 12th, which can't be read day-first
    either.  So they never meet the pseudonym of a day-first date.
    """
    def permuted(day: Column) -> Column:
        pair = feistel(F.shiftright(day, 8), day % 256, F.lit(256), F.lit(256), key, "date")
        return F.transform(F.array(pair), lambda p: p.a * 256 + p.b)[0]

    def walked(day: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), permuted(day),
                           lambda d, _: F.when(F.dayofmonth(_nth_date(d)) > 12, d).otherwise(permuted(d)))

    out = found
    for sign, form, renewed in (("/", "MM/dd/yyyy", walked), (".", "MM.dd.yyyy", walked),
                                ("-", "yyyy-MM-dd", permuted), ("/", "dd/MM/yyyy", permuted), (".", "dd.MM.yyyy", permuted)):
        day = F.datediff(F.try_to_timestamp(found, F.lit(form)).cast("date"), F.lit(FIRST_DATE).cast("date")).cast("long")
        new = F.transform(F.array(renewed(day)), _written(form))[0]
        out = F.when(found.contains(sign) & day.between(0, 65535), new).otherwise(out)
    return out


def _email(found: Column, key: str) -> Column:
    """Another name of the same form at the same domain; capitals do not tell addresses apart.

    The letters and digits are cut into halves.  In turn, each half is shifted letter by
    letter by a keyed digest of the other one, which can be undone, so different
    names stay different.
    """
    name, domain = F.lower(F.substring_index(found, "@", 1)), F.substring_index(found, "@", -1)
    places = F.transform(F.filter(F.split(name, ""), lambda c: c.rlike("^[a-z0-9]$")),
                         lambda c: F.call_function("instr", F.lit(NAME_LETTERS), c) - 1)
    half = F.floor(F.size(places) / 2).cast("int")

    def shifted(part: Column, other: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), i, F.lower(domain), F.array_join(other, ",")), 512)

        def letter(place: Column, at: Column) -> Column:
            byte = F.conv(digest.substr(2 * (at % 64) + 1, F.lit(2)), 16, 10).cast("int")
            return (place + byte) % len(NAME_LETTERS)

        return F.transform(part, letter)

    def step(pair: Column, i: Column) -> Column:
        return F.struct(F.when(i % 2 == 0, shifted(pair.a, pair.b, i)).otherwise(pair.a).alias("a"),
                        F.when(i % 2 == 1, shifted(pair.b, pair.a, i)).otherwise(pair.b).alias("b"))

    start = F.struct(F.slice(places, F.lit(1), half).alias("a"), F.slice(places, half + 1, F.size(places)).alias("b"))
    new = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda p: F.concat(p.a, p.b))

    def refilled(places: Column) -> Column:
        def put(done: Column, c: Column) -> Column:
            own = c.rlike("^[a-z0-9]$")
            letter = F.lit(NAME_LETTERS).substr(F.get(places, done.next) + 1, F.lit(1))
            return F.struct(F.concat(done.out, F.when(own, letter).otherwise(c)).alias("out"),
                            F.when(own, done.next + 1).otherwise(done.next).alias("next"))

        return F.aggregate(F.split(name, ""), F.struct(F.lit("").alias("out"), F.lit(0).alias("next")), put, lambda done: done.out)

    return F.concat(F.transform(F.array(new), refilled)[0], F.lit("@"), domain)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ANY; a number that fails its check stays as it is."""
    digits = F.regexp_replace(found, r"\D", "")
    # Written without a space, only +1 with its ten digits shows where the country code ends.
    country = F.regexp_extract(found, r"^\+(?:1(?=\d{10}$)|\d{1,3}(?=[ .(-]))", 0)
    local = found.substr(F.length(country) + 1, F.length(found))
    phone = F.concat(country, _refill(local, permute_digits(F.regexp_replace(local, r"\D", ""), key, "phone")))
    return (F.when(found.contains("@"), _email(found, key))
            .when(found.rlike(f"^(?:{IPV4})$"), _ipv4(found, key))
            .when(found.rlike(f"^(?:{DATE})$"), _date(found, key))
            .when(found.rlike(f"^(?:{PHONE})$"), phone)
            .otherwise(_card(found, digits, key)))


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal values in every text.

    Returns the id, ``text`` with pseudonyms and ``n_replaced``, the number of
    values that changed.  A NULL text stays NULL, with 0 changes.  The same
    ``key`` gives the same pseudonyms in every run; keep it secret.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    found = docs.select(F.col(id_col), F.col(text_col).alias("_text"), F.regexp_extract_all(text_col, F.lit(ANY), F.lit(0)).alias("_found"))
    has_any = F.size("_found") > 0
    new = found.withColumn("_new", F.when(has_any, F.transform("_found", lambda m: pseudonym(m, key))))
    between = F.split("_text", ANY, -1)
    joined = F.concat(F.element_at(between, 1), F.array_join(
        F.zip_with(F.col("_new"), F.slice(between, F.lit(2), F.size("_found")),
                   lambda a, b: F.concat(a, b)), ""))
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return new.select(id_col, F.when(has_any, joined).otherwise(F.col("_text")).alias("text"),
                      F.when(has_any, changed).otherwise(0).alias("n_replaced"))
