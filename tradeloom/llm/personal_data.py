"""Finding and masking personal data, with built-in expressions only and without a shuffle.

Regular expressions propose spans, validators such as Luhn and mod-97 confirm them, and nearby words raise or
lower their score. Quantifiers are possessive and matches start only where a run starts, so that time is linear
and no length of text can exhaust the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    get,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
)

from tradeloom.llm.spans import has_word, let, find_matches

CONTEXT_BOOST = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2
# Words that announce a number of a thing rather than of a person.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

# Countries by the length of their international bank account numbers (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _weighted_sum(digits: Column, term: Callable[[Column, Column], Column]) -> Column:
    terms = transform(
        split(digits, ""), lambda digit, place: term(F.ascii(digit) - ord("0"), place)
    )
    return aggregate(terms, lit(0), lambda total, one: total + one)


def passes_luhn(digits: Column) -> Column:
    """Check the last digit of a payment card number."""

    def term(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _weighted_sum(reverse(digits), term) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check an international bank account number, in which the letters stand for 10 to 35."""

    def step(rest: Column, symbol: Column) -> Column:
        number = conv(symbol, 36, 10).cast("int")
        return (rest * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(translate(account, " -", ""), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), step) == 1


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & passes_luhn(
        _extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    """Ask for enough digits too, since one in 97 runs of plain words would pass the checksum."""
    return (F.length(_extract_digits(value)) >= 10) & passes_mod_97(value)


def _has_non_ascii(value: Column) -> Column:
    return octet_length(value) > F.length(value)


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _is_ipv6(value: Column) -> Column:
    n_groups, n_gaps = (regexp_count(value, lit(part)) for part in ("[^:]+", ":(?=:)"))
    return ((n_gaps == 0) & (n_groups == 8)) | ((n_gaps == 1) & n_groups.between(3, 7))


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


def _is_routing_number(value: Column) -> Column:
    return (
        _weighted_sum(value, lambda digit, place: digit * lit([3, 7, 1])[place % 3])
        % 10
        == 0
    )


@dataclass(frozen=True)
class Recogniser:
    """One kind of personal data: its pattern, its score once confirmed, and the words that support it."""

    kind: str
    pattern: str
    score: float
    supporting_words: Sequence[str]
    is_valid: Callable[[Column], Column] | None = None


_EMAIL_WORDS = ("contact", "correo", "courriel", "email", "mail")
_CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "kreditkarte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_WORDS = (
    "call cell fax mobile phone tel tél telefon teléfono telephone téléphone".split()
)
_IP_ADDRESS_WORDS = ("address", "client", "host", "ip", "login", "server")
_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:[\x20-]?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
# Digits, and the letters and accents of the Latin, Greek and Cyrillic scripts.
_UNICODE_ALNUM = r"A-Za-z0-9À-ԯḀ-῿"
_UNICODE_EMAIL_PATTERN = rf"(?<![{_UNICODE_ALNUM}._%+-])[{_UNICODE_ALNUM}._%+-]++@[{_UNICODE_ALNUM}-]++(?:\.[{_UNICODE_ALNUM}-]++)++"
# Card numbers stand in one piece, in four groups of four, or in groups of four, six and the rest.
_CARD_PATTERN = r"[0-9]{14,19}|[0-9]{4}([\x20-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})"
# National phone numbers: North American ones, and those with a leading zero, in one piece or in groups.
_LOCAL_PHONE_PATTERN = r"[0-9]{3}([\x20.-])[0-9]{3}\1[0-9]{4}|0[0-9]{9,10}|0[0-9]{1,4}([\x20.-])[0-9]{2,8}(?:\2[0-9]{2,4}){0,3}"

# These score so high that no doubting word takes them below the default limit.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        _EMAIL_WORDS,
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        0.7,
        _IP_ADDRESS_WORDS,
        _is_ip,
    ),
    Recogniser("card", r"[0-9](?:[\x20-]?[0-9])++", 0.8, _CARD_WORDS, _is_card),
    Recogniser("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, _PHONE_WORDS, _is_phone),
)
# The first two find cards and phones that run into a neighbouring number, which spoils the base match.
EXTENDED_RECOGNISERS = (
    Recogniser(
        "card_number", rf"(?=[0-9])\b(?:{_CARD_PATTERN})\b", 0.6, _CARD_WORDS, _is_card
    ),
    Recogniser(
        "area_phone",
        r"(?:\+[0-9]{1,3}\x20?)?\([0-9]{3}\)\x20?[0-9]{3}[.-][0-9]{4}\b",
        0.6,
        _PHONE_WORDS,
    ),
    Recogniser(
        "local_phone",
        rf"(?=[0-9])\b(?:{_LOCAL_PHONE_PATTERN})\b",
        0.3,
        _PHONE_WORDS,
        _is_phone,
    ),
    Recogniser("intl_email", _UNICODE_EMAIL_PATTERN, 0.9, _EMAIL_WORDS, _has_non_ascii),
    Recogniser(
        "iban",
        rf"(?i)(?=..[0-9])\b(?:{_IBAN_PATTERN})\b",
        0.8,
        ("account", "bank", "iban"),
        _is_iban,
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!:?\w)",
        0.6,
        _IP_ADDRESS_WORDS,
        _is_ipv6,
    ),
    Recogniser(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.4,
        ("social security", "ssn"),
        _is_social_security_number,
    ),
    Recogniser(
        "routing_number", r"\b[0-9]{9}\b", 0.25, ("aba", "routing"), _is_routing_number
    ),
)
RECOGNISERS = BASE_RECOGNISERS + EXTENDED_RECOGNISERS


def find_pii_spans(
    text: Column,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> Column:
    """List a text's confirmed spans by start, then in the order of the recognisers.

    Each has ``kind``, ``score`` (0 to 1), ``start`` and exclusive ``end`` in code points, and ``byte_start`` and
    ``byte_end``. A match that fails its validator is dropped, not tried again shorter. Spans of different kinds
    may overlap, but one of a further kind is left out if the span before it covers it.
    """
    base_kinds = [recogniser.kind for recogniser in BASE_RECOGNISERS]

    def without_covered(spans: Column) -> Column:
        def is_news(span: Column, i: Column) -> Column:
            return (
                (i == 0)
                | span["kind"].isin(base_kinds)
                | (get(spans, i - 1)["end"] < span["end"])
            )

        return transform(F.filter(spans, is_news), lambda span: span.dropFields("rank"))

    proposed = concat(
        *(
            _find_validated_spans(text, recogniser, rank)
            for rank, recogniser in enumerate(recognisers)
        )
    )
    return let(
        sort_array(F.filter(proposed, lambda span: span["score"] >= min_score)),
        without_covered,
    )


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add the column ``spans`` of :func:`personal_spans` to every row. A null or empty text has no spans."""
    return docs.withColumn("spans", find_pii_spans(col("text"), min_score))


def mask_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace each span in ``text`` by its kind, as in ``[EMAIL]``, and leave all else as it is.

    Overlapping spans become one placeholder, named after the first. Every row stays, and a null text stays null.
    """
    text = col("text")
    return docs.withColumn(
        "text",
        let(find_pii_spans(text, min_score), lambda spans: _mask_spans(text, spans)),
    )


def _find_validated_spans(text: Column, recogniser: Recogniser, rank: int) -> Column:
    def scored(match: Column) -> Column:
        is_supported = has_word(
            concat_ws(" ", match["before"], match["after"]), recogniser.supporting_words
        )
        is_doubted = has_word(match["before"], NEGATIVE_CONTEXT_WORDS)
        score = (
            recogniser.score
            + CONTEXT_BOOST * is_supported.cast("int")
            - NEGATIVE_CONTEXT_PENALTY * is_doubted.cast("int")
        )
        return struct(
            match["start"].alias("start"),
            lit(rank).alias("rank"),
            match["end"].alias("end"),
            lit(recogniser.kind).alias("kind"),
            F.round(least(score, lit(1.0)), 2).alias("score"),
            match["byte_start"].alias("byte_start"),
            match["byte_end"].alias("byte_end"),
        )

    found = find_matches(text, recogniser.pattern)
    if recogniser.is_valid:
        found = F.filter(found, lambda match: recogniser.is_valid(match["value"]))
    return transform(found, scored)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Cut by bytes, because finding a character's place would mean reading the text again for every span."""

    def rebuilt(data: Column, ends: Column) -> Column:
        def gap(start: Column, end: Column) -> Column:
            return substring(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        def up_to(span: Column, i: Column) -> Column:
            # With starts and ends sorted apart, a span opens a new stretch once as many have ended as began.
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["byte_start"] >= ends[i],
                concat(gap(ends[i], span["byte_start"]), placeholder),
            )

        return concat(
            array_join(transform(spans, up_to), ""),
            gap(element_at(ends, -1), F.length(data)),
        )

    sorted_ends = sort_array(concat(array(lit(0).cast("long")), spans["byte_end"]))
    masked = let(
        text.cast("binary"),
        lambda data: let(sorted_ends, lambda ends: rebuilt(data, ends)),
    )
    return when(size(spans) > 0, masked).otherwise(text)
