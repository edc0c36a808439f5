"""Convert texts to templates in which numbers, names and units are replaced by typed slots."""

from dataclasses import dataclass

import numpy as np

from tradeloom.llm.texts import Ragged, between, fold_case, hash_spans, find_runs

LITERAL, NAME, NUMBER, UNIT, _FORENAME = range(5)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, area, volume, mass, time, speed, currency and others. Each also matches with a plural "s".
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches ft foot feet yd yard mi mile acre hectare
    ml l milliliter millilitre liter litre cup pint quart gallon
    mg g kg milligram gram kilogram kilo ton tonne oz ounce lb pound
    ms s sec second min minute h hr hour day week month year mph kph knot
    cent penny pence dollar euro yen yuan rupee peso franc usd eur gbp
    percent degree celsius fahrenheit kelvin watt kw kwh volt amp joule calorie newton hz byte kb mb gb tb
""".split()
# Symbols treated as a unit when they directly precede or follow a number.
UNIT_SIGNS = "$€£¥%°"


def _hash_words(words: list[str]) -> np.ndarray:
    spans = Ragged.of_lengths(
        np.frombuffer("".join(words).encode(), np.uint8), [len(word) for word in words]
    )
    return hash_spans(spans.values, spans.offsets[:-1], spans.offsets[1:])


_NUMBER_HASHES = _hash_words(NUMBER_WORDS)
_UNIT_HASHES = _hash_words(
    [word + suffix for word in UNIT_WORDS for suffix in ("", "s")]
)
_NUMBER_PREFILTER = (
    np.bincount((_NUMBER_HASHES >> 48).astype(int), minlength=1 << 16) > 0
)


@dataclass(frozen=True)
class Templates:
    """A batch of tokenized texts, holding the hash of each lowercased token and its kind."""

    spellings: Ragged
    kinds: np.ndarray

    @property
    def canonical(self) -> np.ndarray:
        """The token hashes, with every slot replaced by the placeholder for its kind."""
        return np.where(self.kinds == LITERAL, self.spellings.values, self.kinds)


def build_template_variants(texts: Ragged) -> list[Templates]:
    """Build three template variants: verbatim, with number and unit slots, and with name slots as well.

    The first matches items that would be almost entirely slots, and the second matches lowercased copies. Tokens are
    runs of letters or digits, or single Chinese or Japanese characters. Punctuation and symbols are dropped.

    A number is a number word or digits with optional inner points or commas; consecutive numbers form one slot.
    A unit is a unit word after a number, or a unit sign adjacent to one. A name is any other word whose first
    character is uppercase and whose last is not, regardless of its position in the sentence. Names separated by a
    single space or hyphen form one slot, identified by the hash of the last word.
    """
    text_bytes = texts.values
    folded = fold_case(texts.values)
    starts, ends, is_digit = _token_spans(texts, folded)
    token_hashes = Ragged(
        hash_spans(folded, starts, ends), np.searchsorted(starts, texts.offsets)
    )

    is_upper = text_bytes != folded
    is_upper[:-1] |= is_upper[1:] & (text_bytes[:-1] >= 0xC2)
    kinds = (is_upper[starts] & ~is_upper[ends - 1]) * np.uint8(NAME)
    kinds[is_digit[starts]] = NUMBER
    number_candidates = np.flatnonzero(_NUMBER_PREFILTER[token_hashes.values >> 48])
    kinds[
        number_candidates[
            np.isin(token_hashes.values[number_candidates], _NUMBER_HASHES)
        ]
    ] = NUMBER

    after_name = np.setdiff1d(np.flatnonzero(kinds == NAME) + 1, token_hashes.offsets)
    is_adjacent = (starts[after_name] - ends[after_name - 1] == 1) & np.isin(
        text_bytes[starts[after_name] - 1], list(b" -")
    )
    kinds[after_name[is_adjacent & (kinds[after_name] == NAME)] - 1] = _FORENAME

    number_indices = np.flatnonzero(kinds == NUMBER)
    slotted = _with_quantity_slots(
        Templates(token_hashes, kinds),
        _adjacent_unit_signs(texts, starts[number_indices], ends[number_indices]),
    )
    is_forename = slotted.kinds == _FORENAME
    return [
        Templates(token_hashes, np.zeros_like(kinds)),
        Templates(
            slotted.spellings, slotted.kinds * ~(is_forename | (slotted.kinds == NAME))
        ),
        Templates(slotted.spellings.where(~is_forename), slotted.kinds[~is_forename]),
    ]


def _with_quantity_slots(tokens: Templates, signs: np.ndarray) -> Templates:
    """Merge each run of numbers into one slot, followed by a slot for its unit word or, failing that, unit sign."""
    values = tokens.spellings.values.copy()
    kinds = tokens.kinds.copy()
    offsets = tokens.spellings.offsets
    number_indices = np.flatnonzero(kinds == NUMBER)
    starts, ends = find_runs(kinds == NUMBER, offsets)
    run_offsets = np.searchsorted(number_indices, starts)
    values[starts], signs = np.add.reduceat(
        values[number_indices], run_offsets
    ), np.maximum.reduceat(signs, run_offsets)
    has_unit_word = ~np.isin(ends, offsets) & np.isin(
        values.take(ends, mode="clip"), _UNIT_HASHES
    )
    kinds[ends[has_unit_word]] = UNIT
    keep_mask = kinds != NUMBER
    keep_mask[starts] = True

    has_unit_sign = (signs > 0) & ~has_unit_word
    insert_indices = ends[has_unit_sign]
    keep_mask = np.insert(keep_mask, insert_indices, True)
    token_hashes = Ragged(
        np.insert(values, insert_indices, signs[has_unit_sign]),
        offsets + np.searchsorted(insert_indices, offsets, "right"),
    )
    return Templates(
        token_hashes.where(keep_mask), np.insert(kinds, insert_indices, UNIT)[keep_mask]
    )


def _adjacent_unit_signs(
    texts: Ragged, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the code point of a unit sign adjacent to each span within the same text, or 0 if there is none."""
    text_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    signs = np.zeros(len(starts), np.uint64)
    for sign in UNIT_SIGNS:
        sign_bytes = np.frombuffer(sign.encode(), np.uint8)
        for sign_starts in (starts - len(sign_bytes), ends):
            in_bounds = (sign_starts >= texts.offsets[text_indices]) & (
                sign_starts + len(sign_bytes) <= texts.offsets[text_indices + 1]
            )
            adjacent_bytes = texts.values.take(
                sign_starts[:, None] + np.arange(len(sign_bytes)), mode="clip"
            )
            signs[in_bounds & (adjacent_bytes == sign_bytes).all(axis=1)] = ord(sign)
    return signs


def _token_spans(
    texts: Ragged, folded: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token start and end offsets, and a mask of the bytes that belong to numbers."""
    is_digit = between(folded, "0", "9")
    between_digits = np.setdiff1d(
        np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1,
        [texts.offsets, texts.offsets - 1],
    )
    is_digit[between_digits] |= np.isin(folded[between_digits], list(b".,"))
    is_token_byte = is_digit | between(folded, "a", "z") | (folded >= 0x80)

    # UTF-8 symbols and punctuation start with C2 (Latin-1), E2 (general), E3 80 or EF BC (fullwidth), or F0 9F (emoji).
    lead_indices = np.flatnonzero((folded[:-1] == 0xC2) | (folded[:-1] >= 0xE2))
    lead_bytes = folded[lead_indices]
    byte_pairs = folded[lead_indices].astype(int) << 8 | folded[lead_indices + 1]
    widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    is_symbol = np.isin(lead_bytes, (0xC2, 0xE2)) | np.isin(
        byte_pairs, (0xE380, 0xEFBC, 0xF09F)
    )
    for byte_offset in range(4):
        is_token_byte.put(
            lead_indices[is_symbol & (widths > byte_offset)] + byte_offset,
            False,
            mode="clip",
        )

    cjk_starts = lead_indices[between(lead_bytes, 0xE3, 0xE9)]
    number_boundaries = np.flatnonzero(is_digit[1:] != is_digit[:-1]) + 1
    boundaries = np.concatenate(
        [
            texts.offsets,
            number_boundaries,
            cjk_starts,
            np.minimum(cjk_starts + 3, len(folded)),
        ]
    )
    return *find_runs(is_token_byte, boundaries), is_digit
