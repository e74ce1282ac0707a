"""Normalise texts to templates by replacing numbers, names and units with typed placeholders."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagtide.llm.batches import Words, mix64, to_bytes_and_offsets

WORD, NUMBER, UNIT, NAME = range(4)

# English number words, measurement and currency units, and stop words. The stop words often start a
# sentence or question, so they must not be classified as names when capitalised.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNIT_WORDS = """
    mm cm m km ft yd mi mg g kg lb lbs oz ml l ms sec min hr hrs mph kph kb mb gb tb kw kwh hz
    usd eur gbp feet inches percent celsius fahrenheit kelvin yen
""".split()
UNITS_WITH_PLURAL = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile
    milligram gram kilogram ton tonne pound ounce milliliter millilitre liter litre gallon pint cup
    second minute hour day week month year degree watt volt joule dollar cent euro rupee
""".split()
COMMON_WORDS = """
    a after all an and are as at before but by can did do does each every for from he her his how i
    if in is it its my no of on or our she so that the their then there these they this to was we
    were what when where which while who why will with you your
""".split()

_UNITS = [*UNIT_WORDS, *UNITS_WITH_PLURAL, *(unit + "s" for unit in UNITS_WITH_PLURAL)]
_LETTERS, _DIGITS = 1, 2


@dataclass(frozen=True)
class Tokens:
    """Word and number tokens for a batch of texts, each with a case-insensitive hash and a kind.

    Punctuation and symbols act only as delimiters. ``1,200.50`` is one number, and ``5km`` is a
    number and a unit. A name is a capitalised word that is not a stop word, number or unit.
    """

    values: np.ndarray
    kinds: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = _merge_number_tokens(Words.of_characters(texts, _character_class))
        unique_words, word_indices = words.distinct()
        casefolded = pc.replace_substring(
            pc.utf8_lower(pc.utf8_upper(unique_words)), "ß", "ss"
        )

        def is_in(word_list: list[str]) -> np.ndarray:
            return np.asarray(
                pc.is_in(casefolded, pa.array(word_list, casefolded.type))
            )

        is_numeral = np.asarray(
            pc.utf8_is_decimal(pc.utf8_slice_codeunits(unique_words, 0, 1))
        )
        is_name = np.asarray(pc.utf8_is_title(unique_words)) & ~is_in(COMMON_WORDS)
        conditions = [is_numeral | is_in(NUMBER_WORDS), is_in(_UNITS), is_name]
        kinds = np.select(conditions, [NUMBER, UNIT, NAME], WORD).astype(np.int8)
        data, offsets = to_bytes_and_offsets(casefolded)
        hashes = Words(
            data, offsets[:-1], offsets[1:], np.array([0, len(casefolded)])
        ).hashes()
        return cls(
            hashes[word_indices], kinds[word_indices], words.owners(), words.bounds
        )

    def template(self) -> np.ndarray:
        """Return the token hashes with numbers, units and names replaced by typed placeholders."""
        placeholders = mix64(np.arange(NAME + 1, dtype=np.uint64))
        return np.where(self.kinds == WORD, self.values, placeholders[self.kinds])


def _character_class(char: str) -> int:
    if char.isdecimal():
        return _DIGITS
    return _LETTERS if unicodedata.category(char)[0] in "LM" else 0


def _merge_number_tokens(words: Words) -> Words:
    """Merge digit sequences separated by a single period or comma into one token."""
    data = words.data
    starts = words.starts
    ends = words.ends

    def is_digit(positions: np.ndarray) -> np.ndarray:
        return data[positions] - np.uint8(ord("0")) < 10

    to_merge = np.flatnonzero(is_digit(starts[1:])) + 1
    sep_pos = ends[to_merge - 1]
    is_continuation = (
        (starts[to_merge] == sep_pos + 1)
        & is_digit(sep_pos - 1)
        & np.isin(data[sep_pos], list(b".,"))
    )
    to_merge = np.setdiff1d(to_merge[is_continuation], words.bounds)
    bounds = words.bounds - np.searchsorted(to_merge, words.bounds)
    return Words(
        data, np.delete(starts, to_merge), np.delete(ends, to_merge - 1), bounds
    )
