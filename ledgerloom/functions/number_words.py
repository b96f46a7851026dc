"""English number words, spelled and read back with native expressions.

Spelling: words for 0 to 19; tens, then a unit after a space ('forty two');
'N hundred', then ' and ' plus 1 to 19 or a space plus 20 to 99
('one hundred and five', 'one hundred twenty'); 'N thousand', then a space
and the rest below 1000 ('two thousand one').  Larger values continue with
million, billion and further groups in the same way.  Lower case, single spaces, no
hyphens.

Reading: a phrase is normalised (lower case, every ' and' removed, hyphens
to spaces, every 'minus ' removed, ends trimmed).  It is accepted only if
it has the exact shape of a spelling with ' and' removed (an anchored
pattern built from the word lists below) and its value, folded word by word
with ``aggregate``, is at most ``max_value``.  No lookup table is joined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words for 0 to 19, in numeric order.
SMALL_NUMBER_WORDS = [
    "zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine",
    "ten", "eleven", "twelve", "thirteen", "fourteen", "fifteen", "sixteen",
    "seventeen", "eighteen", "nineteen",
]
# Words for the tens 20 to 90, in numeric order.
TENS_WORDS = ["twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]
# Names of the three-digit groups above the first, from the smallest up.
GROUP_WORDS = [
    "thousand", "million", "billion", "trillion", "quadrillion", "quintillion",
    "sextillion", "septillion", "octillion",
]

# Largest number the word reader accepts.
MAX_READING = 200_000


def _small(i: Column) -> Column:
    return F.array(*[F.lit(w) for w in SMALL_NUMBER_WORDS])[i.cast("int")]


def _tens(i: Column) -> Column:
    return F.array(*[F.lit(w) for w in ["", ""] + TENS_WORDS])[i.cast("int")]


def _below_100(n: Column) -> Column:
    tens_word = _tens(F.floor(n / 10))
    return (
        F.when(n < 20, _small(n))
        .when(n % 10 == 0, tens_word)
        .otherwise(F.concat(tens_word, F.lit(" "), _small(n % 10)))
    )


def _below_1000(n: Column) -> Column:
    rest = n % 100
    tail = (
        F.when(rest == 0, F.lit(""))
        .when(rest < 20, F.concat(F.lit(" and "), _small(rest)))
        .otherwise(F.concat(F.lit(" "), _below_100(rest)))
    )
    return F.when(n < 100, _below_100(n)).otherwise(
        F.concat(_small(F.floor(n / 100)), F.lit(" hundred"), tail)
    )


def spell_whole(n: Column) -> Column:
    """Spell a non-negative whole number of at most 28 digits in lower-case words."""
    count = len(GROUP_WORDS) + 1
    digits = F.lpad(n.cast("decimal(28,0)").cast("string"), 3 * count, "0")
    groups = F.array(*[F.substring(digits, 3 * i + 1, 3).cast("int") for i in range(count)])
    names = F.array(*[F.lit(" " + w) for w in reversed(GROUP_WORDS)], F.lit(""))
    parts = F.transform(
        F.arrays_zip(groups.alias("g"), names.alias("w")),
        lambda p: F.when(p["g"] > 0, F.concat(_below_1000(p["g"]), p["w"])),
    )
    return F.when(n == 0, F.lit("zero")).otherwise(F.array_join(parts, " "))


def spell_number(value: Column) -> Column:
    """Spell the whole part (toward zero) of a value rounded to cents.

    Negative values get 'minus ' in front; NULL stays NULL.
    """
    cents = F.round(value.cast("decimal(38,10)"), 2)
    sign = F.when(cents < 0, F.lit("minus ")).otherwise(F.lit(""))
    return F.when(cents.isNotNull(), F.concat(sign, spell_whole(F.floor(F.abs(cents)))))


def strip_and(spelling: Column) -> Column:
    """Remove every ' and', the form in which phrases and spellings are compared."""
    return F.replace(spelling, F.lit(" and"), F.lit(""))


# Letters, spaces and hyphens only: the shape of a number phrase.
WORD_PHRASE_PATTERN = r"^[A-Za-z -]+\z"


def _alt(words) -> str:
    return "(?:" + "|".join(words) + ")"


def _groups_up_to(max_value: int) -> dict[str, int]:
    """The group names that spellings of numbers up to ``max_value`` use, with their values."""
    return {w: 1000**i for i, w in enumerate(GROUP_WORDS, 1) if 1000**i <= max_value}


def spelling_pattern(max_value: int = MAX_READING) -> str:
    """Anchored pattern of every spelling with the groups that ``max_value`` needs, ' and' removed."""
    unit = _alt(SMALL_NUMBER_WORDS[1:10])
    below_100 = _alt([_alt(SMALL_NUMBER_WORDS[1:20]), _alt(TENS_WORDS) + f"(?: {unit})?"])
    below_1000 = _alt([f"{unit} hundred(?: {below_100})?", below_100])
    # The first group stands at the start, each other one after a space.
    groups = [f"(?:(?:^| ){below_1000}{name})?" for name in [*(f" {w}" for w in reversed(_groups_up_to(max_value))), ""]]
    return rf"^(?=[a-z])(?:zero|{''.join(groups)})\z"


def _word_values() -> Column:
    """Map from each number word below one hundred to its value."""
    return F.create_map(
        *[x for i, w in enumerate(SMALL_NUMBER_WORDS) for x in (F.lit(w), F.lit(i))],
        *[x for i, w in enumerate(TENS_WORDS) for x in (F.lit(w), F.lit(20 + 10 * i))],
    )


def normalise_phrase(phrase: Column) -> Column:
    """Lower-case, drop ' and', hyphens to spaces, drop 'minus ', trim spaces."""
    text = strip_and(F.lower(phrase))
    text = F.translate(text, "-", " ")
    text = F.replace(text, F.lit("minus "), F.lit(""))
    return F.trim(text)


def _fold_words(normalised: Column, groups: dict[str, int]) -> Column:
    """Value of a well-formed spelling, folded word by word."""
    values = _word_values()
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("cur"))

    def step(acc, word):
        cur = acc["cur"]
        new_cur = F.when(word == "hundred", cur * 100).otherwise(cur + F.try_element_at(values, word).cast("long"))
        new_total = acc["total"]
        for name, value in groups.items():
            new_cur = F.when(word == name, F.lit(0).cast("long")).otherwise(new_cur)
            new_total = F.when(word == name, acc["total"] + cur * F.lit(value).cast("long")).otherwise(new_total)
        return F.struct(new_total.alias("total"), new_cur.alias("cur"))

    return F.aggregate(F.split(normalised, " "), start, step, lambda acc: acc["total"] + acc["cur"])


def words_to_number(phrase: Column, max_value: int = MAX_READING) -> Column:
    """Signed integer for an English number phrase, or NULL when it spells none.

    The phrase must spell an integer from 0 to ``max_value`` once normalised;
    the result is negated when the lower-cased phrase starts with 'minus'.
    Doubled inner spaces, 'a hundred', unknown words and values above
    ``max_value`` (below 10**18) give NULL.  The input is expected trimmed of spaces.
    """
    if max_value >= 10**18:
        raise ValueError("max_value must be below 10**18")
    normalised = normalise_phrase(phrase)
    value = F.when(normalised.rlike(spelling_pattern(max_value)), _fold_words(normalised, _groups_up_to(max_value)))
    signed = F.when(F.lower(phrase).startswith("minus"), -value).otherwise(value)
    return F.when(value <= max_value, signed)
