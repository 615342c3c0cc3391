"""PII detection patterns and surrogate generators, implemented entirely as Spark SQL expressions.

A mention consists of an optional non-identifying prefix, such as a country code, and a body. Its entity is the
normalised body: lowercased, with separators removed where they are only formatting.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrille.llm.scripts import (
    CASELESS_LETTERS,
    FEMALE_TITLES,
    LATIN,
    MALE_TITLES,
    NEUTRAL_TITLES,
    SCRIPTS,
    Script,
)

ALPHANUMERIC = r"[\p{L}\p{N}]"
WORD_START = f"(?<!{ALPHANUMERIC})"
WORD_END = f"(?!{ALPHANUMERIC})"

# After this many attempts a surrogate may be padded, in case the original format has no unused values left.
EXACT_ATTEMPTS = 6

_DIGITS = "0123456789"


class KeyedRandom(NamedTuple):
    """Pseudorandom generator with a secret seed, specific to one entity and one attempt."""

    seed: Column
    attempt: int

    def below(self, limit: Column | int, position: Column | int) -> Column:
        """Return a pseudorandom integer in ``[0, limit)``, independent for each ``position``."""
        return F.pmod(F.xxhash64(F.lit(position), self.seed), F.lit(limit)).cast("int")

    def letter(self, alphabet: str, position: Column | int) -> Column:
        """Return a pseudorandom character from ``alphabet``."""
        return F.substring(F.lit(alphabet), self.below(len(alphabet), position) + 1, 1)

    def padding(self) -> Column:
        """Return padding digits: none for the first ``EXACT_ATTEMPTS`` attempts, then one more per attempt."""
        positions = range(-1, EXACT_ATTEMPTS - self.attempt - 2, -1)
        return F.concat(F.lit(""), *(self.letter(_DIGITS, pos) for pos in positions))


class EntityKind(NamedTuple):
    """A PII entity type. A ``pattern`` match is accepted if its entity passes the optional ``valid`` check."""

    name: str
    pattern: str
    invent: Callable[[Column, KeyedRandom], Column]
    prefix: str = ""
    separators_are_layout: bool = False
    valid: Callable[[Column], Column] | None = None


def split_characters(value: Column) -> Column:
    """Split a string into an array of code points."""
    return F.regexp_extract_all(value, F.lit("(?s)."), 0)


def case_when(
    cases: list[tuple[Column, Column]], otherwise: Column | None = None
) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs."""
    return reduce(
        lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0])
    ).otherwise(otherwise)


def _substitute_characters(
    value: Column, lots: KeyedRandom, alphabets: list[str], any_script: bool = False
) -> Column:
    """Replace each character with a random one from the same alphabet, leaving unmatched characters unchanged."""

    def replace_char(char: Column, pos: Column) -> Column:
        cases = [
            (F.lit(alphabet).contains(char), lots.letter(alphabet, pos))
            for alphabet in alphabets
        ]
        if any_script:
            cases += [
                (char.rlike(rf"\p{{Is{script.name}}}"), lots.letter(script.vowels, pos))
                for script in SCRIPTS
            ]
            for name, (first, last) in CASELESS_LETTERS.items():
                code_unit = F.unhex(
                    F.lpad(F.hex(first + lots.below(last - first + 1, pos)), 4, "0")
                )
                cases.append(
                    (char.rlike(rf"\p{{Is{name}}}"), F.decode(code_unit, "UTF-16BE"))
                )
            cases.append((char.rlike(ALPHANUMERIC), lots.letter(LATIN.consonants, pos)))
        return case_when(cases, char)

    return F.array_join(F.transform(split_characters(value), replace_char), "")


def _substitute_alphanumerics(value: Column, lots: KeyedRandom) -> Column:
    return _substitute_characters(
        value,
        lots,
        [_DIGITS, *(script.consonants for script in SCRIPTS)],
        any_script=True,
    )


def _generate_number(value: Column, lots: KeyedRandom) -> Column:
    """Generate a surrogate number, keeping the first digit because it identifies a trunk prefix or card network."""
    return F.concat(
        F.left(value, F.lit(1)),
        _substitute_characters(F.substr(value, F.lit(2)), lots, [_DIGITS]),
        lots.padding(),
    )


def _generate_email(value: Column, lots: KeyedRandom) -> Column:
    body, tld = (F.regexp_extract(value, r"^(.*)(\.[^.]+)$", group) for group in (1, 2))
    return F.concat(_substitute_alphanumerics(body, lots), lots.padding(), tld)


def _generate_secret(value: Column, lots: KeyedRandom) -> Column:
    hexadecimal = F.when(
        value.rlike("^[0-9a-f:-]+$"),
        _substitute_characters(value, lots, [_DIGITS, "abcdef"]),
    )
    alphanumeric = _substitute_characters(
        value, lots, [_DIGITS, LATIN.vowels + LATIN.consonants]
    )
    return F.concat(hexadecimal.otherwise(alphanumeric), lots.padding())


def _generate_ipv4(value: Column, lots: KeyedRandom) -> Column:
    """Generate a surrogate IPv4 address. Early attempts preserve the digit count of each octet."""

    def replace_octet(octet: Column, pos: Column) -> Column:
        if lots.attempt >= EXACT_ATTEMPTS // 2:
            return 1 + lots.below(223, pos)
        min_value, range_size = (
            F.element_at(F.lit(lookup), F.length(octet))
            for lookup in ([1, 10, 100], [9, 90, 124])
        )
        return min_value + lots.below(range_size, pos)

    return F.concat(
        F.array_join(
            F.transform(F.split(value, r"\."), replace_octet).cast("array<string>"), "."
        ),
        lots.padding(),
    )


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, pos: Column) -> Column:
        value = digit.cast("int") * (1 + pos % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        F.aggregate(
            F.transform(split_characters(F.reverse(digits)), weight_digit),
            F.lit(0),
            lambda a, b: a + b,
        )
        % 10
    )


def _generate_card_number(value: Column, lots: KeyedRandom) -> Column:
    body = _generate_number(F.left(value, F.length(value) - 1), lots)
    return F.concat(
        body, ((10 - _luhn_remainder(F.concat(body, F.lit("0")))) % 10).cast("string")
    )


def _iban_remainder(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    return F.aggregate(
        split_characters(F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))),
        F.lit(0),
        update_mod97,
    )


def _generate_iban(value: Column, lots: KeyedRandom) -> Column:
    country = F.left(value, F.lit(2))
    alphabets = [_DIGITS, LATIN.vowels + LATIN.consonants]
    account = F.concat(
        _substitute_characters(F.substr(value, F.lit(5)), lots, alphabets),
        lots.padding(),
    )
    check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _generate_name(role: str, value: Column, lots: KeyedRandom) -> Column:
    """Generate a surrogate personal name.

    On the first attempt, given names come from the script's name lists. Otherwise the name is built from random
    syllables and a suffix, and grows longer on later attempts.
    """

    def generate_for_script(script: Script) -> Column:
        if role != "family" and lots.attempt == 0:
            names = (
                script.female_names if role == "female" else script.male_names
            ).lower()
            return F.get(F.split(F.lit(names), " "), lots.below(len(names.split()), 0))
        suffix = {
            "female": F.lit(script.female_ending),
            "male": F.lit(script.male_ending),
            "family": F.get(
                F.lit(list(script.family_endings)),
                value.rlike(script.feminine).cast("int"),
            ),
        }[role]
        alphabets = [script.consonants, script.vowels] * (2 + lots.attempt // 2)
        return F.concat(
            *(lots.letter(alphabet, pos) for pos, alphabet in enumerate(alphabets)),
            suffix,
        )

    cases = [
        (value.rlike(rf"^\p{{Is{script.name}}}"), generate_for_script(script))
        for script in SCRIPTS
        if script != LATIN
    ]
    return case_when(cases, generate_for_script(LATIN))


def _regex_alternation(*word_lists: str) -> str:
    return "(?:" + "|".join(" ".join(word_lists).split()) + ")"


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"[0-9a-fA-F]{1,4}"
_SECRET_LABEL = (
    r"(?i:api|access|auth|secret|client)?(?i:token|secret|password|passwd|key)"
)
_SECRET_PREFIX = rf"""{_SECRET_LABEL}["']? ?[=:] ?["']?"""
_TOKEN_PREFIX = r"(?:AKIA|gh[pousr]_|sk-|xox[abp]-)"

# Earlier patterns take precedence on overlap. Every quantifier is bounded or possessive to limit backtracking.
KINDS = (
    EntityKind(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        _generate_email,
    ),
    EntityKind(
        "secret",
        rf"{_SECRET_PREFIX}(?=[\w+/-]{{0,64}}\d)[\w+/-]{{8,}}+",
        _generate_secret,
        _SECRET_PREFIX,
    ),
    EntityKind(
        "access_token",
        rf"{_TOKEN_PREFIX}[A-Za-z0-9-]{{16,}}+",
        _generate_secret,
        _TOKEN_PREFIX,
    ),
    EntityKind(
        "ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _generate_ipv4
    ),
    EntityKind(
        "ipv6",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
        _generate_secret,
    ),
    EntityKind(
        "iban",
        r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}(?: [A-Z0-9]{3}\d){0,5}(?: \d{1,3})?)",
        _generate_iban,
        separators_are_layout=True,
        valid=lambda value: _iban_remainder(value) == 1,
    ),
    EntityKind(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _generate_card_number,
        separators_are_layout=True,
        valid=lambda value: _luhn_remainder(value) == 0,
    ),
    EntityKind(
        "national_id",
        r"\d{3}-\d{2}-\d{4}",
        _generate_number,
        separators_are_layout=True,
    ),
    EntityKind(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-](?:\(\d{1,4}\) ?)?\d{1,12}(?:[ -]\d{2,8}(?!\d|\.\d)){0,4}|\+\d{8,15}",
        _generate_number,
        prefix=r"\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)",
        separators_are_layout=True,
        valid=lambda value: F.length(value) >= 7,
    ),
)
NAME_KINDS = tuple(
    EntityKind(f"{role}_name", "", partial(_generate_name, role))
    for role in ("female", "male", "family")
)

# Cheap prefilter: every pattern requires a digit or one of a few symbols after its leading letters.
_DATA_LOOKAHEAD = r"""(?=[\p{L}.]{0,128}+(?:[\p{N}@+(:="'_%-]| [=:])|AKIA)"""
DATA_PATTERN = f"{_DATA_LOOKAHEAD}(?:{'|'.join(kind.pattern for kind in KINDS)})"

_NAME_WORD = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}{1,40}+"
_FEMALE = _regex_alternation(
    FEMALE_TITLES, *(script.female_names for script in SCRIPTS)
)
_MALE = _regex_alternation(MALE_TITLES, *(script.male_names for script in SCRIPTS))
_GIVEN = _regex_alternation(
    *(f"{script.female_names} {script.male_names}" for script in SCRIPTS)
)
_TITLE = _regex_alternation(FEMALE_TITLES, MALE_TITLES, NEUTRAL_TITLES)
PERSON_PATTERN = (
    rf"(?=[\p{{L}}-]{{2,12}}+\.? \p{{Lu}})(?:(?:{_TITLE}\.? ){{1,3}}+{_NAME_WORD}|{_GIVEN} {_NAME_WORD})"
    rf"(?:[ -]{_NAME_WORD}){{0,2}}"
)


def extract_name_roles(text: Column) -> Column:
    """Extract distinct ``(word, kind)`` structs for the personal names in a text.

    A name is up to three capitalised words following a title or a known given name. The last word is the family
    name. The gender of the other words comes from the name lists, falling back to the first word of the match.
    """

    def parse_name(full_name: Column) -> Column:
        words = F.split(F.regexp_replace(full_name, rf"^(?:{_TITLE}\.? )+", ""), "[ -]")

        def classify_word(word: Column, pos: Column) -> Column:
            cases = [
                (pos == F.array_size(words) - 1, F.lit("family_name")),
                (word.rlike(f"^{_FEMALE}$"), F.lit("female_name")),
                (word.rlike(f"^{_MALE}$"), F.lit("male_name")),
                (full_name.rlike(f"^{_FEMALE}[. ]"), F.lit("female_name")),
                (full_name.rlike(f"^{_MALE}[. ]"), F.lit("male_name")),
            ]
            return F.struct(
                word.alias("word"), case_when(cases, F.lit("family_name")).alias("kind")
            )

        return F.transform(words, classify_word)

    full_names = F.regexp_extract_all(
        text, F.lit(f"{WORD_START}{PERSON_PATTERN}{WORD_END}"), 0
    )
    return F.array_distinct(
        F.flatten(F.transform(F.array_distinct(full_names), parse_name))
    )
