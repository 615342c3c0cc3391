"""Alphabets and personal names for the writing systems supported by surrogate generation."""

from typing import NamedTuple


class Script(NamedTuple):
    """An alphabet, its common given names, and the suffixes that turn a generated stem into a plausible name.

    ``family_endings`` is a (male, female) pair of suffixes. The ``feminine`` regex matches female family names.
    """

    name: str
    vowels: str
    consonants: str
    female_names: str
    male_names: str
    female_ending: str
    male_ending: str
    family_endings: tuple[str, str]
    feminine: str


LATIN = Script(
    "Latin",
    vowels="aeiou",
    consonants="bcdfghjklmnpqrstvwxyz",
    female_names=(
        "Alice Amelia Anna Anne Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima "
        "Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie "
        "Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula"
    ),
    male_names=(
        "Ahmed Alexander Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans Henry "
        "Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Luis Manuel Matthew Michael Miguel Mohammed "
        "Nicolas Oliver Pablo Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang"
    ),
    female_ending="na",
    male_ending="rd",
    family_endings=("son", "ska"),
    feminine="(ska|cka|ová)$",
)
CYRILLIC = Script(
    "Cyrillic",
    vowels="аеиоуя",
    consonants="бвгджзклмнпрстфхчш",
    female_names="Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    male_names="Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Пётр Сергей",
    female_ending="на",
    male_ending="мир",
    family_endings=("нов", "нова"),
    feminine="([оеё]ва|[иы]на|ая)$",
)
GREEK = Script(
    "Greek",
    vowels="αεηιου",
    consonants="βγδζθκλμνξπρτφχ",
    female_names="Αικατερίνη Άννα Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    male_names="Γεώργιος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
    female_ending="νη",
    male_ending="λος",
    family_endings=("κης", "κου"),
    feminine="[^ςσ]$",
)
SCRIPTS = (LATIN, CYRILLIC, GREEK)

# Inclusive code point ranges of the letters that are substituted for one another in caseless scripts.
CASELESS_LETTERS = {
    "Hebrew": (0x05D0, 0x05EA),
    "Arabic": (0x0627, 0x063A),
    "Devanagari": (0x0915, 0x0939),
    "Thai": (0x0E01, 0x0E2E),
    "Hiragana": (0x3042, 0x3093),
    "Katakana": (0x30A2, 0x30F3),
    "Han": (0x4E00, 0x9FA5),
    "Hangul": (0xAC00, 0xD7A3),
}

# Honorifics.
FEMALE_TITLES = "Mrs Ms Miss Frau Mme Madame Mlle Sra Señora Srta госпожа г-жа κυρία"
MALE_TITLES = "Mr Sir Herr Herrn Monsieur Sr Señor господин г-н κύριος"
NEUTRAL_TITLES = "Dr Prof Mx"
